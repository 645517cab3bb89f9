"""Plan shape: row-level steps stay in one stage, filters reach the scan, no Python rows.

Tokenization may call Python, but only Arrow-batched (a batch of texts per
call), never one row at a time.
"""

from __future__ import annotations

import pytest

from prefspark.operators.ordering import seeded_shuffle, shuffled_sample
from prefspark.jobs import pairs, reports, tokens
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rating_filter_reaches_scan(spark):
    plan = _plan(pairs.filter_rated_pairs(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(rating,4.0)" in plan


def test_topic_flag_reads_two_columns(spark):
    plan = _plan(pairs.topic_flag(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<pair_id:bigint,prompt:string>" in plan


def test_caps_are_prefixes_of_the_full_shuffle(spark):
    """Every cap takes one path: rows are counted by hash prefix, then few are numbered."""
    rows = spark.range(3000)
    whole = [r["id"] for r in seeded_shuffle(rows, "id").orderBy("position").collect()]
    for cap in (1, 50, 2500, 4000):
        found = shuffled_sample(rows, "id", cap).orderBy("position").collect()
        assert [(r["position"], r["id"]) for r in found] == list(enumerate(whole[:cap]))


def test_aggregates_combine_before_exchange(spark):
    plan = _plan(reports.filter_yield_by_source(spark, data_dir("sf0.001")))
    assert "partial_sum" in plan or "partial_count" in plan


def test_batches_read_stored_tokens(spark):
    """The tokenized pairs are stored before the shuffle reads them, so the
    vocabulary lookup is not run again under the ranking."""
    df = tokens.batch_ready_pairs(spark, data_dir("sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "collect_list" not in plan and "explode" not in plan


def test_training_step_sends_weights_as_one_literal(spark):
    """A DPO step's weights are folded into a literal array: no join, no Python."""
    import numpy as np
    from pyspark.sql import functions as F
    from prefspark.operators import dpo
    df = dpo.reply_ids(spark.createDataFrame(
        [(1, [0, 1], [2])], "pair_id bigint, chosen_input_ids array<int>, "
                            "rejected_input_ids array<int>"), "pair_id")
    chosen, rejected = dpo.log_ratios(df, np.zeros(3) + 0.5, np.zeros(3))
    plan = _plan(df.select((chosen - rejected).alias("m")).agg(F.sum("m")))
    assert "split(" not in plan and "Join" not in plan and "EvalPython" not in plan
