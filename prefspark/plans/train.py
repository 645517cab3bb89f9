"""Prepare pairs from one source and fine-tune a policy on them, in one run."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from prefspark.operators.dpo import (
    DpoSettings, fingerprint, fit, log_table, policy_table, training_ids, vocabulary_size)
from prefspark.operators.ordering import materialized
from prefspark.plans.prepare import prepare_pairs


def prepare_and_train(spark: SparkSession, vocab: DataFrame, source: str | None = None,
                      path: str | None = None, cap: int | None = None,
                      tables: str | None = None, output: str | None = None, seed: int = 42,
                      settings: DpoSettings = DpoSettings(), save_every: int = 5,
                      printer=print) -> tuple[DataFrame, DataFrame]:
    """Read, filter, adapt, shuffle and cap as :func:`prepare_pairs` does, then
    train the bag-of-words policy on the result with the DPO objective.

    ``vocab`` is the ``(token_id, piece)`` table to tokenize with. Returns
    ``(policy, log)``: one row per token id with reference and trained
    log-probabilities and reward, and one row per step. With ``output`` (a
    folder every executor can reach) the pairs, the training state, the
    policy and the log are written under it, and a rerun on the same pairs
    and settings resumes from the last saved step.
    """
    pairs = prepare_pairs(spark, source=source, path=path, cap=cap, tables=tables,
                          output=f"{output.rstrip('/')}/pairs" if output else None,
                          seed=seed, printer=printer)
    size = vocabulary_size(vocab)
    # Positions are dense and unique, so they key the pairs for tokenizing.
    train = materialized(training_ids(pairs, vocab, "position"))
    folder = None
    if output:
        run = hashlib.md5(repr((fingerprint(train), size, settings)).encode()).hexdigest()[:12]
        folder = f"{output.rstrip('/')}/state/run={run}"
    theta, theta_ref, log = fit(spark, train, size, folder, settings, save_every, printer)
    policy = policy_table(spark, theta, theta_ref, settings.beta)
    steps = log_table(spark, log)
    if output:
        root = output.rstrip("/")
        policy.write.mode("overwrite").parquet(f"{root}/policy")
        steps.coalesce(1).write.mode("overwrite").parquet(f"{root}/log")
        policy, steps = spark.read.parquet(f"{root}/policy"), spark.read.parquet(f"{root}/log")
    return policy, steps
