"""Approximate reports stay within their stated error of the exact values."""

from __future__ import annotations

from pyspark.sql import functions as F
from prefspark.functions.text import token_count
from prefspark.jobs import reports
from prefspark.jobs.common import table
from tests.conftest import data_dir


def _rank_ok(values, estimate, q, tolerance=0.01):
    """Is ``estimate`` a value whose rank is within tolerance*n of the q-quantile's rank?"""
    values = sorted(values)
    n = len(values)
    target = q * n
    below = sum(1 for v in values if v < estimate)
    at_most = sum(1 for v in values if v <= estimate)
    return below - tolerance * n - 1 <= target <= at_most + tolerance * n + 1


def test_token_length_quantiles(spark):
    tables = data_dir("sf0.1")
    est = {(r.source, r.field): r for r in
           reports.approx_token_length_quantiles(spark, tables).collect()}
    df = table(spark, tables, "rated_pairs")
    exact = {}
    for f in ("prompt", "chosen", "rejected"):
        for r in df.select("source", token_count(f).alias("n")).collect():
            exact.setdefault((r.source, f), []).append(r.n)
    assert set(est) == set(exact)
    for key, values in exact.items():
        for q, name in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            assert _rank_ok(values, est[key][name], q), (key, name)


def test_distinct_prompts(spark):
    tables = data_dir("sf0.1")
    est = {r.source: r for r in reports.approx_distinct_prompts(spark, tables).collect()}
    exact = table(spark, tables, "rated_pairs").groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("prompt").alias("d")).collect()
    for r in exact:
        assert est[r.source].rows == r.rows
        assert abs(est[r.source].distinct_prompts - r.d) <= 0.05 * r.d
