"""Shared helpers for the ready-made jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prefspark.session import output_root


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read ``<tables>/<name>.parquet``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def out_path(spark: SparkSession, *parts: str) -> str:
    """A path under the session's output folder."""
    return "/".join([output_root(spark), *parts])
