"""Per-file record counts and dataset names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefspark.functions.text import dataset_name, is_blank


def dataset_summary(lines: DataFrame, file_col: str = "file", line_col: str = "line") -> DataFrame:
    """One row per file of a lines table: its dataset name and non-blank line count.

    The dataset name is the file's last path segment less its final extension.
    A partial count per task is combined after the exchange, so a file with
    most of the lines costs no more than a small one.
    """
    counted = lines.groupBy(file_col).agg(
        F.sum((~is_blank(F.col(line_col))).cast("long")).alias("records"))
    return counted.select(file_col, dataset_name(F.col(file_col)).alias("dataset_name"),
                          F.coalesce("records", F.lit(0)).cast("bigint").alias("records"))
