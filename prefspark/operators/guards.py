"""Run-stopping checks that survive column pruning.

A check is a filter whose condition raises when a row is bad. Filters are
never pruned away, so the run fails even when a later step reads none of the
checked columns (a bare ``count()``, say).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require(df: DataFrame, ok: Column, message: str) -> DataFrame:
    """Fail the run on the first row where ``ok`` is not true."""
    return df.where(F.when(F.coalesce(ok, F.lit(False)), F.lit(True))
                    .otherwise(F.raise_error(F.lit(message))).cast("boolean"))
