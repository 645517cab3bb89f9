"""One shuffled pairs table from all six source shapes, tagged by source."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefspark.operators.ordering import with_positions
from prefspark.functions.hashing import shuffle_key
from prefspark.plans.recipes import RECIPES


def source_pairs(sources: Mapping[str, DataFrame]) -> DataFrame:
    """The triples of each shape's recipe, with ``source`` and ``row_id``, in no order.

    ``sources`` maps a shape name to its DataFrame. Rows an adapter cannot
    read (null scores, short message lists) are dropped rather than failing
    the run.
    """
    parts = []
    for shape, df in sources.items():
        recipe = RECIPES[shape]
        triples = recipe.build(df, False)
        parts.append(triples.select(F.lit(shape).alias("source"),
                                    F.col(recipe.id_col).cast("bigint").alias("row_id"),
                                    "prompt", "chosen", "rejected"))
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union


def mixed_pairs(sources: Mapping[str, DataFrame], seed: int = 42) -> DataFrame:
    """The pairs of all sources (see :func:`source_pairs`), shuffled together.

    ``position`` is dense from 0, ordered by the hash of
    ``"<seed>:shuffle:<source>:<row_id>"``, then source, then row id.
    """
    key = "__key"
    keyed = source_pairs(sources).withColumn(key, shuffle_key(seed, "source", "row_id"))
    ranked = with_positions(keyed, [key, "source", "row_id"]).drop(key)
    return ranked.select("source", "row_id", "position", "prompt", "chosen", "rejected")
