"""Exact duplicates by a tree merge of digest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefspark.llm.scratch import Scratch
from prefspark.llm.words import SPACES, row_print, rows_once

#: Runs merged into one per round, and rounds: FAN_IN ** ROUNDS runs at the start.
FAN_IN = 8
ROUNDS = 2


_SAME = ["digest", "bare_chars"]


def _merged(docs: DataFrame, key: str, text: str, scratch: Scratch) -> tuple[DataFrame, list[DataFrame]]:
    """The digests of all rows, and the merged runs after each round, the rows' own runs first."""
    bare = F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACES, "")
    digests = docs.select(
        F.col(key).alias("id"), F.length(F.coalesce(F.col(text), F.lit(""))).alias("chars"),
        row_print(F.col(key), F.col(text)).alias("row"), bare.alias("bare")).select(
        "id", "chars", "row", F.unhex(F.sha2("bare", 256)).alias("digest"),
        F.length("bare").alias("bare_chars"))
    rows = scratch.keep(digests, "digests").withColumn(
        "run", F.pmod(F.xxhash64("id"), F.lit(FAN_IN ** ROUNDS)))
    first = F.struct((-F.col("chars")).alias("order"), F.col("id").isNull().alias("no_id"),
                     F.col("id").alias("id"), F.col("row").alias("row"))
    levels = [rows.groupBy("run", *_SAME).agg(F.min(first).alias("best"),
                                              F.count("*").alias("copies"))]
    for _ in range(ROUNDS):
        merged = levels[-1].withColumn("run", F.floor(F.col("run") / FAN_IN))
        levels.append(merged.groupBy("run", *_SAME).agg(F.min("best").alias("best"),
                                                        F.sum("copies").alias("copies")))
    return rows, levels


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose texts are equal once white space is deleted.

    Every row is hashed once and dealt to one of ``FAN_IN ** ROUNDS`` runs. A
    run is sorted by digest and holds, per text, the best document and a count.
    In each round ``FAN_IN`` runs meet, spread over tasks by digest, and merge
    into one. The answer then goes back down the same tree, so even a text that
    a third of all rows share is never gathered in one task: no merge step sees
    more than ``FAN_IN`` entries of it, and no answer is joined to more than one
    run's rows.

    Two texts are equal when their SHA-256 and their length without white space
    both are. The document with the longest original text stays, then the
    smallest key; a null key comes last. A null text counts as empty. Rows that
    repeat a key and a text share one decision. An empty table gives no rows.

    Returns the key, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    """
    rows, levels = _merged(docs, key, text, Scratch(docs.sparkSession))
    answer = levels.pop()
    for level in reversed(levels):
        below = level.select("run", *_SAME, F.floor(F.col("run") / FAN_IN).alias("parent"))
        above = answer.withColumnRenamed("run", "parent")
        answer = below.join(above, ["parent", *_SAME]).drop("parent")
    return rows.join(answer, ["run", *_SAME]).select(
        F.col("id").alias(key), F.col("best.id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        F.col("id").eqNullSafe(F.col("best.id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of equal texts, with all its columns.

    It is the one that :func:`exact_duplicates` keeps. Of rows that repeat its
    key and text, or share a null key, one stays.
    """
    scratch = Scratch(docs.sparkSession)
    rows, levels = _merged(docs, key, text, scratch)
    return rows_once(docs, scratch.keep(levels[-1].select("best.row"), "chosen"), rows, key, text)
