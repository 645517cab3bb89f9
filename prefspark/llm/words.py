"""Word and row helpers the text operators share."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space is the space and the control characters from tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"

_ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_CONTROL_SPACES = re.compile(rb"[\x09-\x0D]")


def lower_words(text: str | None) -> list[bytes]:
    """The UTF-8 words of a text with A-Z lower-cased; null has none."""
    if not text:
        return []
    raw = text.encode("utf-8", "surrogatepass").translate(_ASCII_LOWER)
    return [w for w in _CONTROL_SPACES.sub(b" ", raw).split(b" ") if w]


def word_hashes(text: Column) -> Column:
    """XXH64 of each lower-cased word of a text, as a Spark array; null has none."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), SPACES)
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def rows_with_ids(docs: DataFrame, ids: DataFrame, key: str, how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` whose key is (``left_semi``) or isn't (``left_anti``) in ``ids``.

    A null key equals a null key. The narrow side is the one that is hashed, so
    the texts are moved once and never sorted.
    """
    right = ids.select(F.col(key).alias("_wanted")).hint("shuffle_hash")
    return docs.join(right, docs[key].eqNullSafe(F.col("_wanted")), how)


def row_print(key: Column, text: Column) -> Column:
    """Digest of a row's key and text; a null key differs from all others, a null text counts as empty."""
    return F.unhex(F.md5(F.concat(F.coalesce(F.concat(F.lit("k"), key.cast("string")), F.lit("")), F.lit("\n"),
                                  F.coalesce(text, F.lit("")))))


def rows_once(docs: DataFrame, chosen: DataFrame, prints: DataFrame, key: str, text: str) -> DataFrame:
    """One row of ``docs`` for each digest in ``chosen``, with all its columns.

    ``prints`` holds the digest of every row of ``docs`` in a column ``row``, as
    :func:`row_print` gives it, and ``chosen`` distinct ones. Only rows that
    repeat both key and text are grouped, so other texts are moved once.
    """
    repeated = prints.groupBy("row").agg(F.count("*").alias("n")).where("n > 1").select("row")
    marked = docs.withColumn("_row", row_print(docs[key], docs[text]))

    def having(wanted: DataFrame) -> DataFrame:
        right = wanted.select(F.col("row").alias("_wanted")).hint("shuffle_hash")
        return marked.join(right, F.col("_row") == F.col("_wanted"), "left_semi")

    several = chosen.join(repeated, "row", "left_semi")
    if several.isEmpty():
        return having(chosen).drop("_row")
    return having(chosen.join(repeated, "row", "left_anti")).unionByName(
        having(several).dropDuplicates(["_row"])).drop("_row")
