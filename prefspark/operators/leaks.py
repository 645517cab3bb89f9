"""Groups of pairs that share texts, and a split into training and test that keeps them whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefspark.functions.text import token_pieces
from prefspark.operators.ordering import materialized


def smallest_linked(links: DataFrame) -> DataFrame:
    """``(node, root)``: the smallest node that each linked one reaches, however long the way.

    ``links`` has numbers ``a`` and ``b``. In turns, every node's larger
    neighbours and then its smaller ones are handed to its smallest. Links never
    become more, and the number of turns grows with the logarithm of the longest way.
    """
    def lowest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("a").agg(F.min("b").alias("low"))

    links = materialized(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = both.join(lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        low = lowest(up)
        handed = materialized(up.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                              .unionByName(low.select("a", F.col("low").alias("b"))).distinct())
        if handed.exceptAll(links).isEmpty() and links.exceptAll(handed).isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links = handed


def split_without_leaks(pairs: DataFrame, position: str = "position", tenth: int = 10) -> DataFrame:
    """Add ``group_id`` and ``split``, so that no text with words is in both splits.

    Rows with an equal prompt or reply belong together, and so do all that such
    rows link. Texts are equal if they have the same pieces in the same order;
    null texts and those without pieces link nothing. ``position`` numbers the
    rows. A group is known by its smallest position, and one in ``tenth`` is
    ``test``, but never the group with the most rows.
    """
    pairs = materialized(pairs)
    pieces = F.transform(F.array("prompt", "chosen", "rejected"), lambda text: F.array_join(token_pieces(text), "\n"))
    texts = materialized(pairs.select(F.col(position).alias("row"), F.explode(
        F.array_distinct(F.filter(pieces, lambda text: text != ""))).alias("text")).select("row", F.sha2("text", 256).alias("text")))
    first = texts.groupBy("text").agg(F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    roots = smallest_linked(texts.join(first, "text").select(F.col("row").alias("a"), F.col("first").alias("b")))
    grouped = materialized(pairs.join(roots, pairs[position] == roots["node"], "left").withColumn(
        "group_id", F.coalesce("root", position)).drop("node", "root"))
    largest = grouped.groupBy("group_id").count().orderBy(F.desc("count"), "group_id").first()
    test = (F.col("group_id") % tenth == 0) & (F.col("group_id") != F.lit(largest and largest["group_id"]))
    return grouped.withColumn("split", F.when(test, "test").otherwise("train"))
