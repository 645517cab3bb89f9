"""A Merkle tree over a dataset's rows: one root to publish, and a proof for every row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prefspark.operators.ordering import materialized, with_positions

#: Children of an inner node.
FANOUT = 3
#: Tree levels that are built in one task's group of rows, which has 3 ** LEVELS at most.
LEVELS = 6


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row's values, as lowercase hex.

    Every value counts as its UTF-8 byte count, ``:`` and its text; null as ``-``.
    So no two different rows give the same input.
    """
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(digest: Column, path: Column) -> Column:
    """The root that a row's digest leads to through its path of siblings."""
    return F.aggregate(path, digest, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def siblings_digest(path: Column) -> Column:
    """SHA-256 of all siblings on a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["left"], run["right"])), ""), 256)


def _subtrees(nodes: DataFrame) -> DataFrame:
    """Join up to ``LEVELS`` levels above ``nodes``, in groups of neighbours.

    ``nodes`` has ``tree``, ``place`` (dense from 0 in its tree), ``size`` (nodes
    of the tree at this level) and ``digest``. Adds ``path``, the siblings on the
    way up, and ``top``, the digest above it, on the group's first row only.

    At every level a node's digest stands on the row of its first leaf, so the
    other children lie at fixed distances before and behind it.
    """
    group = Window.partitionBy("tree", "group").orderBy("place")
    so_far = group.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = nodes.withColumn("group", F.floor(F.col("place") / FANOUT**LEVELS)).withColumn("node0", F.col("digest"))
    width = 1
    for level in range(LEVELS):
        node, at = F.col(f"node{level}"), F.floor(F.col("place") / width)
        count = F.ceil(F.col("size") / width)
        slot, run = at % FANOUT, F.least(F.lit(FANOUT), count - (at - at % FANOUT))
        rows = rows.withColumns({
            "back2": F.lag(node, 2 * width).over(group), "back1": F.lag(node, width).over(group),
            "next1": F.lead(node, width).over(group), "next2": F.lead(node, 2 * width).over(group)})
        none = F.lit("")
        left = F.when(slot == 1, F.col("back1")).when(slot == 2, F.concat("back2", "back1")).otherwise(none)
        right = F.concat(F.when(slot + 1 < run, F.col("next1")).otherwise(none),
                         F.when(slot + 2 < run, F.col("next2")).otherwise(none))
        first, joined = node.isNotNull(), count > 1
        rows = rows.withColumns({
            f"run{level}": F.when(first & joined, F.struct(left.alias("left"), right.alias("right"))),
            f"node{level + 1}": F.when(first & (slot == 0), F.when(
                joined, F.sha2(F.concat(node, right), 256)).otherwise(node))})
        rows = rows.drop("back2", "back1", "next1", "next2")
        width *= FANOUT
    runs = F.array(*[F.last(f"run{level}", ignorenulls=True).over(so_far) if level else F.col("run0")
                     for level in range(LEVELS)])
    return rows.withColumn("runs", runs).select(
        *nodes.columns, "group", F.filter("runs", lambda run: run.isNotNull()).alias("path"),
        F.col(f"node{LEVELS}").alias("top"))


def _climb(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """The rows of :func:`_subtrees` from the leaves up, and ``(tree, top)``: each tree's root."""
    storeys = []
    while True:
        storeys.append(_subtrees(nodes))
        nodes = materialized(storeys[-1].where("top IS NOT NULL").select(
            "tree", F.col("group").alias("place"), F.ceil(F.col("size") / FANOUT**LEVELS).alias("size"),
            F.col("top").alias("digest")))
        if largest <= FANOUT**LEVELS:
            return storeys, nodes.select("tree", F.col("digest").alias("top"))
        largest = -(-largest // FANOUT**LEVELS)


def _descend(storeys: list[DataFrame], crown: DataFrame) -> DataFrame:
    """The lowest rows with their whole paths.

    ``crown`` has one row per tree: ``tree``, ``rest``, the path above its root,
    and columns to hand down. Every join is by a group of 729 rows at most, so
    a tree with most rows is spread.
    """
    down = crown.withColumn("group", F.lit(0).cast("long"))
    for storey in reversed(storeys):
        inner = [] if storey is storeys[0] else ["digest"]
        down = storey.drop("top", *inner).join(down, ["tree", "group"]).withColumn(
            "rest", F.concat("path", "rest")).drop("group", "path", "size").withColumnRenamed("place", "group")
    return down.withColumnRenamed("rest", "path")


def merkle_manifest(docs: DataFrame, columns: Sequence[str], key: str = "doc_id", group: str = "source",
                    carry: Column | None = None) -> DataFrame:
    """Digest, group root, dataset root and proof path of every row.

    A row's leaf is the :func:`row_digest` of ``columns``.
    The leaves of a group ascend by key (null first); every three neighbours,
    fewer at the end, become the digest of their digests in a row, until one node
    is left. The groups' nodes, ordered by group (null first, by bytes), lead to
    the root likewise. So one changed row changes its group's root and the
    dataset's, and a single row can be checked with its path alone.

    Returns the key, ``leaf``, ``subroot``, ``root`` and ``path``: an array of
    ``left`` and ``right``, the siblings at each level from the leaf up, for
    :func:`folded`; with ``carry``, also that value of each row as ``carried``.
    Rows are numbered by a range exchange and then meet in groups of 729
    neighbours, so neither a group with most rows nor a long table ends in one
    task. Null keys and groups have their own place in the order, null and empty
    texts have different leaves, and rows that repeat a key are ordered by their
    leaves. Other columns are not read. An empty table gives no rows.
    """
    placed = with_positions(docs.select(
        docs[key].alias("key"), docs[group].alias("group_key"),
        row_digest([docs[c] for c in columns]).alias("digest"),
        (F.lit(None).cast("string") if carry is None else carry).alias("carried")),
        ["group_key", "key", "digest"], stable_input=True)
    groups = with_positions(placed.groupBy("group_key").agg(
        F.min("position").alias("tree"), F.count("*").alias("size")), ["group_key"], position="rank",
        unique_keys=True)
    number, largest = groups.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()

    # A group is known by the position of its first row, which is never null.
    spans = groups.select(F.col("group_key").alias("same"), "tree", "size")
    storeys, tops = _climb(placed.join(spans, F.col("group_key").eqNullSafe(F.col("same"))).select(
        "tree", (F.col("position") - F.col("tree")).alias("place"), "size", "digest", "key", "carried"), largest)
    upper, root = _climb(groups.join(tops, "tree").select(
        F.lit(0).cast("long").alias("tree"), F.col("rank").alias("place"), F.lit(number).alias("size"),
        F.col("top").alias("digest"), F.col("tree").alias("below")), number)
    top = root.first()
    none = F.array().cast("array<struct<left:string,right:string>>")
    crown = _descend(upper, docs.sparkSession.range(1).select(F.col("id").alias("tree"), none.alias("rest"))).select(
        F.col("below").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("rest"))
    found = _descend(storeys, crown).select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot",
        F.lit(top and top["top"]).cast("string").alias("root"), "path", "carried")
    return found if carry is not None else found.drop("carried")
