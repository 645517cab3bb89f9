"""Near duplicates by SimHash fingerprints and Burkhard-Keller trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prefspark.llm.components import connected_components
from prefspark.llm.scratch import Scratch
from prefspark.llm.words import lower_words, row_print, rows_once

#: Fingerprints in one tree; fuller shards are linked through midpoints.
TREE_NODES = 1024
_SEED = 42
_ROWS = 1 << 16


def simhash(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A bit is set when it is set in over half the shingles' XXH64 values. A text
    with fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = lower_words(text)
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    count = len(words) - width + 1
    spans = zip(starts[:count].tolist(), ends[width - 1:].tolist(), strict=True)
    hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(line[s:e], _SEED) for s, e in spans]),
                           np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(hashes[i:i + _ROWS], axis=1).sum(axis=0, dtype=np.int64)
               for i in range(0, count, _ROWS))
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


class BKTree:
    """Fingerprints in a tree whose edges carry the Hamming distance to the parent."""

    def __init__(self) -> None:
        self._root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self._root is None:
            self._root = (value, {})
            return
        node, children = self._root
        while distance := (node ^ value).bit_count():
            if distance not in children:
                children[distance] = (value, {})
                return
            node, children = children[distance]

    def within(self, value: int, radius: int) -> list[int]:
        """Stored values at most ``radius`` bits away.

        By the triangle inequality only edges within ``radius`` of the distance
        to a node can lead to them.
        """
        found, waiting = [], [self._root] if self._root else []
        while waiting:
            node, children = waiting.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            for edge in range(distance - radius, distance + radius + 1):
                if edge in children:
                    waiting.append(children[edge])
        return found


def tree_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join, directly or in steps, all values within ``radius`` bits."""
    tree, group = BKTree(), {}

    def top(value: int) -> int:
        while group[value] != value:
            group[value] = group[group[value]]
            value = group[value]
        return value

    links = []
    for value in values:
        group[value] = value
        for near in tree.within(value, radius):
            if (a := top(value)) != (b := top(near)):
                group[a] = b
                links.append((value, near))
        tree.add(value)
    return links


def _shards(fingerprint: Column, radius: int) -> Column:
    """Keys of which two fingerprints within ``radius`` bits share at least one.

    Of ``radius + 2`` blocks at least two are equal, so each pair of blocks is a key.
    """
    edges = [64 * i // (radius + 2) for i in range(radius + 3)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:], strict=False)]
    signed = [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(masks, 2)]
    return F.array(*[F.struct(F.lit(i).alias("pair"), fingerprint.bitwiseAND(F.lit(mask)).alias("bits"))
                     for i, mask in enumerate(signed)])


def _links(nodes: DataFrame, radius: int, scratch: Scratch) -> DataFrame:
    """Links between distinct fingerprints (column ``fingerprint``) within ``radius`` bits."""
    dealt = nodes.select("fingerprint", F.explode(_shards(F.col("fingerprint"), radius)).alias("shard"))
    sizes = dealt.groupBy("shard").agg(F.count("*").alias("size")).where("size > 1")
    shared = scratch.keep(dealt.join(sizes, "shard"), "shards")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [link for shard in batch["members"]
                     for link in tree_links([int(v) & (1 << 64) - 1 for v in shard], radius)]
            yield pd.DataFrame(np.array(found, np.uint64).reshape(-1, 2).astype(np.int64),
                               columns=["a", "b"])

    trees = shared.where(F.col("size") <= TREE_NODES).groupBy("shard").agg(
        F.collect_list("fingerprint").alias("members")).select("members").mapInPandas(
        search, "a long, b long")

    flips = [sum(1 << bit for bit in bits) for n in range(radius // 2 + 1)
             for bits in combinations(range(64), n)]
    points = F.array(*[F.lit(int(np.uint64(flip).astype(np.int64))) for flip in flips])
    met = shared.where(F.col("size") > TREE_NODES).select("fingerprint").distinct().select(
        "fingerprint", F.explode(points).alias("flip")).groupBy(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point")).agg(
        F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
    middle = met.select(F.explode("members").alias("a"), F.array_min("members").alias("b"))
    return trees.unionByName(middle)


def _placed(docs: DataFrame, key: str, text: str, shingle: int, radius: int, scratch: Scratch) -> tuple[
        DataFrame, DataFrame]:
    """Every row's fingerprint, and each fingerprint's first row and component."""
    if radius % 2 or not 0 <= radius <= 8:
        raise ValueError("radius must be 0, 2, 4, 6 or 8")

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).astype(np.int64))

    prints = scratch.keep(docs.select(F.col(key).alias("id"), row_print(F.col(key), F.col(text)).alias("row"),
                                      fingerprint(text).alias("fingerprint")), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min(F.struct(
        F.col("id").isNull().alias("no_id"), "id", "row")).alias("first"))
    found = connected_components(_links(nodes, radius, scratch), scratch)
    placed = nodes.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    return prints, placed


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle: int = 3, radius: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked within ``radius`` bits.

    Documents with one fingerprint collapse before any search. Distinct
    fingerprints are dealt to shards by pairs of equal bit blocks, so every
    link lies inside a shard, and each shard's tree is searched where it is
    built. A shard of more than ``TREE_NODES`` is linked without comparing its
    members: two fingerprints within ``radius`` bits both lie within half of it
    from some point between them, and a point has a bounded number of neighbours.

    ``radius`` must be even. Null and empty texts have fingerprint 0 and link
    like any other. A null key comes after all others. An empty table gives no
    rows. Returns the key, ``fingerprint`` (long) and ``component_id``, the
    smallest key reachable over links.
    """
    prints, placed = _placed(docs, key, text, shingle, radius, Scratch(docs.sparkSession))
    smallest = placed.groupBy("component").agg(F.min("first.id").alias("component_id"))
    answer = placed.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(answer, "fingerprint").select(
        F.col("id").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle: int = 3, radius: int = 2) -> DataFrame:
    """One document of each group of near duplicates, the smallest key, with all columns.

    Of rows that repeat that key, or share a null key, one stays.
    """
    scratch = Scratch(docs.sparkSession)
    prints, placed = _placed(docs, key, text, shingle, radius, scratch)
    chosen = placed.groupBy("component").agg(F.min("first").alias("first")).select("first.row")
    return rows_once(docs, scratch.keep(chosen, "chosen"), prints, key, text)
