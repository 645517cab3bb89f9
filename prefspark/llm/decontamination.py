"""Benchmark passages in documents, found by fingerprints of item-sized windows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prefspark.llm.scratch import Scratch
from prefspark.llm.words import rows_with_ids, word_hashes

#: Words in a shingle.
SHINGLE = 5
#: Bits in which the fingerprints of a window and an item may differ. Windows
#: that reach a similarity of 0.8 differ in about 10 bits, 3 either way.
RADIUS = 20
#: Benchmark words that one broadcast holds; a larger benchmark runs in blocks.
BLOCK_WORDS = 1_000_000

_LANES = (1 << 32) | 1


def _simhash(hashes: Column) -> Column:
    """64-bit majority of an array of word hashes; two bits are counted in each long."""
    counts = F.transform(F.sequence(F.lit(0), F.lit(31)), lambda j: F.aggregate(
        hashes, F.lit(0).cast("long"), lambda total, x: total + F.call_function(
            "shiftrightunsigned", x, j).bitwiseAND(F.lit(_LANES))))
    half = F.size(hashes)

    def bits(count: Column, j: Column) -> Column:
        low = F.when(count.bitwiseAND(F.lit((1 << 32) - 1)) * 2 > half, F.lit(1).cast("long"))
        high = F.when(F.call_function("shiftrightunsigned", count, F.lit(32)) * 2 > half,
                      F.lit(1 << 32))
        zero = F.lit(0).cast("long")
        return F.call_function("shiftleft", low.otherwise(zero).bitwiseOR(high.otherwise(zero)), j)

    return F.aggregate(F.transform(counts, bits), F.lit(0).cast("long"),
                       lambda all_, some: all_.bitwiseOR(some))


def _anchors(hashes: str) -> Column:
    """Hashes of the five-word shingles in an array of word hashes."""
    return F.transform(F.sequence(F.lit(0), F.size(hashes) - SHINGLE),
                       lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(SHINGLE)]))


def _numbered(sorted_hashes: str) -> Column:
    """A sorted array with the n-th repeat of a value made different by n."""
    return F.transform(sorted_hashes, lambda x, i: F.xxhash64(
        x, i + 1 - F.array_position(sorted_hashes, x)))


def _masks(blocks: int) -> list[int]:
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:], strict=False)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id",
                          text: str = "text", item: str = "item_id", item_text: str = "text",
                          similarity: float = 0.8, radius: int = RADIUS) -> DataFrame:
    """Benchmark items that a document repeats, with the most similar passage.

    A window is as long as an item, or ends with the document. Windows begin
    where a five-word shingle of some item of that length stands: any other
    window can be moved to the next such place without losing a shared shingle.
    A window's SimHash is cut into ``radius + 1`` blocks, of which one at least
    equals the item's if they differ in ``radius`` bits or fewer; the pairs this
    index finds are then compared by the shingles they share, repeats counted:
    shared / (window's + item's - shared) must reach ``similarity``.

    Words are lower-cased and split at white space. Items and documents of
    fewer than five words, null texts among them, match nothing. Repeated keys
    count as one document, a null key as one more. Returns the key, the item's
    key, ``similarity``, ``distance`` in bits, ``start_word`` and ``n_words``.
    """
    masks = _masks(radius + 1)
    scratch = Scratch(docs.sparkSession)
    worded = scratch.keep(benchmark.select(
        F.col(item).alias("item"), word_hashes(F.col(item_text)).alias("words")).where(
        F.size("words") >= SHINGLE), "benchmark_words")
    items = scratch.keep(
        worded.withColumn("anchors", F.array_sort(_anchors("words"))).select(
            "item", F.size("words").alias("n"), _simhash(F.col("words")).alias("item_print"),
            "anchors", _numbered("anchors").alias("item_shingles")), "items")
    total = items.agg(F.sum("n")).first()[0] or 0
    blocks = -(-total // BLOCK_WORDS) or 1

    last = F.size("words") - SHINGLE
    places = docs.select(F.col(key).alias("id"), word_hashes(F.col(text)).alias("words")).select(
        "id", "words", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("start")).withColumn(
        "anchor", F.xxhash64(*[F.get("words", F.col("start") + k) for k in range(SHINGLE)]))

    def search(some: DataFrame) -> DataFrame:
        lengths = some.select(F.explode("anchors").alias("anchor"), "n").distinct()
        windows = places.join(F.broadcast(lengths), "anchor").select(
            "id", "start", "n", F.slice("words", F.col("start") + 1, F.col("n")).alias("window"))
        # Never null, or a null test would move below and copy each text for each of its words.
        probes = windows.withColumn("print", F.coalesce(_simhash(F.col("window")), F.lit(0).cast(
            "long"))).select(
            "*", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in masks])).alias(
                "block", "bits"))
        index = some.select("item", F.col("n").alias("item_n"), "item_print", "item_shingles", F.posexplode(F.array(
            *[F.col("item_print").bitwiseAND(F.lit(m)) for m in masks])).alias("item_block", "item_bits"))
        differ = F.col("print").bitwiseXOR(F.col("item_print"))
        first = reduce(lambda other, b: F.when(differ.bitwiseAND(F.lit(masks[b])) == 0, b).otherwise(
            other), reversed(range(len(masks))), F.lit(-1))
        # Null-safe, so that no fingerprint is worked out once more for a null test.
        near = probes.join(F.broadcast(index), F.col("n").eqNullSafe(F.col("item_n"))
                           & F.col("block").eqNullSafe(F.col("item_block"))
                           & F.col("bits").eqNullSafe(F.col("item_bits"))).where(
            (F.bit_count(differ) <= radius) & (first == F.col("block")))
        found = near.withColumn("sorted", F.array_sort(_anchors("window"))).withColumn(
            "shingles", _numbered("sorted")).withColumn(
            "shared", F.size(F.array_intersect("shingles", "item_shingles")))
        return found.select("id", "item", (F.col("shared") / (
            F.size("shingles") + F.size("item_shingles") - F.col("shared"))).alias("similarity"),
            F.bit_count(differ).alias("distance"), "start", F.size("window").alias("n_words"))

    found = reduce(DataFrame.unionByName, [
        search(items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == b) if blocks > 1 else items)
        for b in range(blocks)])
    # Tested after the grouping: a filter before it would move into the join
    # above and work out each pair's shingles many times.
    best = found.groupBy("id", "item").agg(F.max(F.struct(
        "similarity", (-F.col("distance")).alias("distance"), (-F.col("start")).alias("start"),
        "n_words")).alias("best")).where(F.col("best.similarity") >= similarity)
    return best.select(F.col("id").alias(key), F.col("item").alias(item), "best.similarity",
                       (-F.col("best.distance")).alias("distance"),
                       (-F.col("best.start")).alias("start_word"), "best.n_words")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Documents that repeat no benchmark item, with all their columns."""
    return rows_with_ids(docs, contaminated_passages(docs, benchmark, key, text).select(key).distinct(),
                         key, "left_anti")
