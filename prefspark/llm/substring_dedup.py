"""Passages that repeat across documents, by MinHash banding of paragraphs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prefspark.llm.components import connected_components
from prefspark.llm.scratch import Scratch
from prefspark.llm.words import lower_words

#: Words in a paragraph, and neighbouring places of which at least one starts a
#: paragraph. A repeat of WORDS + PLACES - 1 = 50 words always holds a whole one.
WORDS, PLACES = 24, 27
#: Words in a shingle; bands of two minimum hashes each. Two paragraphs with a
#: Jaccard similarity of 0.82, the least above 0.8, share a band with a probability of 0.96.
SHINGLE, BANDS = 5, 3
#: Paragraphs of one band that a task compares at once, about.
TILE = 1000
#: A passage with over one in this many places is joined apart; there are fewer such passages than this.
HOT = 1000
#: Characters of the texts whose words are hashed together.
TOGETHER = 1_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.random.default_rng(11).integers(1 << 62, (1 << 63) - 1, 2 * BANDS + WORDS).astype(
    np.uint64) | np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * _ODD
    return x ^ x >> np.uint64(29)


def _rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each place, of the ``width`` values from there; the last places see zeros behind the end."""
    padded = np.concatenate((hashes, np.zeros(width - 1, np.uint64)))
    total = np.zeros(len(hashes), np.uint64)
    for i in range(width):
        total = _mix(total + padded[i:i + len(hashes)])
    return total


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` neighbouring values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def word_hashes(text: str | None) -> np.ndarray:
    """XXH3 of each lower-cased word of a text; null has none."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, lower_words(text))), np.uint64)


def paragraph_starts(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Where paragraphs start in texts that lie one behind the other.

    ``sizes`` counts each text's words. Of every ``PLACES`` neighbouring places
    where a whole paragraph fits, the one with the smallest hash of three words
    starts one. So a passage has the same paragraphs wherever it is pasted. A
    text with fewer places has one start, and one under ``WORDS`` words none.
    """
    sizes = sizes[sizes > 0]
    if not len(sizes):
        return np.empty(0, np.int64)
    ends = np.cumsum(sizes)
    room = np.repeat(ends, sizes) - np.arange(len(hashes))
    marks = np.where(room >= WORDS, _rolling(hashes, 3) | np.uint64(1), np.uint64(2**64 - 1))
    low = _sliding(np.concatenate((marks, np.full(PLACES - 1, 2**64 - 1, np.uint64))), PLACES, np.minimum)
    low[room < WORDS + PLACES - 1] = 0
    highest = _sliding(np.concatenate((np.zeros(PLACES - 1, np.uint64), low)), PLACES, np.maximum)
    least = np.where(sizes < WORDS + PLACES - 1, np.minimum.reduceat(marks, ends - sizes), 0)
    return np.flatnonzero(((highest == marks) | (np.repeat(least, sizes) == marks)) & (room >= WORDS))


def paragraph_prints(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each paragraph's words, in their order."""
    total = np.zeros(len(starts), np.uint64)
    for i in range(WORDS):
        total += _mix(hashes[starts + i]) * _MULTIPLIERS[i - WORDS]
    return _mix(total).view(np.int64)


def paragraph_shingles(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A row of shingle hashes for each paragraph."""
    return _rolling(hashes, SHINGLE)[starts[:, None] + np.arange(WORDS - SHINGLE + 1)]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """A row of ``BANDS`` keys for each paragraph's shingles."""
    lows = [(shingles * m).min(axis=1) for m in _MULTIPLIERS[:2 * BANDS]]
    return np.column_stack([_mix(_mix(lows[2 * b] + np.uint64(b)) + lows[2 * b + 1])
                            for b in range(BANDS)]).view(np.int64)


def similar_links(shingles: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set of shingles, the first set it is linked to in any number of steps."""
    if len(shingles) == 2:
        a, b = (set(s.tolist()) for s in shingles)
        return np.array([0, int(len(a & b) < similarity * len(a | b))])
    shingles = [np.unique(s) for s in shingles]
    values, place = np.unique(np.concatenate(shingles), return_inverse=True)
    sizes = np.array([len(s) for s in shingles])
    has = np.zeros((len(shingles), len(values)), np.float32)
    has[np.repeat(np.arange(len(shingles)), sizes), place] = 1
    shared = has @ has.T
    near = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-6
    label = np.arange(len(shingles))
    while True:
        low = np.where(near, label, len(label)).min(axis=1)
        if (low == label).all():
            return label
        label = low


def _slices(texts: pd.Series) -> Iterator[slice]:
    """Runs of rows with about ``TOGETHER`` characters each."""
    part = texts.str.len().fillna(0).cumsum().to_numpy() // TOGETHER
    if not len(texts):
        return
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    yield from map(slice, edges[:-1], edges[1:])


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      similarity: float = 0.8) -> DataFrame:
    """Documents that share passages with others, and where those passages lie.

    Paragraphs are runs of ``WORDS`` words whose starts follow from the words
    (see :func:`paragraph_starts`), so they may overlap. Paragraphs of different
    documents meet if a band of their MinHash signatures is equal. Equal ones are
    one class from the start; for others the exact Jaccard similarity of the
    five-word shingles decides. A crowded band is compared tile by tile, so no
    task holds more than two tiles of it, and yields one link per paragraph and
    tile, not all pairs. Linked paragraphs form one class; those of the
    document with the smallest key stay and the others are removals.

    Every repeat of 50 words or more is found, and none that keeps paragraphs under
    the similarity (with 0.8, a repeat of under ``WORDS - 2`` words).
    Returns a row per document with paragraphs in classes that two documents or
    more share: the key, ``repeated_words``, ``removed_words`` (words under any
    such paragraph, or any removal) and ``passages``, an array of ``start_word``,
    ``n_words``, ``passage_id`` and ``kept``. Null and empty texts, and null
    keys, are never listed; rows that repeat a key count as one document. Other
    columns, whatever their names, are not read.
    """
    scratch = Scratch(docs.sparkSession)
    kind = docs.schema[key].dataType.simpleString()
    source = docs.select(docs[key].alias("id"), docs[text].alias("text")).where("id IS NOT NULL")
    bands = [f"band{b}" for b in range(BANDS)]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in _slices(batch["text"]):
                found = [word_hashes(body) for body in batch["text"].iloc[rows]]
                sizes = np.array([len(x) for x in found])
                hashes = np.concatenate(found)
                starts = paragraph_starts(hashes, sizes)
                ends = np.cumsum(sizes)
                row = np.searchsorted(ends, starts, "right")
                out = pd.DataFrame(band_keys(paragraph_shingles(hashes, starts)), columns=bands)
                out["id"] = batch["id"].iloc[rows].to_numpy()[row]
                out["start"] = starts - (ends - sizes)[row]
                out["passage"] = paragraph_prints(hashes, starts)
                yield out

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints, shingles = [np.empty(0, np.int64)], []
            for body, starts in zip(batch["text"], batch["starts"], strict=True):
                hashes = word_hashes(body)
                starts = np.asarray(starts, np.int64)
                starts = starts[starts + WORDS <= len(hashes)]
                prints.append(paragraph_prints(hashes, starts))
                shingles += [row.tobytes() for row in paragraph_shingles(hashes, starts)]
            yield pd.DataFrame({"passage": np.concatenate(prints), "shingles": shingles})

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for ids, members in zip(batch["passages"], batch["members"], strict=True):
                first = similar_links([np.frombuffer(m, np.uint64) for m in members], similarity)
                linked = first != np.arange(len(ids))
                a.append(ids[linked])
                b.append(ids[first[linked]])
            yield pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    schema = ", ".join(f"{c} long" for c in [*bands, "start", "passage"])
    places = scratch.keep(source.mapInPandas(cut, f"{schema}, id {kind}"), "places")
    once = scratch.keep(places.groupBy("passage").agg(
        F.min(F.struct("id", "start")).alias("first"), F.max("id").alias("last"), F.count("*").alias("n"),
        F.first(F.array(*bands)).alias("bands")), "once")
    owner = F.when(F.col("first.id") == F.col("last"), F.hash("last"))
    band = Window.partitionBy("band")
    met = scratch.keep(once.select("passage", owner.alias("owner"), F.explode("bands").alias("band")).select(
        "band", "passage", F.count("*").over(band).alias("size"), F.count("owner").over(band).alias("owned"),
        F.min("owner").over(band).alias("low"), F.max("owner").over(band).alias("high")).where(
        "size > 1 AND (owned < size OR low != high)").select("band", "passage", "size"), "met")
    # Stored first, so that its size is known and a small one spares the texts a shuffle.
    wanted = scratch.keep(once.join(met.select("passage").distinct(), "passage").groupBy("first.id").agg(
        F.collect_list("first.start").alias("starts")), "wanted")
    shingled = source.join(wanted, "id").select("text", "starts").mapInPandas(
        look_up, "passage long, shingles binary").dropDuplicates(["passage"])
    dealt = met.withColumn("tiles", F.ceil(F.col("size") / TILE).cast("int")).join(shingled, "passage").withColumn(
        "own", F.pmod(F.xxhash64("passage"), "tiles").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    links = dealt.groupBy("band", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y")).agg(
        F.collect_list("passage").alias("passages"), F.collect_list("shingles").alias("members")).where(
        F.size("members") > 1).select("passages", "members").mapInPandas(verify, "a long, b long")
    classes = connected_components(links, scratch).withColumnRenamed("node", "passage")
    alone = once.join(classes, "passage", "left_anti").where("first.id != last").select(
        "passage", F.col("passage").alias("passage_id"), "first", "n")
    member = once.join(classes, "passage")
    linked = member.join(member.groupBy("component").agg(
        F.min("first").alias("earliest"), F.max("last").alias("latest")).where("earliest.id != latest"),
        "component").select("passage", F.col("component").alias("passage_id"), F.col("earliest").alias("first"), "n")
    shared = scratch.keep(alone.unionByName(linked), "shared")
    often = places.count() // HOT
    hot = F.broadcast(shared.where(F.col("n") > often))
    spots = places.select("id", "start", "passage")
    found = spots.join(hot, "passage").unionByName(
        spots.join(hot, "passage", "left_anti").join(shared.where(F.col("n") <= often), "passage"))
    passage = F.struct(F.col("start").alias("start_word"), F.lit(WORDS).cast("long").alias("n_words"), "passage_id",
                       (F.col("id") == F.col("first.id")).alias("kept"))

    def covered(passages: Column) -> Column:
        """Words under at least one of some passages in order of their starts."""
        starts = F.transform(passages, lambda p: p["start_word"])
        return F.aggregate(F.zip_with(starts, F.slice(starts, 2, F.greatest(F.size(starts), F.lit(1))), lambda s, t: (
            F.least(F.coalesce(t - s, F.lit(WORDS)), F.lit(WORDS)))), F.lit(0).cast("long"), lambda a, n: a + n)

    return found.groupBy("id").agg(F.array_sort(F.collect_list(passage)).alias("passages")).select(
        F.col("id").alias(key), covered(F.col("passages")).alias("repeated_words"),
        covered(F.filter("passages", lambda p: ~p["kept"])).alias("removed_words"), "passages")
