"""Token ids in compressed files that can be read from any position."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from prefspark.llm.vocabulary import encoder, send_vocabulary

#: Token ids that one grammar covers, about; a document is never cut.
SHARD_IDS = 1 << 21
#: Replacement passes over a shard, and repeats that earn a pair a rule.
PASSES, LEAST = 4, 12
#: Symbols below this take two bytes each.
_SHORT = 1 << 16


def compress(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """A grammar for a sequence of ids, as Re-Pair builds it.

    Each pass counts all neighbouring pairs and replaces the most frequent ones
    by new symbols, from the left where they overlap. Returns the first new
    symbol, each rule's pair, the number of ids each rule stands for, and the
    remaining symbols.
    """
    symbols = ids.astype(np.uint32)
    base = int(symbols.max()) + 1 if len(symbols) else 0
    pairs, lengths = np.empty((0, 2), np.uint32), np.empty(0, np.int64)
    room = _SHORT - base if base < _SHORT else _SHORT
    wide = np.uint64 if base >= _SHORT else np.uint32
    shift = wide(32 if base >= _SHORT else 16)
    for passes in range(PASSES, 0, -1):
        if len(symbols) < 2 or not room:
            break
        code = symbols[:-1].astype(wide) << shift | symbols[1:].astype(wide)
        ordered = np.sort(code)
        starts = np.concatenate(([0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1))
        counts = np.diff(starts, append=len(ordered))
        often = np.flatnonzero(counts >= LEAST)
        most = max(1, room // passes)
        if len(often) > most:
            often = often[np.argpartition(-counts[often], most)[:most]]
        if not len(often):
            break
        chosen = ordered[starts[often]]
        slot = lambda x: (x.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)
        table = np.full(1 << 20, -1, np.int32)
        table[slot(chosen)] = np.arange(len(chosen))
        rule = table[slot(code)]
        at = np.flatnonzero(rule >= 0)
        at = at[chosen[rule[at]] == code[at]]
        run = np.concatenate(([True], np.diff(at) > 1)) if len(at) else np.empty(0, bool)
        place = np.arange(len(at))
        at = at[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
        rule = rule[at]
        found = np.bincount(rule, minlength=len(chosen)) > 0
        used, number = np.flatnonzero(found), (np.cumsum(found) - 1)[rule]
        left = (chosen[used] >> shift).astype(np.uint32)
        right = (chosen[used] & wide((1 << int(shift)) - 1)).astype(np.uint32)
        sizes = np.concatenate((np.ones(base, np.int64), lengths))
        symbols[at] = base + len(pairs) + number
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols = symbols[keep]
        pairs = np.concatenate((pairs, np.column_stack((left, right))))
        lengths = np.concatenate((lengths, sizes[left] + sizes[right]))
        room -= len(used)
    return base, pairs, lengths, symbols


def expand(base: int, pairs: np.ndarray, lengths: np.ndarray, symbols: np.ndarray,
           start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a compressed sequence; only their symbols are expanded."""
    if start or stop is not None:
        ends = np.cumsum(np.concatenate((np.ones(base, np.int64), lengths))[symbols])
        stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
        first = int(np.searchsorted(ends, start, "right"))
        last = int(np.searchsorted(ends, stop, "left")) + 1
        before = int(ends[first - 1]) if first else 0
        return expand(base, pairs, lengths, symbols[first:last])[start - before:stop - before]
    symbols = symbols.astype(np.uint32)
    while len(new := np.flatnonzero(symbols >= base)):
        rules = pairs[symbols[new] - base]
        width = np.ones(len(symbols), np.int64)
        width[new] = 2
        at = (np.cumsum(width) - width)[new]
        symbols = np.repeat(symbols, width)
        symbols[at], symbols[at + 1] = rules[:, 0], rules[:, 1]
    return symbols


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode whole texts and write their ids in ascending key order to a new folder.

    The folder holds Parquet files, so any file system Spark writes to will do.
    A row is one shard: whole documents of about ``SHARD_IDS`` ids, their keys
    and id counts, and the ids as a grammar (``base``, ``rules``,
    ``rule_lengths``, ``symbols``; little-endian integers). ``part`` and
    ``first`` place it: parts follow each other, and ``first`` counts the part's
    ids before the shard.

    A document is its text's ids, without special tokens, and ``end_id``; null
    and empty texts are just that id. Null keys come first; rows that repeat a
    key are documents of their own, next to each other.
    """
    sent = send_vocabulary(docs.sparkSession, vocabulary)
    end = np.array([end_id], "<u4").tobytes()

    def shard(part: int, first: int, keys: list, texts: list[bytes]) -> pd.DataFrame:
        base, pairs, lengths, symbols = compress(np.frombuffer(b"".join(texts), "<u4"))
        small = base + len(pairs) <= _SHORT
        return pd.DataFrame({
            "part": [part], "first": [first], "keys": [keys], "counts": [[len(t) // 4 for t in texts]],
            "base": [base], "rules": [pairs.astype("<u4").tobytes()],
            "rule_lengths": [lengths.astype("<u4").tobytes()],
            "symbol_bytes": [2 if small else 4],
            "symbols": [symbols.astype("<u2" if small else "<u4").tobytes()]})

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, part = encoder(sent), TaskContext.get().partitionId()
        keys, texts, held, first = [], [], 0, 0
        for batch in batches:
            for name, ids in zip(batch["id"], words.encode_all(batch["text"].tolist()), strict=True):
                keys.append(None if pd.isna(name) else name)
                texts.append(ids + end)
                held += len(texts[-1]) // 4
                if held >= SHARD_IDS:
                    yield shard(part, first, keys, texts)
                    keys, texts, held, first = [], [], 0, first + held
        if keys:
            yield shard(part, first, keys, texts)

    kind = docs.schema[key].dataType.simpleString()
    docs.select(docs[key].alias("id"), docs[text].alias("text")).repartitionByRange(
        "id").sortWithinPartitions("id").mapInPandas(
        write, f"part int, first long, keys array<{kind}>, counts array<long>, base long, rules binary, "
               "rule_lengths binary, symbol_bytes int, symbols binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Documents of a folder that :func:`write_token_files` wrote.

    Returns the key, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids`` as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum(F.aggregate(
        "counts", F.lit(0).cast("long"), lambda a, n: a + n)).alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))
    kind = shards.schema["keys"].dataType.elementType.simpleString()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                ids = expand(r.base, np.frombuffer(r.rules, "<u4").reshape(-1, 2),
                             np.frombuffer(r.rule_lengths, "<u4").astype(np.int64),
                             np.frombuffer(r.symbols, f"<u{r.symbol_bytes}"))
                counts = np.asarray(r.counts, np.int64)
                ends = np.cumsum(counts)
                raw = ids.astype("<u4").tobytes()
                yield pd.DataFrame({
                    "id": list(r.keys), "start": r.before + r.first + ends - counts, "n_tokens": counts,
                    "ids": [raw[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), counts.tolist(),
                                                                  strict=True)]})

    return shards.join(F.broadcast(parts), "part").mapInPandas(
        read, f"id {kind}, start long, n_tokens long, ids binary").withColumnRenamed("id", key)
