"""Cross-entropy difference between a target and a background language model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prefspark.llm.scratch import Scratch
from prefspark.llm.words import lower_words

#: Occurrences that every n-gram of the vocabulary has besides those counted.
SMOOTHING = 5.0
#: Words of the corpus for each of the ranges of hashes whose n-grams are counted together.
RANGE_WORDS = 2_000_000
#: Bytes of text, about, whose n-grams a task holds at a time.
PIECE_BYTES = 16_000_000


def ngram_counts(text: str | None, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's distinct n-grams, one ending at each word, and how often each occurs."""
    words = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, lower_words(text))), np.uint64)
    found = words
    for back in range(1, order):
        before = np.concatenate((np.zeros(back, np.uint64), words))[:len(words)]
        found = (found ^ found >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + before
    values, counts = np.unique(found, return_counts=True)
    return values, counts.astype(np.int32)


def pack(values: np.ndarray) -> bytes:
    """64-bit numbers as bytes: how many each needs, then the lowest byte of all, the next of all and so on."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The numbers given to :func:`pack`, as signed ones."""
    wide = np.zeros(((len(data) - 1) // data[0], 8), np.uint8)
    wide[:, :data[0]] = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1).T
    return wide.view("<i8").ravel()


def pieces(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """A batch cut between documents, wherever its texts reach another ``size`` bytes."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:], strict=False):
        if end > start:
            yield batch.slice(start, end - start)


def sorted_ngrams(piece: pa.RecordBatch, order: int, starts: np.ndarray) -> pa.RecordBatch:
    """The n-grams of some documents, one row for each range of hashes.

    ``grams`` has the steps from one distinct n-gram to the next, ``shared`` how many documents hold
    each, ``owners`` their positions in the piece and ``n`` how often it occurs there. The target's
    documents, ``marked`` in number, come first. Each row takes some of the keys along.
    """
    marked = piece["marked"].to_numpy(zero_copy_only=False)
    first_row = piece["row"][0].as_py()
    piece = piece.take(pa.array(np.argsort(~marked, kind="stable")))
    found = [ngram_counts(text.as_py(), order) for text in piece["text"]]
    owners = np.repeat(np.arange(len(found), dtype=np.int32), [len(values) for values, _ in found])
    grams, n = (np.concatenate(part) for part in zip(*found, strict=True))
    del found
    by_gram = np.argsort(grams, kind="stable")
    owners, n = owners[by_gram], n[by_gram]
    grams, shared = np.unique(grams[by_gram], return_counts=True)
    cuts = np.append(np.searchsorted(grams, starts), len(grams))
    ends = np.concatenate(([0], np.cumsum(shared)))[cuts]
    packed = [(pack(shared[a:b]), pack(owners[c:d]), pack(n[c:d]), pack(np.diff(grams[a:b], prepend=start)))
              for start, a, b, c, d in zip(starts, cuts, cuts[1:], ends, ends[1:], strict=False)]
    keys = np.linspace(0, piece.num_rows, len(starts) + 1).astype(np.int32)
    return pa.RecordBatch.from_arrays([
        pa.array(np.arange(len(starts))), pa.array(np.full(len(starts), first_row)),
        pa.array(np.full(len(starts), marked.sum())), pa.ListArray.from_arrays(keys, piece["id"]),
        *(pa.array(part, pa.binary()) for part in zip(*packed, strict=True))],
        ["range", "piece", "marked", "ids", "shared", "owners", "n", "grams"])


def count_range(sent: pa.Table) -> pa.Table:
    """Replace the n-grams of one range by how often each occurs in the target and in all documents."""
    found = []
    for marked, grams, *rest in zip(*(sent[c].to_pylist() for c in ("marked", "grams", "shared", "owners", "n")),
                                    strict=True):
        shared, owners, n = map(unpack, rest)
        first = np.cumsum(shared) - shared
        found.append((np.cumsum(unpack(grams)), np.add.reduceat(n * (owners < marked), first),
                      np.add.reduceat(n, first)))
    grams, *counts = (np.concatenate(part) for part in zip(*found, strict=True))
    distinct, kinds = np.unique(grams, return_inverse=True)
    cuts = np.cumsum([len(part[0]) for part in found])[:-1]
    for name, counted in zip(("all_near", "all_far"), counts, strict=True):
        totals = np.bincount(kinds, counted, len(distinct)).astype(np.int64)[kinds]
        sent = sent.append_column(name, pa.array(map(pack, np.split(totals, cuts)), pa.binary()))
    return sent.drop_columns("grams").append_column("new", pa.array([len(distinct)] + [0] * (len(found) - 1)))


def add_losses(counted: pa.Table, scale: float) -> pa.Table:
    """Losses of a piece's documents, but for the models' sizes, from the totals of all its ranges."""
    counted = counted.sort_by("range")
    ids, marked = pc.list_flatten(counted["ids"]), counted["marked"][0].as_py()
    words, near_loss, far_loss = np.zeros((3, len(ids)))
    for parts in zip(*(counted[c] for c in ("shared", "owners", "n", "all_near", "all_far")), strict=True):
        shared, owners, n, all_near, all_far = (unpack(part.as_py()) for part in parts)
        near = np.repeat(all_near, shared) - n * (owners < marked)
        far = (np.repeat(all_far, shared) - n) * scale
        words += np.bincount(owners, n, len(ids))
        near_loss -= np.bincount(owners, n * np.log(near + SMOOTHING), len(ids))
        far_loss -= np.bincount(owners, n * np.log(far + SMOOTHING), len(ids))
    new = np.zeros(len(ids), np.int64)
    new[0] = pc.sum(counted["new"]).as_py()
    return pa.table({"id": ids, "marked": np.arange(len(ids)) < marked, "n": words.astype(np.int64),
                     "near_loss": near_loss, "far_loss": far_loss, "new": new})


def cross_entropy_difference(docs: DataFrame, target: DataFrame, key: str = "doc_id",
                             text: str = "text", order: int = 1) -> DataFrame:
    """Score every document by how much better a target model predicts it.

    Both are models of ``order`` words in a row, over those of the whole corpus. The background
    model counts all documents, the target model those whose keys are in
    ``target``, and the background's counts are scaled to the target's size, so
    both are smoothed alike. A document's own n-grams are taken out of both
    models before they score it, so one that the target holds has no advantage.
    Every n-gram is counted. Some thousand documents at a time send their distinct ones,
    sorted, to where all of their kind are counted, and get the totals back in the same
    order; so neither texts nor a row for each n-gram move, and no task holds a whole model.

    Returns the key, ``n_words``, ``target_loss`` and ``background_loss`` per
    word, and ``score``, their difference: the lower, the closer to the target.
    Documents without words, null texts among them, have null losses and score.
    Repeated rows are scored one by one. Without target documents all target
    losses are equal, and scores only rank by the background.
    """
    scratch = Scratch(docs.sparkSession)
    wanted = target.select(F.col(key).alias("chosen")).where("chosen IS NOT NULL").distinct()
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), docs[key].alias("id"), docs[text].alias("text"))
    block, half_hash = F.expr("shiftright(row, 6)"), F.expr("shiftrightunsigned(xxhash64(id), 32)")

    # Which documents the target holds travels as one bit each, so that no text has to move.
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    sizes = rows.select("row", "id", F.coalesce(words, F.lit(0)).alias("n"))
    held = F.col("chosen").isNotNull()
    marks = scratch.keep(sizes.join(wanted, F.col("id") == F.col("chosen"), "left").groupBy(block.alias("block")).agg(
        F.bit_or(F.when(held, F.expr("shiftleft(1L, int(row & 63))"))).alias("marks"), F.sum("n").alias("far"),
        F.sum(F.when(held, F.col("n"))).alias("near"), F.sum(F.when(held, half_hash)).alias("keys")), "marks")
    near, far, keys = (value or 0 for value in marks.agg(F.sum("near"), F.sum("far"), F.sum("keys")).first())
    scale = near / far if near else 1.0
    ranges = far // RANGE_WORDS + 1
    starts = np.array([i * 2**64 // ranges for i in range(ranges)], np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, PIECE_BYTES):
                yield sorted_ngrams(piece, order, starts)

    marked = F.expr("coalesce(shiftright(marks, int(row & 63)) & 1 = 1, false)").alias("marked")
    sent = f"range long, piece long, marked long, ids array<{kind}>, shared binary, owners binary, n binary"
    losses = scratch.keep(
        rows.join(F.broadcast(marks.select("block", "marks")), block == F.col("block"), "left")
        .select("row", "id", "text", marked).mapInArrow(send, f"{sent}, grams binary")
        .groupBy("range").applyInArrow(count_range, f"{sent}, all_near binary, all_far binary, new long")
        .groupBy("piece").applyInArrow(
            lambda counted: add_losses(counted, scale),
            f"id {kind}, marked boolean, n long, near_loss double, far_loss double, new long"), "losses")
    scratch.drop("marks")
    size, seen = (value or 0 for value in losses.agg(F.sum("new"), F.sum(F.when(F.col("marked"), half_hash))).first())
    if seen != keys:  # The rows came in another order than before, so the marks went to wrong ones.
        scratch.drop("losses")
        scores = cross_entropy_difference(scratch.keep(docs.select(key, text), "docs"), target, key, text, order)
        scratch.drop("docs")
        return scores

    def per_word(loss: str, total: Column) -> Column:
        return F.when(F.col("n") > 0, F.col(loss) / F.col("n") + F.log(total + SMOOTHING * size))

    return losses.select(
        F.col("id").alias(key), F.col("n").alias("n_words"),
        per_word("near_loss", near - F.when(F.col("marked"), F.col("n")).otherwise(0)).alias("target_loss"),
        per_word("far_loss", (far - F.col("n")) * scale).alias("background_loss"),
    ).withColumn("score", F.col("target_loss") - F.col("background_loss"))
