"""Fixed-length training sequences of neighbouring documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.taskcontext import TaskContext

from prefspark.llm.vocabulary import encoder, send_vocabulary

#: Tokens in a full sequence.
LENGTH = 4096
#: Slots of the hashed document vector, dimensions it is projected to, and bits of each.
SLOTS, DIMENSIONS, BITS = 1 << 10, 4, 15

_PROJECTION = np.random.default_rng(7).choice([-1.0, 1.0], (SLOTS, DIMENSIONS))


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of integer points, one per row.

    Each coordinate is below ``2 ** bits``, and bits times dimensions below 64.
    """
    x = points.T.astype(np.int64).copy()
    top = 1 << bits - 1
    level = top
    while level > 1:
        below = level - 1
        for i in range(len(x)):
            turn = (x[i] & level) > 0
            swap = np.where(turn, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(turn, below, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.int64)
    level = top
    while level > 1:
        flip ^= np.where((x[-1] & level) > 0, level - 1, 0)
        level >>= 1
    x ^= flip
    key = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | row >> bit & 1
    return key


def curve_keys(texts: pd.Series) -> pd.Series:
    """Hilbert keys of texts: hashed byte trigrams, projected to a few dimensions."""
    places = np.zeros((len(texts), DIMENSIONS))
    for i, text in enumerate(texts):
        raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
        if len(raw) > 2:
            slots = (raw[:-2] * 0x9E3779B1 ^ raw[1:-1] * 0x85EBCA6B ^ raw[2:] * 0xC2B2AE35) >> 22
            vector = np.sqrt(np.bincount(slots, minlength=SLOTS))
            places[i] = vector @ _PROJECTION / np.sqrt(len(raw) - 2)
    scaled = (np.tanh(places / 16) + 1) * (1 << BITS - 1)
    return pd.Series(hilbert_keys(np.clip(scaled, 0, (1 << BITS) - 1).astype(np.int64)))


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, key: str = "doc_id",
                   text: str = "text", length: int = LENGTH) -> DataFrame:
    """Cut all documents' tokens into sequences of ``length``, similar texts together.

    Documents are range-sorted along a Hilbert curve through their hashed
    vectors. Each task then lays its stretch of the curve end to end and cuts it
    every ``length`` ids, so only a task's last sequence is short. Copies lie
    next to each other and are encoded once.

    A document is its text's ids from the ``vocabulary`` file, without special
    tokens, and ``end_id``; null and empty texts are just that id. Returns one
    row per piece of a document in a sequence: the key, ``start`` in the
    document, ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, and ``ids`` as little-endian unsigned 32-bit integers. Sequence
    ids are unique, not dense. Repeated or null keys are separate documents.
    """
    sent = send_vocabulary(docs.sparkSession, vocabulary)
    end = np.array([end_id], "<u4").tobytes()
    order = F.pandas_udf(curve_keys, "long")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, sequence, offset = encoder(sent), TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            pieces = []
            for name, ids in zip(batch["id"], words.encode_all(batch["text"].tolist()), strict=True):
                ids += end
                start, total = 0, len(ids) // 4
                while start < total:
                    taken = min(length - offset, total - start)
                    pieces.append((name, start, taken, total, sequence, offset,
                                   ids[4 * start:4 * (start + taken)]))
                    start, offset = start + taken, offset + taken
                    if offset == length:
                        sequence, offset = sequence + 1, 0
            yield pd.DataFrame(pieces, columns=["id", "start", "length", "doc_tokens", "sequence_id",
                                                "offset", "ids"])

    placed = docs.select(docs[key].alias("id"), docs[text].alias("text")).withColumn(
        "curve", order("text")).repartitionByRange("curve", "id").sortWithinPartitions(
        "curve", "id").select("id", "text")
    kind = docs.schema[key].dataType.simpleString()
    return placed.mapInPandas(pack, f"id {kind}, start long, length long, doc_tokens long, "
                                    "sequence_id long, offset long, ids binary").withColumnRenamed("id", key)
