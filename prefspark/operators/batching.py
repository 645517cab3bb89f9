"""Micro-batches, optimizer steps, padding and attention masks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prefspark.functions.hashing import shuffle_key
from prefspark.operators.ordering import seeded_shuffle, with_positions

def empty_ids() -> Column:
    """An empty ``array<int>`` literal."""
    return F.array().cast("array<int>")


def assign_batches(df: DataFrame, batch_size: int = 2, accumulation: int = 4,
                   position: str = "position") -> DataFrame:
    """``batch = position div batch_size``, ``step = batch div accumulation``."""
    batch = F.floor(F.col(position) / F.lit(batch_size)).cast("bigint")
    return df.withColumn("batch", batch).withColumn(
        "step", F.floor(F.col("batch") / F.lit(accumulation)).cast("bigint"))


def pad_fields(df: DataFrame, pad_id: int, left: Sequence[tuple[str, str, str]] = (),
               right: Sequence[tuple[str, str, str]] = (), batch: str = "batch") -> DataFrame:
    """Pad each id list to its field's longest length within the batch.

    ``left`` and ``right`` hold ``(input column, output name, mask name)``
    triples: prompts are padded on the left, replies on the right. Each mask
    has 1 for original ids and 0 for padding, built from
    lengths because the pad id may also be a real token. Null lists count as
    empty. One window per batch (a few rows each).
    """
    w = Window.partitionBy(batch)
    cols: dict[str, Column] = {}
    for side, pairs in (("left", left), ("right", right)):
        for source, name, mask in pairs:
            ids = F.coalesce(F.col(source), empty_ids())
            length = F.size(ids)
            gap = F.max(length).over(w) - length
            pad = F.array_repeat(F.lit(pad_id).cast("int"), gap)
            ones = F.array_repeat(F.lit(1), length)
            zeros = F.array_repeat(F.lit(0), gap)
            if side == "left":
                cols[name] = F.concat(pad, ids)
                cols[mask] = F.concat(zeros, ones)
            else:
                cols[name] = F.concat(ids, pad)
                cols[mask] = F.concat(ones, zeros)
    return df.withColumns(cols)


def pad_batches(df: DataFrame, pad_id: int, id_col: str = "pair_id", seed: int = 42,
                batch_size: int = 2, accumulation: int = 4,
                prompt: str = "prompt_input_ids", chosen: str = "chosen_input_ids",
                rejected: str = "rejected_input_ids", stable_input: bool = False) -> DataFrame:
    """Shuffle, assign micro-batches and steps, pad and mask.

    Adds ``position``, ``batch``, ``step`` and ``prompt_ids``, ``chosen_ids``,
    ``rejected_ids`` with their ``_mask`` columns. The last batch and step may
    be partial. ``stable_input`` is as for :func:`~prefspark.operators.ordering.with_positions`.
    """
    shuffled = assign_batches(seeded_shuffle(df, id_col, seed,
                                             stable_input=stable_input),
                              batch_size, accumulation)
    return pad_fields(shuffled, pad_id,
                      left=[(prompt, "prompt_ids", "prompt_mask")],
                      right=[(chosen, "chosen_ids", "chosen_mask"),
                             (rejected, "rejected_ids", "rejected_mask")])


def epoch_schedule(df: DataFrame, epochs: int = 3, id_col: str = "pair_id", seed: int = 42,
                   batch_size: int = 2, accumulation: int = 4,
                   stable_input: bool = False) -> DataFrame:
    """Lay out ``epochs`` passes of shuffled micro-batches and steps.

    Epoch 0 is the seeded shuffle; epoch ``e > 0`` orders by the hash of
    ``"<seed>:shuffle:<e>:<id>"``, a different but equally reproducible
    permutation. Steps run on across epochs:
    ``step = epoch * ceil(ceil(n / batch_size) / accumulation) + batch div accumulation``.
    All epochs are numbered in one distributed ranking.
    """
    n = df.count()
    steps_per_epoch = -(-(-(-n // batch_size)) // accumulation)
    key = "__epoch_key"
    per_epoch = df.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    keyed = per_epoch.withColumn(
        key, F.when(F.col("epoch") == 0, shuffle_key(seed, id_col))
        .otherwise(shuffle_key(seed, F.col("epoch"), id_col)))
    ranked = with_positions(keyed, ["epoch", key, id_col], position="__global",
                            stable_input=stable_input).drop(key)
    positioned = ranked.withColumn(
        "position", (F.col("__global") - F.col("epoch").cast("bigint") * F.lit(n)).cast("bigint")
    ).drop("__global")
    batched = assign_batches(positioned, batch_size, accumulation)
    return batched.withColumn(
        "step", (F.col("epoch").cast("bigint") * F.lit(steps_per_epoch) + F.col("step"))
        .cast("bigint")).withColumn("epoch", F.col("epoch").cast("int"))
