"""Preference policies that read the prompt, trained together by direct preference optimization.

A policy reweighs its untrained self by a score of reply ``y`` to prompt ``x``:
``log p(y|x) = log p0(y|x) + s(x, y) - log Z(x)``. The normalizer ``Z`` is the same
for both replies of a pair, so the objective's margin, ``beta`` times the chosen
reply's log-ratio to the untrained policy minus the rejected one's, is
``beta * (s(x, chosen) - s(x, rejected))`` exactly, and ``Z`` is never needed.

The score joins every prompt token with every reply token: tokens are hashed to
:data:`SLOTS` signed slots on either side, and ``s`` is the sum of one weight per
pair of slots, plus one per reply slot alone. A policy so has the same size
whatever the vocabulary and the number of pairs.

Each step is one pass over stored token ids. Of short pairs, tasks touch only the
weights that their tokens join; long ones they turn into two matrices a batch.
Each task sends one gradient, summed further on the way to the driver,
where the weights are updated. Gradient terms are whole numbers, so their sum,
and with it the policy, doesn't depend on how the pairs are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prefspark.functions.preference import dpo_loss
from prefspark.operators.budget import fit_token_budget
from prefspark.operators.ordering import materialized
from prefspark.operators.tokens import tokenize_pairs

#: Slots that tokens are hashed to, for prompts and for replies.
SLOTS = 512
#: Features and the share of a pair that is still to be learned, in whole steps.
_FEATURE_STEPS, _SHARE_STEPS = 256, 65536
#: Pairs a task takes at once; rows of weights that travel together.
_ROWS, _LINES = 1024, 64
#: Products of prompt and reply tokens up to which a pair is faster without matrices.
_SHORT = 2000
_IDS = ("prompt_input_ids", "chosen_input_ids", "rejected_input_ids")
#: Policies that one run can train, as each has a bit in ``trains``.
MAX_POLICIES = 62


@dataclass(frozen=True)
class PolicySettings:
    """``beta`` is the usual value; the others suit full-batch Adam steps on these scores."""

    beta: float = 0.1
    steps: int = 30
    learning_rate: float = 0.2
    decay: float = 3e-6
    moments: tuple[float, float] = (0.9, 0.999)


def policy_tokens(pairs: DataFrame, vocab: DataFrame, key: list[str], carry: list[str]) -> DataFrame:
    """Token ids of ``prompt``, ``chosen`` and ``rejected``, stored once for all passes.

    Ids are cut to the training budget: the last 128 of the prompt, and 512 with
    each reply. Null texts count as empty. ``key`` names columns that tell rows
    apart; they and ``carry`` stay.
    """
    ids = fit_token_budget(tokenize_pairs(pairs, vocab, carry=carry, limits=None, key=key)).drop("truncated")
    none = F.array().cast("array<int>")
    # One task per core, so that few gradients travel.
    tasks = pairs.sparkSession.sparkContext.defaultParallelism
    stored = ids.withColumns({c: F.array_distinct(F.coalesce(c, none)) for c in _IDS}).repartition(tasks, *key)
    # Rows of the same policies lie together, so that a batch holds few policies.
    return materialized(stored.sortWithinPartitions("trains") if "trains" in stored.columns else stored)


def _side(column: pa.ListArray, seed: int) -> np.ndarray:
    """One row of signed slot weights for each list of ids."""
    sizes = np.diff(column.offsets.to_numpy())
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.uint64) + np.uint64(seed)
    for _ in range(2):
        x = (x ^ x >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    row = np.repeat(np.arange(len(sizes)), sizes)
    weight = np.round(_FEATURE_STEPS / np.sqrt(np.maximum(sizes, 1)))[row]
    sign = np.where(x >> np.uint64(40) & np.uint64(1), 1.0, -1.0)
    place = row * SLOTS + (x % np.uint64(SLOTS)).astype(np.int64)
    return np.bincount(place, weight * sign, len(sizes) * SLOTS).reshape(-1, SLOTS)


@dataclass(frozen=True)
class _Matrices:
    """Features of long pairs: prompts, with a last slot that is always set, and chosen minus rejected replies."""

    left: np.ndarray
    right: np.ndarray

    def where(self, used: np.ndarray) -> _Matrices:
        return _Matrices(self.left[used], self.right[used])

    def log_ratios(self, weights: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", self.left @ weights, self.right) / _FEATURE_STEPS**2

    def total(self, share: np.ndarray) -> np.ndarray:
        return self.left.T @ (self.right * share[:, None])


@dataclass(frozen=True)
class _Products:
    """Features of short pairs: the few weights that each uses, by their place, and how much it uses them."""

    place: np.ndarray
    value: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, left: np.ndarray, right: np.ndarray) -> _Products:
        prompt, reply = np.flatnonzero(left), np.flatnonzero(right)
        slots = np.bincount(prompt // (SLOTS + 1), minlength=len(left))
        row = reply // SLOTS
        # Each slot of the replies meets all slots of its prompt.
        times = slots[row]
        at = np.arange(times.sum()) + np.repeat((np.cumsum(slots) - slots)[row] - np.cumsum(times) + times, times)
        line = (prompt % (SLOTS + 1) * SLOTS).astype(np.int32)
        return cls(line[at] + np.repeat((reply % SLOTS).astype(np.int32), times),
                   left.ravel()[prompt][at] * np.repeat(right.ravel()[reply], times),
                   np.bincount(row, times, len(left)).astype(np.int64))

    def where(self, used: np.ndarray) -> _Products:
        kept = np.repeat(used, self.sizes)
        return _Products(self.place[kept], self.value[kept], self.sizes[used])

    def log_ratios(self, weights: np.ndarray) -> np.ndarray:
        found, some = np.zeros(len(self.sizes)), self.sizes > 0
        if some.any():
            starts = (np.cumsum(self.sizes) - self.sizes)[some]
            found[some] = np.add.reduceat(weights.ravel()[self.place] * self.value, starts)
        return found / _FEATURE_STEPS**2

    def total(self, share: np.ndarray) -> np.ndarray:
        return np.bincount(self.place, self.value * np.repeat(share, self.sizes), (SLOTS + 1) * SLOTS).reshape(-1, SLOTS)


def _features(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, _Products | _Matrices]]:
    """All rows of a batch and their features, short pairs apart from long ones."""
    prompt, chosen, rejected = (np.diff(batch.column(c).offsets.to_numpy()).astype(np.int64) for c in _IDS)
    short = (prompt + 1) * (chosen + rejected) <= _SHORT
    for kind, rows in ((_Products.of, np.flatnonzero(short)), (_Matrices, np.flatnonzero(~short))):
        for i in range(0, len(rows), _ROWS):
            # Taken, not sliced, so that the lists' offsets start at zero.
            some = pa.RecordBatch.from_arrays(
                [c.take(pa.array(rows[i:i + _ROWS])) for c in batch.columns], batch.schema.names)
            prompt, chosen, rejected = (some.column(c) for c in _IDS)
            left = np.column_stack([_side(prompt, 1), np.full(len(some), float(_FEATURE_STEPS))])
            yield some, kind(left, _side(chosen, 2) - _side(rejected, 2))


def _gradients(pairs: DataFrame, weights: Broadcast, beta: float) -> np.ndarray:
    """For each policy, the sum over its pairs of share times features."""
    count = len(weights.value)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count, SLOTS + 1, SLOTS), np.int64)
        for batch in batches:
            for some, features in _features(batch):
                trains = some.column("trains").to_numpy()
                for policy in range(count):
                    used = (trains >> policy & 1).astype(bool)
                    if used.any():
                        own = features if used.all() else features.where(used)
                        z = np.clip(beta * own.log_ratios(weights.value[policy]), -700, 700)
                        share = np.round(_SHARE_STEPS / (1 + np.exp(z)))
                        # Below 2 ** 53, so exact in any order.
                        total[policy] += own.total(share).astype(np.int64)
        yield from packed({(p, i): total[p, i:i + _LINES] for p in range(count) for i in range(0, SLOTS + 1, _LINES)})

    def packed(parts: dict) -> Iterator[pa.RecordBatch]:
        for (policy, line), part in parts.items():
            yield pa.RecordBatch.from_pydict({
                "policy": pa.array([policy], pa.int32()), "line": pa.array([line], pa.int32()),
                "part": pa.array([part.tobytes()], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for batch in batches:
            for policy, line, part in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                values = np.frombuffer(part, np.int64).astype(np.longdouble)
                sums[policy, line] = sums.get((policy, line), 0) + values
        yield from packed({at: values.astype(np.float64) for at, values in sums.items()})

    schema = "policy int, line int, part binary"
    found = np.zeros((count, SLOTS + 1, SLOTS))
    for row in pairs.where("trains != 0").select("trains", *_IDS).mapInArrow(read, schema).repartition(
            "policy", "line").mapInArrow(add, schema).collect():
        part = np.frombuffer(row["part"]).reshape(-1, SLOTS)
        found[row["policy"], row["line"]:row["line"] + len(part)] = part
    return found / (_FEATURE_STEPS**2 * _SHARE_STEPS)


def train_policies(pairs: DataFrame, count: int, settings: PolicySettings = PolicySettings(),
                   on_step: Callable[[int, np.ndarray], None] | None = None) -> np.ndarray:
    """Train ``count`` policies in the same passes over :func:`policy_tokens`.

    Bit ``p`` of a row's ``trains`` says whether policy ``p`` learns from it; no
    policy is affected by other rows. ``on_step`` gets the number of steps done
    and the weights, from step 0 on. A policy without pairs stays untrained.
    Returns one weight matrix per policy; all together are sent to every task,
    2 MB for each.
    """
    if not 0 < count <= MAX_POLICIES:
        raise ValueError(f"can train 1 to {MAX_POLICIES} policies at once, not {count}")
    sizes = pairs.agg(*[F.coalesce(F.sum(F.shiftright("trains", p).bitwiseAND(1)), F.lit(0)) for p in range(count)]).first()
    pairs_of = np.maximum(np.array(sizes, float), 1)[:, None, None]
    weights = np.zeros((count, SLOTS + 1, SLOTS))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    first, second = settings.moments
    for step in range(settings.steps + 1):
        if on_step:
            on_step(step, weights)
        if step == settings.steps or not any(sizes):
            return weights
        sent = pairs.sparkSession.sparkContext.broadcast(weights)
        gradient = settings.decay * weights - settings.beta * _gradients(pairs, sent, settings.beta) / pairs_of
        sent.destroy()
        mean = first * mean + (1 - first) * gradient
        square = second * square + (1 - second) * gradient**2
        weights = weights - settings.learning_rate * (mean / (1 - first**(step + 1))) / (
            np.sqrt(square / (1 - second**(step + 1))) + 1e-12)
    return weights


def policy_margins(pairs: DataFrame, weights: np.ndarray, beta: float) -> DataFrame:
    """The other columns of :func:`policy_tokens`, and ``margins``: one of each policy."""
    kept = [c for c in pairs.columns if c not in _IDS]
    sent = pairs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, features in _features(batch):
                found = np.column_stack([beta * features.log_ratios(w) for w in sent.value])
                ends = pa.array(np.arange(len(some) + 1, dtype=np.int32) * found.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [*(some.column(c) for c in kept), pa.ListArray.from_arrays(ends, pa.array(found.ravel()))],
                    [*kept, "margins"])

    schema = ", ".join(f"`{c}` {pairs.schema[c].dataType.simpleString()}" for c in kept)
    return pairs.mapInArrow(score, f"{schema}, margins array<double>")


def margin_measures(margin: Column) -> dict[str, Column]:
    """Mean loss and margin, and the share of margins above zero, as aggregates."""
    return {"loss": F.avg(dpo_loss(margin)), "margin": F.avg(margin),
            "accuracy": F.avg((margin > 0).cast("double"))}


def save_policies(spark: SparkSession, weights: dict[str, np.ndarray], folder: str) -> None:
    """Write each policy to ``<folder>/<name>`` as Parquet, one row per prompt slot."""
    for name, matrix in weights.items():
        spark.createDataFrame([(i, row) for i, row in enumerate(matrix.tolist())],
                              "line int, weights array<double>").coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}")


def load_policy(spark: SparkSession, path: str) -> np.ndarray:
    """The weights of one saved policy."""
    return np.array([r["weights"] for r in spark.read.parquet(path).orderBy("line").collect()])
