"""Direct preference optimization of a bag-of-words policy, run as Spark jobs.

The policy is a unigram language model over the vocabulary: a reply's
log-probability is the sum of its tokens' log-softmax weights,
``log p(y) = sum_t theta[y_t] - |y| * logsumexp(theta)``. The reference policy
is the same model fitted to the token frequencies of all training replies
(add-``smoothing``), and training starts from it, as DPO starts the policy at
the reference model. The loss is DPO's: ``-log sigmoid(beta * margin)``, the
margin being the chosen reply's policy-to-reference log-ratio minus the
rejected reply's.

For such a model the gradient has a closed form. With ``g_i =
sigmoid(-beta * m_i)`` for pair ``i``, ``p = softmax(theta)`` and ``N``
pairs::

    dL/dtheta_k = -(beta / N) * (sum_i g_i * (c_chosen_ik - c_rejected_ik)
                                 - p_k * sum_i g_i * (|chosen_i| - |rejected_i|))

where ``c`` counts token ``k`` in a reply. So every step is one distributed
pass over the pairs: the weights travel as one literal array in the plan (its
length is the vocabulary size, checked against :data:`MAX_VOCAB`), each pair's
margin is computed inside its row, and gradient terms are summed per token id
with partial aggregation in every task, so at most ``vocabulary x tasks``
small rows cross the network, however many pairs there are. Only the
vocabulary-sized sums reach the driver, where an Adam step with gradient-norm
clipping updates the weights.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prefspark.functions.preference import dpo_loss
from prefspark.functions.text import token_count
from prefspark.operators.tokens import encode
from prefspark.operators.upsert import committed_versions

#: Largest vocabulary whose weights are sent inside the plan (about 5 MB of
#: text at this size); the weights and gradient held on the driver are this long.
MAX_VOCAB = 262_144

# Pseudo token ids that carry per-pair sums through the same aggregation as
# the per-token gradient terms; summed vectors hold them in their first slots.
_GAP_TERM, _LOSS, _CORRECT, _PAIRS, _REWARD_CHOSEN, _REWARD_REJECTED = range(-1, -7, -1)
_PSEUDO = 6


@dataclass(frozen=True)
class DpoSettings:
    """Training settings; ``beta`` and ``max_grad_norm`` are the usual DPO values."""

    beta: float = 0.1
    learning_rate: float = 0.05
    steps: int = 20
    max_grad_norm: float = 1.0
    smoothing: float = 1.0
    adam_betas: tuple[float, float] = (0.9, 0.999)
    adam_eps: float = 1e-8
    #: Decoupled weight decay, pulling the weights toward the reference's
    #: (not toward zero, which would be the uniform model). 0 turns it off.
    weight_decay: float = 0.0

    def __post_init__(self) -> None:
        # A zero smoothing would give unseen tokens a log-probability of -inf.
        if not (self.beta > 0 and self.smoothing > 0 and self.learning_rate > 0):
            raise ValueError("beta, smoothing and learning_rate must be positive")
        if self.steps < 0 or self.weight_decay < 0:
            raise ValueError("steps and weight_decay must not be negative")


#: Sequence budget of the trainer: the prompt keeps at most 128 tokens and
#: prompt plus reply at most 512.
MAX_LENGTH, MAX_PROMPT_LENGTH = 512, 128

LOG_SCHEMA = ("step int, pairs double, loss double, accuracy double, reward_chosen double, "
              "reward_rejected double, margin double, grad_norm double")
STATE_SCHEMA = "token_id int, theta_ref double, theta double, m1 double, m2 double"


def training_ids(pairs: DataFrame, vocab: DataFrame, key: str,
                 max_length: int = MAX_LENGTH,
                 max_prompt_length: int = MAX_PROMPT_LENGTH) -> DataFrame:
    """``(key, chosen, rejected)`` reply id arrays of ``(key, prompt, chosen, rejected)`` pairs.

    Replies keep what fits the budget beside the (at most
    ``max_prompt_length``-token) prompt, as the trainer truncates them. Only
    the replies are looked up in the vocabulary; the prompt is only counted.
    ``key`` must be unique and never null; null replies count as empty.
    """
    budget = F.lit(max_length) - F.least(token_count("prompt"), F.lit(max_prompt_length))
    encoded = encode(pairs.withColumn("__budget", budget),
                     {"chosen_input_ids": "chosen", "rejected_input_ids": "rejected"}, vocab,
                     key=key, carry=["__budget"],
                     limits={"chosen_input_ids": max_length, "rejected_input_ids": max_length},
                     null_as_empty=True)
    fitted = encoded.select(
        key, F.slice("chosen_input_ids", 1, F.col("__budget").cast("int"))
        .alias("chosen_input_ids"),
        F.slice("rejected_input_ids", 1, F.col("__budget").cast("int"))
        .alias("rejected_input_ids"))
    return reply_ids(fitted, key)


def reply_ids(df: DataFrame, key: str, chosen: str = "chosen_input_ids",
              rejected: str = "rejected_input_ids") -> DataFrame:
    """``(key, chosen, rejected)`` id arrays; a null list counts as an empty reply."""
    empty = F.array().cast("array<int>")
    return df.select(F.col(key), F.coalesce(F.col(chosen), empty).alias("chosen"),
                     F.coalesce(F.col(rejected), empty).alias("rejected"))


def vocabulary_size(vocab: DataFrame) -> int:
    """Number of weights: one more than the largest token id."""
    top = vocab.agg(F.max("token_id")).first()[0]
    if top is None:
        raise ValueError("empty vocabulary")
    size = int(top) + 1
    if size > MAX_VOCAB:
        raise ValueError(f"vocabulary of {size} ids exceeds the {MAX_VOCAB} this trainer holds")
    return size


def _token_sums(df: DataFrame, entries: Column, size: int) -> np.ndarray:
    """Sum ``struct(id, v)`` entries per id into a dense vector of ``size``.

    Partial sums are formed in every task before the exchange, so each task
    sends at most one row per id.
    """
    sums = (df.select(F.explode(entries).alias("e"))
            .groupBy(F.col("e.id").alias("id")).agg(F.sum("e.v").alias("v"))
            .toPandas())
    out = np.zeros(size + _PSEUDO)
    out[sums["id"].to_numpy(dtype=np.int64) + _PSEUDO] = sums["v"].to_numpy(dtype=np.float64)
    return out


def _entry(token: Column, value: Column) -> Column:
    """One ``(id, v)`` term for :func:`_token_sums`."""
    return F.struct(token.cast("int").alias("id"), value.cast("double").alias("v"))


def reference_weights(pairs: DataFrame, size: int, smoothing: float = 1.0) -> np.ndarray:
    """Log-probabilities of the add-``smoothing`` unigram model of all replies."""
    one = F.lit(1.0)
    entries = F.concat(F.transform("chosen", lambda t: _entry(t, one)),
                       F.transform("rejected", lambda t: _entry(t, one)))
    counts = _token_sums(pairs, entries, size)[_PSEUDO:]
    smoothed = counts + smoothing
    return np.log(smoothed / smoothed.sum())


def log_normalizer(theta: np.ndarray) -> float:
    """``logsumexp(theta)``, the softmax normalizer, computed without overflow."""
    top = float(theta.max())
    return top + float(np.log(np.exp(theta - top).sum()))


def _weights_literal(values: np.ndarray) -> Column:
    """The vector as one constant ``array<double>`` (folded to a literal by the optimizer).

    ``repr`` of a float round-trips exactly, and so does Spark's parse of it.
    """
    text = ",".join(repr(float(x)) for x in values)
    return F.split(F.lit(text), ",").cast("array<double>")


def _sequence_sum(ids: str, weights: Column) -> Column:
    """The sum of ``weights`` at each id of the row's id array (ids count from 0)."""
    return F.aggregate(F.col(ids), F.lit(0.0), lambda acc, t: acc + F.element_at(weights, t + 1))


def log_ratios(pairs: DataFrame, theta: np.ndarray, theta_ref: np.ndarray) -> tuple[Column,
                                                                                      Column]:
    """Columns with each reply's ``log policy - log reference`` under ``theta``.

    The per-token log-probability differences already include both
    normalizers, so the step's only changing value is the literal array.
    Spark's generated code refers to an array literal rather than spelling it
    out, so every step runs the same compiled code.
    """
    per_token = (theta - log_normalizer(theta)) - (theta_ref - log_normalizer(theta_ref))
    delta = _weights_literal(per_token)
    return _sequence_sum("chosen", delta), _sequence_sum("rejected", delta)


def step_statistics(pairs: DataFrame, theta: np.ndarray, theta_ref: np.ndarray,
                    beta: float) -> tuple[np.ndarray, dict[str, float]]:
    """Gradient of the mean DPO loss at ``theta``, and the loss, accuracy and rewards there.

    One pass over ``pairs`` (``chosen``, ``rejected`` id arrays).
    """
    chosen, rejected = log_ratios(pairs, theta, theta_ref)
    b = F.lit(float(beta))
    scored = pairs.select("chosen", "rejected", (b * chosen).alias("rc"),
                          (b * rejected).alias("rr"))
    z = F.col("rc") - F.col("rr")
    g = F.lit(1.0) / (F.lit(1.0) + F.exp(z))
    per_pair = [(_GAP_TERM, g * (F.size("chosen") - F.size("rejected"))), (_LOSS, dpo_loss(z)),
                (_CORRECT, (z > F.lit(0.0)).cast("double")), (_PAIRS, F.lit(1.0)),
                (_REWARD_CHOSEN, F.col("rc")), (_REWARD_REJECTED, F.col("rr"))]
    entries = F.concat(
        F.transform("chosen", lambda t: _entry(t, g)),
        F.transform("rejected", lambda t: _entry(t, -g)),
        F.array(*[_entry(F.lit(k), v) for k, v in per_pair]))
    sums = _token_sums(scored, entries, theta.size)
    n = float(sums[_PAIRS + _PSEUDO])
    stats = {"pairs": n}
    if n == 0:
        return np.zeros_like(theta), stats | {"loss": None, "accuracy": None,
                                               "reward_chosen": None, "reward_rejected": None,
                                               "margin": None}
    p = np.exp(theta - log_normalizer(theta))
    grad = -(beta / n) * (sums[_PSEUDO:] - p * sums[_GAP_TERM + _PSEUDO])
    rc = float(sums[_REWARD_CHOSEN + _PSEUDO] / n)
    rr = float(sums[_REWARD_REJECTED + _PSEUDO] / n)
    return grad, stats | {"loss": float(sums[_LOSS + _PSEUDO] / n),
                          "accuracy": float(sums[_CORRECT + _PSEUDO] / n),
                          "reward_chosen": rc, "reward_rejected": rr, "margin": rc - rr}


@dataclass
class TrainingState:
    """Everything a run needs to continue: weights, Adam moments and the log so far.

    ``step`` is the number of optimizer steps already taken.
    """

    step: int
    theta_ref: np.ndarray
    theta: np.ndarray
    m1: np.ndarray
    m2: np.ndarray
    log: list[dict] = field(default_factory=list)


def train_policy(pairs: DataFrame, size: int, settings: DpoSettings = DpoSettings(),
                 printer=print, resume: TrainingState | None = None,
                 on_step: Callable[[TrainingState], None] | None = None
                 ) -> tuple[np.ndarray, np.ndarray, list[dict]]:
    """Fit the policy by full-batch Adam steps; returns ``(theta, theta_ref, log)``.

    ``pairs`` should be stored (checkpointed or written), since every step
    reads it once. Log entries hold the statistics at the start of each step,
    and a last entry those of the trained policy. ``on_step`` receives the
    state after every optimizer step (to save it); ``resume`` continues from
    such a state, giving the same result as an uninterrupted run.
    """
    if resume is None:
        theta_ref = reference_weights(pairs, size, settings.smoothing)
        state = TrainingState(0, theta_ref, theta_ref.copy(), np.zeros(size), np.zeros(size))
    else:
        state = TrainingState(resume.step, resume.theta_ref, resume.theta.copy(),
                              resume.m1.copy(), resume.m2.copy(), list(resume.log))
    b1, b2 = settings.adam_betas
    for step in range(state.step, settings.steps + 1):
        grad, stats = step_statistics(pairs, state.theta, state.theta_ref, settings.beta)
        norm = float(np.linalg.norm(grad))
        state.log.append({"step": step, **stats, "grad_norm": norm})
        printer(f"dpo step {step}: loss {stats['loss']} accuracy {stats['accuracy']}")
        if step == settings.steps or stats["pairs"] == 0:
            break
        if settings.max_grad_norm and norm > settings.max_grad_norm:
            grad = grad * (settings.max_grad_norm / norm)
        state.m1 = b1 * state.m1 + (1 - b1) * grad
        state.m2 = b2 * state.m2 + (1 - b2) * grad * grad
        t = step + 1
        update = ((state.m1 / (1 - b1 ** t))
                  / (np.sqrt(state.m2 / (1 - b2 ** t)) + settings.adam_eps))
        decay = settings.weight_decay * (state.theta - state.theta_ref)
        state.theta = state.theta - settings.learning_rate * (update + decay)
        state.step = t
        if on_step is not None:
            on_step(state)
    return state.theta, state.theta_ref, state.log


def policy_table(spark: SparkSession, theta: np.ndarray, theta_ref: np.ndarray,
                 beta: float) -> DataFrame:
    """The trained policy as a table: one row per token id.

    ``ref_logprob`` and ``logprob`` are the reference and trained
    log-probabilities, ``reward`` is ``beta * (logprob - ref_logprob)``. Built
    from vocabulary-sized vectors, so its size is bounded by :data:`MAX_VOCAB`.
    """
    weights = spark.createDataFrame(
        [(i, float(a), float(b)) for i, (a, b) in enumerate(zip(theta_ref, theta))],
        "token_id int, ref_logit double, logit double")
    logz, logz_ref = log_normalizer(theta), log_normalizer(theta_ref)
    policy = weights.select(
        "token_id", (F.col("ref_logit") - F.lit(logz_ref)).alias("ref_logprob"),
        (F.col("logit") - F.lit(logz)).alias("logprob"))
    return policy.withColumn("reward",
                             F.lit(float(beta)) * (F.col("logprob") - F.col("ref_logprob")))


def log_table(spark: SparkSession, log: list[dict]) -> DataFrame:
    """The per-step training log as a table."""
    return spark.createDataFrame([tuple(e.values()) for e in log], LOG_SCHEMA)


def save_state(spark: SparkSession, folder: str, state: TrainingState) -> None:
    """Write the state under ``<folder>/step=<n>``: weights first, then the log.

    The log's commit marker marks the step as saved, so a stopped write is
    never resumed from. ``folder`` must be storage the next run can reach.
    """
    path = f"{folder}/step={state.step}"
    rows = [(i, float(a), float(b), float(c), float(d)) for i, (a, b, c, d) in
            enumerate(zip(state.theta_ref, state.theta, state.m1, state.m2))]
    spark.createDataFrame(rows, STATE_SCHEMA).coalesce(1).write.mode("overwrite") \
        .parquet(f"{path}/weights")
    log_table(spark, state.log).coalesce(1).write.mode("overwrite").parquet(f"{path}/log")


def latest_state(spark: SparkSession, folder: str, size: int | None = None
                 ) -> TrainingState | None:
    """The most advanced saved state under ``folder`` (of ``size`` weights), or None."""
    steps = committed_versions(spark, folder, prefix="step=", marker="log/_SUCCESS")
    if not steps:
        return None
    path = f"{folder}/step={steps[-1]}"
    weights = spark.read.parquet(f"{path}/weights").orderBy("token_id").collect()
    if size is not None and len(weights) != size:
        return None
    log = [r.asDict() for r in spark.read.parquet(f"{path}/log").orderBy("step").collect()]
    vec = {c: np.array([r[c] for r in weights]) for c in ("theta_ref", "theta", "m1", "m2")}
    return TrainingState(steps[-1], vec["theta_ref"], vec["theta"], vec["m1"], vec["m2"], log)


def fingerprint(df: DataFrame) -> str:
    """A table's row count and sum of row hashes, whatever the order of its rows."""
    return "{}-{}".format(*df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())


def fit(spark: SparkSession, train: DataFrame, size: int, folder: str | None = None,
        settings: DpoSettings = DpoSettings(), save_every: int = 5,
        printer=print) -> tuple[np.ndarray, np.ndarray, list[dict]]:
    """:func:`train_policy` that saves its state under ``folder`` and resumes from it.

    The state is saved every ``save_every`` steps and after the last one; a
    run given the folder of an earlier run with the same input and settings
    continues from its last saved step. Put :func:`fingerprint` of the input in
    the folder's name, so that other data trains anew.
    """
    if folder is None:
        return train_policy(train, size, settings, printer=printer)
    resume = latest_state(spark, folder, size)

    def checkpoint(state: TrainingState) -> None:
        if state.step == settings.steps or (save_every and state.step % save_every == 0):
            save_state(spark, folder, state)

    return train_policy(train, size, settings, printer=printer, resume=resume,
                        on_step=checkpoint)


def sequence_log_probs(pairs: DataFrame, key: str, theta: np.ndarray,
                       theta_ref: np.ndarray) -> DataFrame:
    """Per pair: policy and reference log-probabilities of both replies.

    The columns match an evaluation table of log-probabilities, so the
    preference metrics apply to a trained policy directly.
    """
    policy = _weights_literal(theta - log_normalizer(theta))
    ref = _weights_literal(theta_ref - log_normalizer(theta_ref))
    return pairs.select(key, _sequence_sum("chosen", policy).alias("policy_chosen"),
                        _sequence_sum("rejected", policy).alias("policy_rejected"),
                        _sequence_sum("chosen", ref).alias("ref_chosen"),
                        _sequence_sum("rejected", ref).alias("ref_rejected"))


__all__ = ["DpoSettings", "MAX_VOCAB", "TrainingState", "fit", "latest_state", "log_normalizer",
           "log_table", "policy_table", "reference_weights", "reply_ids", "save_state",
           "sequence_log_probs", "step_statistics", "train_policy", "training_ids",
           "vocabulary_size"]
