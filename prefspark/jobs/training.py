"""Preference fine-tuning: a bag-of-words policy trained with the DPO objective."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prefspark.jobs.common import out_path, table
from prefspark.operators import dpo, filters, pairs
from prefspark.operators.metrics import preference_rewards
from prefspark.operators.ordering import materialized


def training_pairs(rated: DataFrame, vocab: DataFrame) -> DataFrame:
    """Rated pairs that pass the quality filter, one per pair id, as reply id arrays.

    Replies keep what fits the 512-token budget beside the (at most
    128-token) prompt, as the trainer truncates them.
    """
    kept = pairs.pairs_from_plain(filters.filter_rated_pairs(rated), keep="pair_id")
    # Re-delivered rows are identical copies of their pair.
    unique = kept.dropDuplicates(["pair_id"])
    return dpo.training_ids(unique, vocab, "pair_id")


def _trained(spark: SparkSession, tables: str, vocab: DataFrame, settings: dpo.DpoSettings,
             save_every: int) -> tuple[DataFrame, np.ndarray, np.ndarray, list[dict]]:
    """Stored training pairs and the policy trained on them, resuming a saved run."""
    size = dpo.vocabulary_size(vocab)
    train = materialized(training_pairs(table(spark, tables, "rated_pairs"), vocab))
    folder = run_folder(spark, tables, settings) + "/state"
    theta, theta_ref, log = dpo.fit(spark, train, size, folder, settings, save_every)
    return train, theta, theta_ref, log


def train_dpo_policy(spark: SparkSession, tables: str,
                     settings: dpo.DpoSettings = dpo.DpoSettings(),
                     save_every: int = 5) -> DataFrame:
    """Fine-tune a bag-of-words policy on the rated pairs with DPO, beta 0.1.

    The tokenized pairs are checkpointed once; each optimizer step is one
    pass over them. Every ``save_every`` steps, and after the last, the
    weights, optimizer moments and log are saved under
    ``models/dpo_policy/<run>/state``, and a rerun of the same input and
    settings continues from the last saved step, so losing the driver costs at
    most ``save_every`` steps. The trained policy (one row per token id) and
    the per-step log are written beside it; the policy is returned with each
    token's piece, reference and trained log-probability, and its implicit
    reward ``beta * (logprob - ref_logprob)``.
    """
    vocab = table(spark, tables, "vocab")
    root = run_folder(spark, tables, settings)
    _, theta, theta_ref, log = _trained(spark, tables, vocab, settings, save_every)
    dpo.log_table(spark, log).coalesce(1).write.mode("overwrite").parquet(f"{root}/log")
    dpo.policy_table(spark, theta, theta_ref, settings.beta).write.mode("overwrite") \
        .parquet(f"{root}/policy")
    pieces = vocab.groupBy("token_id").agg(F.min("piece").alias("piece"))
    return spark.read.parquet(f"{root}/policy").join(pieces, "token_id", "left").select(
        "token_id", "piece", "ref_logprob", "logprob", "reward")


def dpo_pair_rewards(spark: SparkSession, tables: str,
                     settings: dpo.DpoSettings = dpo.DpoSettings(),
                     save_every: int = 5) -> DataFrame:
    """Implicit rewards of the trained policy on every training pair.

    Trains as :func:`train_dpo_policy` does, or picks up its saved state, then
    scores each pair: ``reward_chosen`` and ``reward_rejected`` (``beta`` times
    the policy-to-reference log-ratio of each reply), ``margin``, ``loss`` and
    ``correct`` (margin above 0). Pairs with ``correct`` false are those the
    preference signal, as the policy learned it, still ranks the wrong way.
    """
    vocab = table(spark, tables, "vocab")
    train, theta, theta_ref, _ = _trained(spark, tables, vocab, settings, save_every)
    logps = dpo.sequence_log_probs(train, "pair_id", theta, theta_ref)
    return preference_rewards(logps, settings.beta).select(
        "pair_id", "reward_chosen", "reward_rejected", "margin", "loss", "correct")


def run_folder(spark: SparkSession, tables: str, settings: dpo.DpoSettings) -> str:
    """Output folder of a training run: one per content of the input and settings,
    so a rerun resumes only its own run, and changed pairs train anew."""
    content = [dpo.fingerprint(table(spark, tables, name)) for name in ("rated_pairs", "vocab")]
    tag = hashlib.md5(f"{content}|{settings!r}".encode()).hexdigest()[:12]
    return out_path(spark, "models", "dpo_policy", tag)
