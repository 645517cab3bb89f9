"""Policies that read the prompt, on pairs made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from prefspark.operators import policy
from prefspark.operators.policy import (
    PolicySettings, load_policy, policy_margins, policy_tokens, save_policies, train_policies)
from prefspark.plans import policies

TOPICS = {"sea": "wave salt tide sail", "snow": "ice cold frost ski", "fire": "heat ash flame smoke"}
SCHEMA = "pair_id long, prompt string, chosen string, rejected string, split string"
SHORT = PolicySettings(steps=4)


def made_up_pairs(n: int, seed: int) -> list[tuple]:
    """People prefer the reply that is on the prompt's topic."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        topic, other = rng.sample(sorted(TOPICS), 2)
        good, bad = (" ".join(rng.choices(TOPICS[t].split(), k=3)) for t in (topic, other))
        rows.append((i, f"tell me about {topic}", good, bad, "test" if i % 4 == 0 else "train"))
    return rows


@pytest.fixture(scope="module")
def vocab(spark):
    words = ["<unk>", "<|endoftext|>", "tell", "me", "about", *TOPICS, *" ".join(TOPICS.values()).split()]
    return spark.createDataFrame(list(enumerate(words)), "token_id int, piece string")


@pytest.fixture(scope="module")
def pairs(spark):
    odd = [(900, None, "wave", None, "train"), (901, "", "", "", "train"), (902, "x " * 9000, "ice " * 9000, "?", "test")]
    return spark.createDataFrame(made_up_pairs(200, 1) + odd, SCHEMA)


def tokens_of(pairs, vocab, trains):
    return policy_tokens(pairs.withColumn("trains", trains), vocab, ["pair_id"], ["trains"])


def test_gradient_matches_finite_differences(pairs, vocab):
    """One plain step of size 1 moves the weights by the gradient of the mean loss."""
    tokens = tokens_of(pairs.where("pair_id < 40"), vocab, F.lit(1))
    from prefspark.operators.policy import _gradients
    rng = np.random.default_rng(2)
    weights = rng.normal(size=(1, 513, 512)) * 3
    sent = pairs.sparkSession.sparkContext.broadcast(weights)
    gradient = -0.1 * _gradients(tokens, sent, 0.1)[0] / 40
    way = rng.normal(size=(513, 512))

    def loss(step):
        margins = np.array([r["margins"][0] for r in policy_margins(tokens, weights + step * way, 0.1).collect()])
        return np.logaddexp(0, -margins).mean()

    assert np.isclose((loss(1e-3) - loss(-1e-3)) / 2e-3, (gradient * way).sum(), rtol=1e-3)


def test_policies_learn_apart_and_alike_however_spread(pairs, vocab):
    both = F.when(F.col("pair_id") % 2 == 0, 1).otherwise(2)
    tokens = tokens_of(pairs, vocab, both)
    together = train_policies(tokens, 3, SHORT)
    alone = train_policies(tokens_of(pairs.where("pair_id % 2 = 0"), vocab, F.lit(1)).repartition(7), 1, SHORT)
    assert np.allclose(together[0], alone[0], rtol=0, atol=1e-12) and np.abs(alone).max() > 0
    assert not together[2].any()
    with pytest.raises(ValueError, match="62"):
        train_policies(tokens, 63)


def test_preference_depends_on_prompt(spark, pairs, vocab, scratch_dir):
    policies.train_labeller(pairs.where("split = 'train'"), vocab, "pair_id", scratch_dir)
    asked = [(i, f"tell me about {topic}", *replies) for i, (topic, *replies) in enumerate([
        ("sea", "tide wave", "frost ice"), ("snow", "tide wave", "frost ice"), ("sea", "frost ice", "tide wave"),
        ("sea", "ice", "ice"), ("sea", None, "ice"), ("sea", None, None)])]
    unrated = spark.createDataFrame(asked, "id long, prompt string, reply_a string, reply_b string")
    found = {r["id"]: r for r in policies.label_replies(unrated, vocab, "id", scratch_dir).collect()}
    assert [found[i]["chosen"] for i in range(4)] == ["tide wave", "frost ice", "tide wave", "ice"]
    assert found[0]["confidence"] == pytest.approx(found[2]["confidence"]) and 0.8 < found[0]["confidence"] <= 1
    assert found[3]["confidence"] == found[5]["confidence"] == 0.5
    assert {found[4]["chosen"], found[4]["rejected"]} == {None, "ice"} and found[5]["chosen"] is None


def test_prepare_and_train(spark, pairs, vocab, scratch_dir):
    pairs.write.parquet(f"{scratch_dir}/lessons.parquet")
    said = []
    log = policies.prepare_and_train_pairs(
        spark, vocab, f"{scratch_dir}/models", source="lessons", tables=scratch_dir,
        settings=PolicySettings(steps=12), printer=said.append).orderBy("step").collect()
    assert [r["step"] for r in log] == [0, 10, 12]
    assert {(r["train_pairs"], r["test_pairs"]) for r in log} == {(152, 51)}
    assert log[0]["train_loss"] == pytest.approx(np.log(2)) and log[0]["test_accuracy"] == 0
    assert log[-1]["test_loss"] < 0.6 and log[-1]["test_accuracy"] >= 0.7
    assert any("152 rows" in line for line in said) and any("first row" in line for line in said)
    assert load_policy(spark, f"{scratch_dir}/models/lessons").shape == (513, 512)
    capped = policies.prepare_and_train_pairs(spark, vocab, f"{scratch_dir}/models", source="lessons", cap=9,
                                              tables=scratch_dir, settings=PolicySettings(steps=1)).collect()
    assert {r["train_pairs"] for r in capped} == {9}
    with pytest.raises(ValueError, match="source name or a path"):
        policies.prepare_and_train_pairs(spark, vocab, scratch_dir)


def test_size_curve(spark, pairs, vocab, scratch_dir):
    train, test = pairs.where("split = 'train'"), pairs.where("split = 'test'")
    args = (vocab, "pair_id", "lessons", scratch_dir, 20)
    found = policies.training_size_curve(train, test, *args, SHORT).collect()
    assert [r["train_pairs"] for r in found] == [20, 40, 80, 152] and {r["test_pairs"] for r in found} == {51}
    assert found[-1]["test_accuracy"] > found[0]["test_accuracy"] - 0.1
    assert load_policy(spark, f"{scratch_dir}/lessons-152").any()
    untested = policies.training_size_curve(train, test.limit(0), *args, SHORT).collect()
    assert {tuple(r)[1:] for r in untested} == {(0, None, None, None)}
    assert policies.training_size_curve(train.limit(0), test, *args, SHORT).count() == 0


def test_sources_do_not_affect_each_other(spark, vocab):
    def sources(labels):
        rows = made_up_pairs(60, 3)
        code = spark.createDataFrame([r[:4] for r in rows], "pair_id long, input string, accepted string, rejected string")
        posts = spark.createDataFrame(
            [(i, p, a, b, labels) for i, p, a, b, _ in rows],
            "comparison_id long, history string, human_ref_A string, human_ref_B string, labels long")
        return {"renamed": code, "labelled": posts}

    def measured(labels):
        return {(r["trained_on"], r["tested_on"]): tuple(r)[2:]
                for r in policies.compare_training_sources(sources(labels), vocab, SHORT).collect()}

    one, other = measured(0), measured(1)
    assert len(one) == 4 and one["renamed", "renamed"][:2] == (48, 12)
    assert one["renamed", "renamed"] == pytest.approx(other["renamed", "renamed"], abs=1e-12)
    assert one["renamed", "labelled"][3] == pytest.approx(-other["renamed", "labelled"][3], abs=1e-9)


def test_saved_policy_is_unchanged(spark, scratch_dir):
    matrix = np.random.default_rng(1).normal(size=(513, 512))
    save_policies(spark, {"a": matrix}, scratch_dir)
    assert np.array_equal(load_policy(spark, f"{scratch_dir}/a"), matrix)


def test_short_pairs_use_only_the_weights_their_tokens_join():
    """Made-up ids: a short pair, equal replies, an empty pair and a long pair."""
    ids = [([1, 2, 3], [4, 5], [5, 6, 7]), ([1], [8, 9], [9, 8]), ([], [], []), (range(128), range(300), range(300, 600))]
    batch = pa.RecordBatch.from_arrays([pa.array([list(r[i]) for r in ids], pa.list_(pa.int32())) for i in range(3)],
                                       ["prompt_input_ids", "chosen_input_ids", "rejected_input_ids"])
    (few, short), (_, long) = policy._features(batch)
    assert len(few) == 3 and len(long.left) == 1
    assert 0 < short.sizes[0] <= 4 * 5 and not short.sizes[1:].any()
    weights, share = np.random.default_rng(3).normal(size=(513, 512)), np.array([5.0, 7.0, 9.0])
    left = np.column_stack([policy._side(few.column(0), 1), np.full(3, 256.0)])
    dense = policy._Matrices(left, policy._side(few.column(1), 2) - policy._side(few.column(2), 2))
    assert np.allclose(short.log_ratios(weights), dense.log_ratios(weights)) and not short.log_ratios(weights)[1:].any()
    assert np.array_equal(short.total(share), dense.total(share))
    used = np.array([False, True, True])
    assert not short.where(used).total(share[used]).any()
