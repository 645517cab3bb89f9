"""DPO training of the bag-of-words policy, checked against direct NumPy computation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from prefspark.jobs import training
from prefspark.operators import dpo
from prefspark.operators.ordering import materialized

from tests.conftest import data_dir

SIZE = 7

# Small pairs of token ids, with odd rows: empty and null replies, identical
# replies, repeated tokens and a long reply.
ROWS = [
    (1, [1, 2, 3], [4, 5]),
    (2, [2, 2, 2, 6], [0]),
    (3, [], [1, 1]),
    (4, None, [3]),
    (5, [4, 5], [4, 5]),
    (6, [6] * 40 + [1], [2, 3, 4]),
    (7, [0], None),
]


@pytest.fixture()
def pairs(spark):
    df = spark.createDataFrame(ROWS, "pair_id bigint, chosen_input_ids array<int>, "
                                     "rejected_input_ids array<int>")
    return dpo.reply_ids(df, "pair_id")


def _counts(ids) -> np.ndarray:
    out = np.zeros(SIZE)
    for t in ids or []:
        out[t] += 1
    return out


def _logp(ids, theta) -> float:
    norm = np.log(np.exp(theta).sum())
    return float(sum(theta[t] - norm for t in (ids or [])))


def _loss(theta, theta_ref, beta) -> float:
    total = 0.0
    for _, c, r in ROWS:
        m = (_logp(c, theta) - _logp(c, theta_ref)) - (_logp(r, theta) - _logp(r, theta_ref))
        total += np.logaddexp(0.0, -beta * m)
    return total / len(ROWS)


def _numeric_gradient(theta, theta_ref, beta, h=1e-6) -> np.ndarray:
    grad = np.zeros(SIZE)
    for k in range(SIZE):
        up, down = theta.copy(), theta.copy()
        up[k] += h
        down[k] -= h
        grad[k] = (_loss(up, theta_ref, beta) - _loss(down, theta_ref, beta)) / (2 * h)
    return grad


def test_reference_weights_are_smoothed_reply_frequencies(pairs):
    theta_ref = dpo.reference_weights(pairs, SIZE, smoothing=1.0)
    counts = sum(_counts(c) + _counts(r) for _, c, r in ROWS) + 1.0
    np.testing.assert_allclose(theta_ref, np.log(counts / counts.sum()), rtol=1e-12)


def test_step_statistics_match_direct_computation(pairs):
    rng = np.random.default_rng(7)
    theta_ref = dpo.reference_weights(pairs, SIZE)
    theta = theta_ref + rng.normal(0, 0.5, SIZE)
    grad, stats = dpo.step_statistics(pairs, theta, theta_ref, beta=0.1)
    assert stats["pairs"] == len(ROWS)
    assert stats["loss"] == pytest.approx(_loss(theta, theta_ref, 0.1), rel=1e-9)
    np.testing.assert_allclose(grad, _numeric_gradient(theta, theta_ref, 0.1), atol=1e-7)
    margins = [(_logp(c, theta) - _logp(c, theta_ref)) - (_logp(r, theta) - _logp(r, theta_ref))
               for _, c, r in ROWS]
    assert stats["accuracy"] == pytest.approx(np.mean([m > 0 for m in margins]))
    assert stats["margin"] == pytest.approx(0.1 * np.mean(margins), rel=1e-9)


def test_gradient_holds_for_a_large_beta(pairs):
    theta_ref = dpo.reference_weights(pairs, SIZE)
    theta = theta_ref + np.linspace(-3, 3, SIZE)
    grad, stats = dpo.step_statistics(pairs, theta, theta_ref, beta=5.0)
    assert stats["loss"] == pytest.approx(_loss(theta, theta_ref, 5.0), rel=1e-9)
    np.testing.assert_allclose(grad, _numeric_gradient(theta, theta_ref, 5.0), atol=1e-6)


def test_training_lowers_the_loss_and_orders_the_pairs(spark):
    # Made-up pairs: chosen replies use tokens 1-3, rejected ones tokens 4-6.
    rows = [(i, [1 + i % 3, 1 + (i + 1) % 3], [4 + i % 3]) for i in range(30)]
    df = dpo.reply_ids(spark.createDataFrame(
        rows, "pair_id bigint, chosen_input_ids array<int>, rejected_input_ids array<int>"),
        "pair_id")
    theta, theta_ref, log = dpo.train_policy(df, SIZE, dpo.DpoSettings(steps=15),
                                             printer=lambda *_: None)
    assert [e["step"] for e in log] == list(range(16))
    assert log[0]["loss"] == pytest.approx(np.log(2))
    losses = [e["loss"] for e in log]
    assert all(b < a for a, b in zip(losses, losses[1:]))
    assert log[-1]["accuracy"] == 1.0
    # Preferred tokens gained probability relative to the reference.
    assert (theta - theta_ref)[1:4].min() > (theta - theta_ref)[4:7].max()


def test_empty_input_gives_no_step(spark):
    df = dpo.reply_ids(spark.createDataFrame(
        [], "pair_id bigint, chosen_input_ids array<int>, rejected_input_ids array<int>"),
        "pair_id")
    theta, theta_ref, log = dpo.train_policy(df, SIZE, printer=lambda *_: None)
    assert len(log) == 1 and log[0]["pairs"] == 0
    np.testing.assert_array_equal(theta, theta_ref)


def test_train_dpo_policy_job(spark):
    tables = data_dir("sf0.001")
    out = training.train_dpo_policy(spark, tables, dpo.DpoSettings(steps=5))
    vocab = spark.read.parquet(f"{tables}/vocab.parquet")
    assert out.count() == vocab.count()
    rows = out.collect()
    for col in ("logprob", "ref_logprob"):
        assert np.log(np.exp([r[col] for r in rows]).sum()) == pytest.approx(0.0, abs=1e-9)
    for r in rows:
        assert r["reward"] == pytest.approx(0.1 * (r["logprob"] - r["ref_logprob"]))
    pairs_in = training.training_pairs(spark.read.parquet(f"{tables}/rated_pairs.parquet"),
                                       vocab)
    assert pairs_in.count() == pairs_in.select("pair_id").distinct().count()
    over = pairs_in.where(F.size("chosen") > 512).count()
    assert over == 0


def test_resumed_training_equals_an_uninterrupted_run(pairs):
    settings = dpo.DpoSettings(steps=6)
    saved = []
    full_theta, full_ref, full_log = dpo.train_policy(
        pairs, SIZE, settings, printer=lambda *_: None,
        on_step=lambda s: saved.append(dpo.TrainingState(
            s.step, s.theta_ref, s.theta.copy(), s.m1.copy(), s.m2.copy(), list(s.log))))
    assert [s.step for s in saved] == [1, 2, 3, 4, 5, 6]
    theta, theta_ref, log = dpo.train_policy(pairs, SIZE, settings, printer=lambda *_: None,
                                             resume=saved[2])
    np.testing.assert_array_equal(theta, full_theta)
    np.testing.assert_array_equal(theta_ref, full_ref)
    assert log == full_log


def test_job_resumes_from_its_saved_state(spark, scratch_dir):
    tables = data_dir("sf0.001")
    settings = dpo.DpoSettings(steps=4)
    key = "spark.prefspark.outputDir"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, f"{scratch_dir}/clean")
        clean = {r["token_id"]: r for r in training.train_dpo_policy(
            spark, tables, settings, save_every=2).collect()}
        state_root = training.run_folder(spark, tables, settings) + "/state"
        saved = dpo.latest_state(spark, state_root)
        assert saved is not None and saved.step == 4 and len(saved.log) == 4

        # A run stopped after its second step left only that step's state.
        spark.conf.set(key, f"{scratch_dir}/stopped")
        vocab = spark.read.parquet(f"{tables}/vocab.parquet")
        train = materialized(training.training_pairs(
            spark.read.parquet(f"{tables}/rated_pairs.parquet"), vocab))
        folder = training.run_folder(spark, tables, settings) + "/state"

        class Stop(Exception):
            pass

        def save_then_stop(state):
            dpo.save_state(spark, folder, state)
            if state.step == 2:
                raise Stop()

        with pytest.raises(Stop):
            dpo.train_policy(train, dpo.vocabulary_size(vocab), settings,
                             printer=lambda *_: None, on_step=save_then_stop)
        assert dpo.latest_state(spark, folder).step == 2
        resumed = {r["token_id"]: r for r in training.train_dpo_policy(
            spark, tables, settings, save_every=2).collect()}
    finally:
        spark.conf.set(key, before)
    assert resumed.keys() == clean.keys()
    for k, row in clean.items():
        assert resumed[k]["logprob"] == pytest.approx(row["logprob"], abs=1e-12)


def test_pair_rewards_agree_with_the_trained_policy(spark):
    tables = data_dir("sf0.001")
    settings = dpo.DpoSettings(steps=3)
    policy = {r["token_id"]: r for r in training.train_dpo_policy(
        spark, tables, settings).collect()}
    rewards = {r["pair_id"]: r for r in training.dpo_pair_rewards(
        spark, tables, settings).collect()}
    vocab = spark.read.parquet(f"{tables}/vocab.parquet")
    pairs_in = training.training_pairs(spark.read.parquet(f"{tables}/rated_pairs.parquet"),
                                       vocab).collect()
    assert len(rewards) == len(pairs_in) > 0

    def ratio(ids):
        return 0.1 * sum(policy[t]["logprob"] - policy[t]["ref_logprob"] for t in ids)

    for row in pairs_in:
        got = rewards[row["pair_id"]]
        assert got["reward_chosen"] == pytest.approx(ratio(row["chosen"]), abs=1e-9)
        assert got["reward_rejected"] == pytest.approx(ratio(row["rejected"]), abs=1e-9)
        assert got["correct"] == (got["margin"] > 0)


def test_prepare_and_train_from_a_source(spark, scratch_dir):
    from prefspark.plans.train import prepare_and_train
    tables = data_dir("sf0.001")
    vocab = spark.read.parquet(f"{tables}/vocab.parquet")
    settings = dpo.DpoSettings(steps=3)
    printed = []
    policy, log = prepare_and_train(spark, vocab, source="renamed", cap=150, tables=tables,
                                    output=f"{scratch_dir}/run", settings=settings,
                                    printer=printed.append)
    steps = sorted(log.collect(), key=lambda r: r.step)
    code_pairs = spark.read.parquet(f"{tables}/code_pairs.parquet").count()
    assert [r.step for r in steps] == [0, 1, 2, 3]
    assert steps[0].pairs == min(150, code_pairs)
    assert steps[-1].loss < steps[0].loss
    first = {r.token_id: r.logprob for r in policy.collect()}
    assert len(first) == vocab.count()
    assert any(line.startswith("dataset renamed:") for line in printed)
    # A rerun with the same arguments resumes from the saved last step.
    again, log2 = prepare_and_train(spark, vocab, source="renamed", cap=150, tables=tables,
                                    output=f"{scratch_dir}/run", settings=settings,
                                    printer=lambda *_: None)
    assert {r.token_id: r.logprob for r in again.collect()} == first
    assert log2.count() == 4


def test_settings_are_checked():
    for bad in ({"smoothing": 0.0}, {"beta": 0.0}, {"learning_rate": -1.0}, {"steps": -1}):
        with pytest.raises(ValueError):
            dpo.DpoSettings(**bad)


def test_weight_decay_pulls_toward_the_reference(pairs):
    free, ref, _ = dpo.train_policy(pairs, SIZE, dpo.DpoSettings(steps=8),
                                    printer=lambda *_: None)
    held, ref2, _ = dpo.train_policy(pairs, SIZE, dpo.DpoSettings(steps=8, weight_decay=5.0),
                                     printer=lambda *_: None)
    np.testing.assert_array_equal(ref, ref2)
    assert np.linalg.norm(held - ref) < np.linalg.norm(free - ref)


def test_prepare_and_train_from_json_lines(spark, scratch_dir):
    import json
    import os
    from prefspark.plans.train import prepare_and_train
    # Made-up records: chosen replies say "the cat", rejected ones "x".
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    with open(os.path.join(folder, "pairs.jsonl"), "w", encoding="utf-8") as f:
        for i in range(12):
            f.write(json.dumps({"prompt": f"q{i}", "chosen": "the cat", "rejected": "x x"}))
            f.write("\n" if i % 5 else "\n\n")
    vocab = spark.createDataFrame([(0, "<unk>"), (1, "<|endoftext|>"), (2, "the"), (3, "cat"),
                                   (4, "x")], "token_id int, piece string")
    policy, log = prepare_and_train(spark, vocab, path=folder, cap=10,
                                    settings=dpo.DpoSettings(steps=5), printer=lambda *_: None)
    steps = sorted(log.collect(), key=lambda r: r.step)
    assert steps[0].pairs == 10
    assert steps[-1].loss < steps[0].loss and steps[-1].accuracy == 1.0
    reward = {r.token_id: r.reward for r in policy.collect()}
    assert min(reward[2], reward[3]) > reward[4]
