"""Tokenization, batching and schedules, checked against plain-Python versions."""

from __future__ import annotations

import re

import pytest

from prefspark.operators.batching import epoch_schedule, pad_batches
from prefspark.operators.tokens import encode, piece_lookups
from tests.conftest import data_dir

VOCAB = [(0, "<unk>"), (1, "<|endoftext|>"), (2, "the"), (3, "The"), (4, "cat"), (5, "sat."),
         (6, "x")]


def _vocab(spark):
    return spark.createDataFrame(VOCAB, "token_id int, piece string")


def _python_ids(text, limit=None):
    if text is None:
        return None
    ids = {p: i for i, p in VOCAB}
    pieces = [p for p in re.split("[ \t\r\n]+", text) if p]
    out = [ids.get(p, 0) for p in pieces]
    return out[:limit] if limit is not None else out


TEXTS = ["The cat sat.", "the  cat\tsat.\r\nthe", "", "   ", None, "unknown words here",
         "x " * 50, "ünïcode the 猫 cat"]


@pytest.mark.parametrize("method", ["lookup", "join"])
def test_encode_matches_python(spark, method):
    rows = [(i, t, t) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "id bigint, a string, b string")
    out = encode(df, {"a_ids": "a", "b_ids": "b"}, _vocab(spark), carry=["id"],
                 limits={"b_ids": 3}, counts=True, method=method)
    got = {r.id: r for r in out.collect()}
    assert len(got) == len(TEXTS)
    for i, t in enumerate(TEXTS):
        assert got[i].a_ids == _python_ids(t)
        assert got[i].b_ids == _python_ids(t, 3)
        assert got[i].a_ids_tokens == (None if t is None else len(_python_ids(t)))


def test_encode_by_key_matches_row_numbers(spark):
    """Gathering by a unique key gives the same ids as the generated row number,
    also for input that comes out of an aggregation."""
    rows = [(i, f"k{i % 3}", t, t) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "id bigint, tag string, a string, b string")
    deduped = df.union(df).dropDuplicates(["id"])
    by_key = encode(deduped, {"a_ids": "a", "b_ids": "b"}, _vocab(spark), key="id",
                    carry=["tag"], limits={"b_ids": 3}, counts=True)
    assert by_key.columns == ["id", "tag", "a_ids", "b_ids", "a_ids_tokens", "b_ids_tokens"]
    plain = encode(df, {"a_ids": "a", "b_ids": "b"}, _vocab(spark), carry=["id", "tag"],
                   limits={"b_ids": 3}, counts=True)
    assert sorted(map(tuple, by_key.collect())) == sorted(map(tuple, plain.collect()))


@pytest.mark.parametrize("method", ["lookup", "join"])
def test_encode_null_as_empty(spark, method):
    df = spark.createDataFrame([(1, None)], "id bigint, a string")
    out = encode(df, {"ids": "a"}, _vocab(spark), carry=["id"], null_as_empty=True,
                 method=method).first()
    assert out.ids == []


@pytest.mark.parametrize("method", ["lookup", "join"])
def test_repeated_rows_stay_separate(spark, method):
    df = spark.createDataFrame([("the cat",), ("the cat",), ("x",)], "a string")
    out = sorted(r.ids for r in encode(df, {"ids": "a"}, _vocab(spark), method=method)
                 .collect())
    assert out == [[2, 4], [2, 4], [6]]


def test_lookup_and_join_agree_on_real_texts(spark):
    tables = data_dir("odd")
    df = spark.read.parquet(f"{tables}/code_pairs.parquet")
    vocab = spark.read.parquet(f"{tables}/vocab.parquet")
    texts = {"p": "input", "c": "accepted", "r": "rejected"}
    got = {m: sorted(map(tuple, encode(df, texts, vocab, key="pair_id", limits={"c": 384},
                                       counts=True, method=m).collect()))
           for m in ("lookup", "join")}
    assert got["lookup"] == got["join"]


def test_lookup_moves_no_row(spark):
    df = spark.createDataFrame([(1, "the cat")], "id bigint, a string")
    plan = encode(df, {"ids": "a"}, _vocab(spark), carry=["id"], method="lookup") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.replace("BroadcastExchange", "")
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_unknown_lookup(spark):
    df = spark.createDataFrame([("the dog <unk>",)], "a string")
    looked = piece_lookups(df, {"prompt": "a"}, _vocab(spark)).collect()
    assert sorted(r.unknown for r in looked) == [False, True, True]


def test_pad_batches_masks(spark):
    # Pad id 1 also occurs as a real token; the masks come from lengths.
    rows = [(i, [1] * (i % 3), [1, 2][: i % 2 + 1], None) for i in range(17)]
    df = spark.createDataFrame(rows, "pair_id bigint, prompt_input_ids array<int>, "
                               "chosen_input_ids array<int>, rejected_input_ids array<int>")
    out = pad_batches(df, pad_id=1).collect()
    assert sorted(r.position for r in out) == list(range(17))
    assert max(r.batch for r in out) == 8 and max(r.step for r in out) == 2
    by_batch = {}
    for r in out:
        by_batch.setdefault(r.batch, []).append(r)
    for batch in by_batch.values():
        width = max(len(r.prompt_ids) for r in batch)
        for r in batch:
            n = r.pair_id % 3
            assert len(r.prompt_ids) == width
            assert r.prompt_mask == [0] * (width - n) + [1] * n
            assert r.rejected_ids == [] and r.rejected_mask == []
            c = r.pair_id % 2 + 1
            assert r.chosen_mask[:c] == [1] * c and set(r.chosen_mask[c:]) <= {0}


def test_epoch_schedule(spark):
    df = spark.range(0, 11).withColumnRenamed("id", "pair_id")
    out = epoch_schedule(df, epochs=3).collect()
    assert len(out) == 33
    for e in range(3):
        rows = [r for r in out if r.epoch == e]
        assert sorted(r.position for r in rows) == list(range(11))
        assert all(r.batch == r.position // 2 for r in rows)
        assert all(r.step == e * 2 + r.batch // 4 for r in rows)
    first = {r.pair_id: r.position for r in out if r.epoch == 0}
    second = {r.pair_id: r.position for r in out if r.epoch == 1}
    assert first != second


def test_token_jobs_respect_limits(spark):
    from prefspark.jobs.tokens import fit_token_budget, tokenize_scored_pairs
    tables = data_dir("sf0.01")
    for r in tokenize_scored_pairs(spark, tables).collect():
        for ids, limit, total in ((r.prompt_input_ids, 128, r.prompt_tokens),
                                  (r.chosen_input_ids, 384, r.chosen_tokens),
                                  (r.rejected_input_ids, 384, r.rejected_tokens)):
            if ids is not None:
                assert len(ids) == min(limit, total)
    for r in fit_token_budget(spark, tables).collect():
        p = len(r.prompt_input_ids or [])
        assert p <= 128
        assert len(r.chosen_input_ids or []) + p <= 512
        assert len(r.rejected_input_ids or []) + p <= 512


def test_lookup_refuses_a_vocabulary_over_its_bound(spark, monkeypatch):
    import prefspark.operators.tokens as tokens
    monkeypatch.setattr(tokens, "LOOKUP_VOCAB_ROWS", 3)
    df = spark.createDataFrame([(1, "the cat")], "id bigint, a string")
    with pytest.raises(ValueError, match="too large"):
        encode(df, {"ids": "a"}, _vocab(spark), carry=["id"], method="lookup")
    # Left to choose, it joins instead, with the same ids.
    auto = encode(df, {"ids": "a"}, _vocab(spark), carry=["id"])
    plan = auto._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan
    assert auto.first().ids == [2, 4]
