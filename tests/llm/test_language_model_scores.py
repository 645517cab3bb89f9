"""Scores by language models: what they store, and that no way of cutting the corpus changes them."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from prefspark.llm import lm_scoring
from prefspark.llm.lm_scoring import cross_entropy_difference, pack, unpack
from prefspark.llm.scratch import Scratch

RNG = random.Random(7)


def prose(n: int) -> str:
    """Made-up words, some far more frequent than others."""
    return " ".join(f"w{int(RNG.paretovariate(0.5)) % 5000}" for _ in range(n))


@pytest.fixture
def stored(monkeypatch):
    """How many rows each table has that a run stores."""
    counts, keep = {}, Scratch.keep

    def listening(self, df, name):
        kept = keep(self, df, name)
        counts[name] = kept.count()
        return kept

    monkeypatch.setattr(Scratch, "keep", listening)
    return counts


def test_scores_store_no_row_for_each_ngram(spark, stored):
    """What a run stores grows with the documents, however many n-grams they hold."""
    frame = spark.createDataFrame([(i, prose(300)) for i in range(40)], "doc_id int, text string")
    assert cross_entropy_difference(frame, frame.where("doc_id < 9"), order=2).count() == 40
    assert stored and max(stored.values()) <= 40
    assert cross_entropy_difference(frame.limit(0), frame).count() == 0


def test_scores_are_the_same_however_the_corpus_is_cut(spark, monkeypatch):
    rows = [(str(i), text) for i, text in enumerate([None, "", " \t\n", "one", *(prose(60) for _ in range(55)), prose(9000)])]
    frame = spark.createDataFrame([*rows, (None, "one two"), ("3", "one")], "doc_id string, text string")

    def scores():
        found = cross_entropy_difference(frame.coalesce(2), frame.where("doc_id < '3'"), order=2).collect()
        return sorted(found, key=lambda r: (r["doc_id"] or "", r["n_words"], r["score"] or 0))

    whole = scores()
    monkeypatch.setattr(lm_scoring, "RANGE_WORDS", 1500)
    monkeypatch.setattr(lm_scoring, "PIECE_BYTES", 1000)
    assert len(whole) == 62
    for one, other in zip(whole, scores(), strict=True):
        assert tuple(one) == pytest.approx(tuple(other))


def test_scores_of_rows_that_come_in_another_order_each_time(spark, stored):
    frame = spark.createDataFrame([(i, prose(20 + i)) for i in range(150)], "doc_id int, text string").coalesce(1)
    anyhow = F.udf(lambda _: random.SystemRandom().random(), "double").asNondeterministic()
    mixed = frame.withColumn("place", anyhow("doc_id")).sortWithinPartitions("place")
    expected, found = ({r["doc_id"]: r["score"] for r in cross_entropy_difference(
        docs, frame.where("doc_id % 2 = 0")).collect()} for docs in (frame, mixed))
    assert found == pytest.approx(expected) and stored["docs"] == 150


def test_packed_numbers_come_back():
    for values in ([], [0], [1, 255], [256, 3, 70_000], [2**63 - 1, 0]):
        assert unpack(pack(np.array(values, np.int64))).tolist() == values
    assert len(pack(np.array([7] * 100))) == 101
