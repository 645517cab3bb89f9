"""Repeated passages against a search through all runs of words, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from prefspark.llm.substring_dedup import WORDS, paragraph_starts, repeated_passages, word_hashes

RNG = random.Random(8)


def prose(n: int) -> str:
    return " ".join("".join(RNG.choices("abcdefghij", k=6)) for _ in range(n))


def runs(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = (text or "").lower().split()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def test_every_repeat_of_fifty_words_is_found_and_no_short_one(spark):
    texts = {}
    for i in range(400):
        passage = prose(RNG.choice([5, 15, 21, 50, 51, 60, 200]))
        for side in range(2):
            texts[2 * i + side] = f"{prose(RNG.randrange(60))} {passage}\n{prose(RNG.randrange(60))}"
    texts |= {800: None, 801: "", 802: prose(20_000), 803: "again " * 3000}
    frame = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id int, text string, id string")
    found = {r["doc_id"]: r for r in repeated_passages(frame).collect()}
    for width, wanted in ((50, True), (WORDS - 2, False)):
        seen: dict[tuple[str, ...], set[int]] = {}
        for i, text in texts.items():
            for run in runs(text, width):
                seen.setdefault(run, set()).add(i)
        shared = set().union(*(ids for ids in seen.values() if len(ids) > 1))
        assert shared <= set(found) if wanted else set(found) <= shared
    for i, r in found.items():
        under = {w for p in r["passages"] for w in range(p["start_word"], p["start_word"] + p["n_words"])}
        assert r["repeated_words"] == len(under) and r["removed_words"] == (len(under) if i % 2 else 0)


def test_edited_paragraphs_are_linked(spark):
    """Twenty copies of a passage, each with another last word, and one very frequent passage."""
    common, own = prose(60), [prose(WORDS - 1) for _ in range(40)]
    rows = [(100 * i + k, f"{text} {prose(1)}") for i, text in enumerate(own) for k in range(20)]
    rows += [(10_000 + i, f"{prose(30)} {common}") for i in range(1500)]
    found = {r["doc_id"] for r in repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found >= {i for i, _ in rows if i >= 10_000}
    assert len(found) >= 0.95 * len(rows)


def test_no_rows_give_none(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id int, text string")).count() == 0


@pytest.mark.parametrize("sizes", [[0, 3, 24, 0, 25, 49, 50, 51, 400], [30] * 20, [0]])
def test_starts_do_not_depend_on_neighbouring_texts(sizes):
    hashes = [word_hashes(prose(n) if n else None) for n in sizes]
    together = paragraph_starts(np.concatenate(hashes), np.array(sizes))
    before = np.cumsum([0, *sizes])
    alone = [paragraph_starts(h, np.array([len(h)])) + b for h, b in zip(hashes, before, strict=False)]
    assert together.tolist() == np.concatenate(alone).tolist()
