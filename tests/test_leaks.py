"""The leak-free split against plain grouping."""

from __future__ import annotations

import random
import re

from prefspark.jobs import pairs
from prefspark.operators.leaks import split_without_leaks

TEXTS = ("prompt", "chosen", "rejected")


def plain_groups(rows):
    """Smallest position of each row's group, by merging one text after another."""
    root = {r["position"]: r["position"] for r in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    seen = {}
    for r in rows:
        for key in {tuple(p for p in re.split("[ \t\r\n]+", r[c] or "") if p) for c in TEXTS} - {()}:
            a, b = sorted((find(r["position"]), find(seen.setdefault(key, r["position"]))))
            root[b] = a
    return {p: find(p) for p in root}


def check(split):
    groups = plain_groups(split)
    sizes = {g: list(groups.values()).count(g) for g in set(groups.values())}
    largest = min(sizes, key=lambda g: (-sizes[g], g))
    assert {r["position"]: (r["group_id"], r["split"]) for r in split} == {
        p: (g, "test" if g % 10 == 0 and g != largest else "train") for p, g in groups.items()}


def test_chains_and_odd_texts(spark):
    """Made-up rows: long chains, a text in a third of all rows, blanks and nulls."""
    rng = random.Random(8)
    rows = [(i, f"c{i}", f"c{i + 1}\n", None) for i in range(40)] + [(i, "hot  text", f"h{i}", " ") for i in range(40, 90)]
    rows += [(i, *(f"t{rng.randint(0, 150)}" for _ in range(3))) for i in range(90, 150)]
    rows += [(i, None, "", " \t") for i in range(150, 171)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "position long, prompt string, chosen string, rejected string")
    check(split_without_leaks(frame).collect())
    assert split_without_leaks(frame.limit(0)).count() == 0
