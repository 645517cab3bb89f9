"""The manifest against a tree built in plain Python, on made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from prefspark.llm import merkle_manifest
from prefspark.llm.merkle_manifest import folded, row_digest, siblings_digest

SCHEMA = "doc_id long, source string, text string, digest string, tree long"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each leaf's siblings to the left and right at every level."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for child in run:
                for leaf in owners[child]:
                    paths[leaf].append(("".join(nodes[j] for j in run if j < child),
                                        "".join(nodes[j] for j in run if j > child)))
        owners = [sum((owners[j] for j in run), []) for run in runs]
        nodes = [digest(*(nodes[j] for j in run)) for run in runs]
    return nodes[0], paths


def made_up_rows() -> list[tuple]:
    sizes = {None: 4, "": 1, "b": 3, "a": 100, "é": 2, "Z": 28}
    rows = [(i * 7 % 101, source, f"text {i}\n", "x", 1) for source, n in sizes.items() for i in range(n)]
    return [*rows, (None, "a", None, "x", 1), (5, "a", "", "x", 1), (5, "a", "", "x", 1), (5, "a", "long " * 50_000, "x", 1)]


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_manifest_matches_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    rows = made_up_rows()

    def leaf(row: tuple) -> str:
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))

    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([r[2] for r in sorted(groups[g])]) for g in names}
    root, above = plain_tree([trees[g][0] for g in names])
    expected = sorted((r[1] if r[0] else -1, r[2], trees[g][0], root, path + up) for g, up in zip(names, above)
                      for r, path in zip(sorted(groups[g]), trees[g][1]))

    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = merkle_manifest.merkle_manifest(docs, ["doc_id", "source", "text"], carry=F.length("text")).withColumns({
        "again": folded(F.col("leaf"), F.col("path")), "proof": siblings_digest(F.col("path"))}).collect()
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["leaf"], r["subroot"], r["root"],
                   [tuple(run) for run in r["path"]]) for r in found) == expected
    assert all(r["again"] == root and r["proof"] == digest(*(a + b for a, b in r["path"])) for r in found)


def test_changed_row_leads_elsewhere(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA)
    other = row_digest([F.col("doc_id"), F.col("source"), F.concat("text", F.lit("!"))])
    found = merkle_manifest.merkle_manifest(docs, ["doc_id", "source", "text"], carry=other)
    changed = found.where(folded(F.col("carried"), F.col("path")) != F.col("root"))
    assert changed.count() == docs.where("text IS NOT NULL").count()


def test_empty_and_single(spark):
    docs = spark.createDataFrame([(1, None, "a", "", 0)], SCHEMA)
    only = merkle_manifest.merkle_manifest(docs, ["doc_id"]).first()
    assert only["leaf"] == only["subroot"] == only["root"] == digest("1:1") and not only["path"]
    assert merkle_manifest.merkle_manifest(docs.limit(0), ["doc_id"]).count() == 0
