"""Address rules against a plain matcher, on made-up addresses."""

from __future__ import annotations

import random
import re

import numpy as np

from prefspark.llm.url_filter import ALLOW, BLOCK, GlobMatcher, UrlRule, judge_urls

RULES = [UrlRule.under("net", "/", BLOCK), UrlRule.under("shop.net", "/en/", ALLOW),
         UrlRule("any print page", "**/print?/*.html", BLOCK)]


def fits(glob: str, text: str) -> bool:
    """Plain matching: the places in the text that each part of the glob can reach."""
    reached = {0}
    for part in re.findall(r"\*\*|.", glob, re.S):
        if part in ("*", "**"):
            more = set()
            for place in reached:
                while place not in more:
                    more.add(place)
                    if place < len(text) and (part == "**" or text[place] != "/"):
                        place += 1
            reached = more
        else:
            reached = {p + 1 for p in reached if p < len(text) and (text[p] == part or part == "?" and text[p] != "/")}
    return len(text) in reached


def test_globs_match_like_plain_ones():
    rng = random.Random(3)
    globs = ["".join(rng.choices(["a", "b", "/", "é", "*", "**", "?"], k=rng.randint(0, 7))) for _ in range(150)]
    globs += ["", "**", "a" * 200 + "*", "?" * 70 + "**"]
    texts = ["".join(rng.choices("ab/é漢", k=rng.randint(0, 12))) for _ in range(300)]
    texts += ["", "a" * 199, "a" * 200, "a" * 5000, "b" * 70]
    expected = [[fits(g, t) for g in globs] for t in texts]
    assert np.array_equal(GlobMatcher(globs).matches(texts), np.array(expected))


def test_longest_rule_decides(spark):
    cases = {
        "http://Shop.NET/en/1?x=/fr/": ("shop.net", "/en/1", "shop.net/en/", ALLOW),
        "https://m.shop.net/de/": ("m.shop.net", "/de/", "net/", BLOCK),
        "http://planet/": ("planet", "/", None, ALLOW),
        "http://a.org/b.net/": ("a.org", "/b.net/", None, ALLOW),
        "http://a.net": ("a.net", "", None, ALLOW),
        "http://a.net?q=/": ("a.net", "", None, ALLOW),
        "x://y.org/z/print1/a.html#t": ("y.org", "/z/print1/a.html", "any print page", BLOCK),
        "http://a.net/\nfoo://b": ("a.net", "/\nfoo://b", "net/", BLOCK),
        "http://a.net/" + "é/" * 20_000: ("a.net", "/" + "é/" * 20_000, "net/", BLOCK),
        "no address": ("", "", None, ALLOW), "": ("", "", None, ALLOW), None: ("", "", None, ALLOW)}
    rows = [(i, url, "x", "y") for i, url in enumerate(cases)] + [(0, next(iter(cases)), "x", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, verdict string")
    judged = judge_urls(pages, RULES)
    assert judged.columns == ["page_id", "host", "path", "rule", "verdict"]
    found = sorted(judged.collect(), key=lambda r: r["page_id"])
    assert [tuple(r)[1:] for r in found] == [next(iter(cases.values())), *cases.values()]
    assert judge_urls(pages.limit(0), RULES).count() == 0
    assert {tuple(r)[3:] for r in judge_urls(pages, [], default=BLOCK).collect()} == {(None, BLOCK)}
