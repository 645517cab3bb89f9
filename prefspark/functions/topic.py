"""Topic predicate: does a text mention programming, mathematics or science?

A text is on topic when its lower-cased form contains any keyword as a plain
substring. Substring means ``good`` matches ``go`` and ``orange`` matches
``range``; keywords are compared as given (they are not lower-cased), and
white space or punctuation is not normalised, so ``hash-map`` does not match
``hash map``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Programming keywords of the default topic vocabulary (31 terms).
PROGRAMMING_KEYWORDS = (
    "python", "java", "c++", "c#", "javascript", "typescript", "rust", "go", "swift", "kotlin",
    "program", "programming", "write code", "script", "source code", "software", "compiler",
    "debug", "function", "method", "class", "variable", "loop", "recursion",
    "algorithm", "complexity", "data structure", "hash map", "array", "linked list", "binary tree",
)

# Mathematics keywords of the default topic vocabulary (20 terms).
MATH_KEYWORDS = (
    "math", "mathematics", "equation", "expression", "formula", "solve", "proof",
    "calculus", "algebra", "geometry", "trigonometry", "linear algebra",
    "integral", "derivative", "limit", "matrix", "vector", "function", "domain", "range",
)

# Science and reasoning keywords of the default topic vocabulary (22 terms).
SCIENCE_KEYWORDS = (
    "physics", "force", "energy", "speed", "acceleration", "distance",
    "chemistry", "reaction", "compound", "molecule",
    "statistics", "probability", "mean", "median", "distribution",
    "compute", "calculate", "evaluate", "numeric", "scientific", "logical reasoning", "truth table",
)


def _distinct(words: Iterable[str]) -> tuple[str, ...]:
    seen: dict[str, None] = {}
    for word in words:
        seen.setdefault(word, None)
    return tuple(seen)


#: The union of the three lists: 72 distinct keywords ("function" is in two).
DEFAULT_KEYWORDS = _distinct(PROGRAMMING_KEYWORDS + MATH_KEYWORDS + SCIENCE_KEYWORDS)


def topic_match(text: Column | str, keywords: Iterable[str] | None = None) -> Column:
    """True when ``lower(text)`` contains any keyword as a substring.

    A null text is false, and an empty keyword list matches nothing. The text
    is lower-cased once per row and the keyword array is a literal, so the
    whole test stays a JVM expression.
    """
    words = DEFAULT_KEYWORDS if keywords is None else _distinct(keywords)
    if not words:
        return F.lit(False)
    col = F.col(text) if isinstance(text, str) else text
    vocabulary = F.array(*[F.lit(w) for w in words])
    hit = F.exists(F.array(F.lower(col)),
                   lambda t: F.exists(vocabulary, lambda k: t.contains(k)))
    return F.coalesce(hit, F.lit(False))


def keyword_hits(text: Column | str, keywords: Iterable[str] | None = None,
                 lowered: bool = False) -> list[Column]:
    """One 0/1 column per keyword: does ``lower(text)`` contain it? Null text gives 0.

    Pass ``lowered=True`` for a column that is already lower-cased (project
    ``lower(text)`` once, rather than once per keyword).
    """
    words = DEFAULT_KEYWORDS if keywords is None else _distinct(keywords)
    col = F.col(text) if isinstance(text, str) else text
    lowered = col if lowered else F.lower(col)
    return [F.coalesce(lowered.contains(w).cast("int"), F.lit(0)) for w in words]
