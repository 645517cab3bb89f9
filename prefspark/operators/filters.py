"""Row filters: the rated-pair quality filter and the multi-answer filter."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prefspark.functions.topic import topic_match

DEFAULT_MIN_RATING = 4.0
DEFAULT_MIN_GAP = 0.5


def rating_ok(rating: Column, min_rating: float = DEFAULT_MIN_RATING) -> Column:
    """``rating >= min_rating``; null or NaN fails (Spark ranks NaN above numbers)."""
    return F.coalesce(~F.isnan(rating) & (rating >= F.lit(float(min_rating))), F.lit(False))


def gap_ok(rating: Column, rejected_rating: Column,
           min_gap: float = DEFAULT_MIN_GAP) -> Column:
    """``rating - rejected_rating >= min_gap`` in double arithmetic; null or NaN fails.

    The subtraction is done in doubles, so ``4.1 - 3.6`` falls just short of 0.5.
    """
    gap = rating.cast("double") - rejected_rating.cast("double")
    return F.coalesce(~F.isnan(gap) & (gap >= F.lit(float(min_gap))), F.lit(False))


def rated_conditions(df: DataFrame, prompt: str = "prompt", rating: str = "rating",
                     rejected_rating: str = "rejected_rating",
                     min_rating: float = DEFAULT_MIN_RATING,
                     min_gap: float = DEFAULT_MIN_GAP,
                     keywords: Iterable[str] | None = None) -> dict[str, Column]:
    """The three tests of :func:`filter_rated_pairs`, as named boolean columns.

    A column that is absent altogether takes its default (empty prompt, rating
    0.0); a present null is never replaced, it fails the test.
    """
    p = F.col(prompt) if prompt in df.columns else F.lit("")
    r = F.col(rating) if rating in df.columns else F.lit(0.0)
    rr = F.col(rejected_rating) if rejected_rating in df.columns else F.lit(0.0)
    return {
        "on_topic": topic_match(p, keywords),
        "rated": rating_ok(r, min_rating),
        "gapped": gap_ok(r, rr, min_gap),
    }


def filter_rated_pairs(df: DataFrame, min_rating: float = DEFAULT_MIN_RATING,
                       min_gap: float = DEFAULT_MIN_GAP, prompt: str = "prompt",
                       rating: str = "rating", rejected_rating: str = "rejected_rating",
                       keywords: Iterable[str] | None = None) -> DataFrame:
    """Keep on-topic rows rated at least ``min_rating`` that beat the rejected
    reply by at least ``min_gap``. Both bounds are inclusive; all columns kept.

    The numeric tests come first so they can reach the Parquet scan and run
    before the keyword scan.
    """
    cond = rated_conditions(df, prompt, rating, rejected_rating, min_rating, min_gap, keywords)
    numeric = cond["rated"] & cond["gapped"]
    if rating in df.columns:
        # A plain comparison Parquet can use to skip row groups; the exact
        # NaN- and null-aware tests follow.
        df = df.where(F.col(rating) >= F.lit(float(min_rating)))
    return df.where(numeric).where(cond["on_topic"])


def scored_answers(answers: Column | str, score: str = "pm_score") -> Column:
    """The answers whose score is neither null nor NaN; a null list gives []."""
    col = F.col(answers) if isinstance(answers, str) else answers
    return F.filter(F.coalesce(col, F.array()),
                    lambda a: a[score].isNotNull() & ~F.isnan(a[score]))


def answered_conditions(question: str = "question", answers: str = "answers",
                        score: str = "pm_score", min_answers: int = 2,
                        keywords: Iterable[str] | None = None) -> dict[str, Column]:
    """The two tests of :func:`filter_answered_questions` as boolean columns."""
    return {
        "two_scored": F.size(scored_answers(answers, score)) >= F.lit(min_answers),
        "on_topic": topic_match(question, keywords),
    }


def filter_answered_questions(df: DataFrame, question: str = "question",
                              answers: str = "answers", score: str = "pm_score",
                              min_answers: int = 2,
                              keywords: Iterable[str] | None = None) -> DataFrame:
    """Keep on-topic questions with at least ``min_answers`` numerically scored answers.

    Negative and zero scores count; null and NaN do not. The answer count is
    tested before the keyword scan. All columns are kept.
    """
    cond = answered_conditions(question, answers, score, min_answers, keywords)
    return df.where(cond["two_scored"]).where(cond["on_topic"])
