"""Source adapters: reshape each source shape into ``(prompt, chosen, rejected)``.

Every adapter is one row in, one row out, with no exchange. ``keep`` names
extra input columns (typically a row id) carried next to the triple.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prefspark.functions.hashing import pick_hash
from prefspark.functions.template import chat_template
from prefspark.operators.guards import require
from prefspark.operators.ranking import ranked_answers

TRIPLE = ("prompt", "chosen", "rejected")


def _keep(keep: Sequence[str] | str | None) -> list[str]:
    if keep is None:
        return []
    return [keep] if isinstance(keep, str) else list(keep)


def _string_cols(df: DataFrame, cols: Sequence[str]) -> None:
    types = dict(df.dtypes)
    for c in cols:
        if c not in types:
            raise ValueError(f"column {c!r} is missing; have {df.columns}")
        if types[c] != "string":
            raise TypeError(f"column {c!r} must be a string, got {types[c]}; "
                            "use the adapter for that source shape")


def pairs_from_plain(df: DataFrame, keep: Sequence[str] | str | None = None) -> DataFrame:
    """Keep only ``prompt``, ``chosen`` and ``rejected`` (all strings)."""
    _string_cols(df, TRIPLE)
    return df.select(*_keep(keep), *TRIPLE)


def pairs_from_columns(df: DataFrame, prompt: str = "input", chosen: str = "accepted",
                       rejected: str = "rejected",
                       keep: Sequence[str] | str | None = None) -> DataFrame:
    """Rename a source's columns to the triple (``input`` to prompt, ``accepted`` to chosen)."""
    return df.select(*_keep(keep), F.col(prompt).alias("prompt"),
                     F.col(chosen).alias("chosen"), F.col(rejected).alias("rejected"))


def short_list(messages: Column, index: int = 1) -> Column:
    """True when a message list is null or has no element at ``index``."""
    return messages.isNull() | (F.size(messages) <= F.lit(index))


def pairs_from_chat(df: DataFrame, prompt: str = "prompt", chosen: str = "chosen",
                    rejected: str = "rejected", index: int = 1, strict: bool = True,
                    keep: Sequence[str] | str | None = None) -> DataFrame:
    """Take ``content`` of message ``index`` (the second, by default) of each list.

    The message is taken by position whatever its role. With ``strict`` a null
    list or one without that element fails the run; otherwise such rows are
    dropped.
    """
    ch, rj = F.col(chosen), F.col(rejected)
    bad = short_list(ch, index) | short_list(rj, index)
    checked = (require(df, ~bad, f"chat record has a message list shorter than {index + 1}")
               if strict else df.where(~bad))
    return checked.select(*_keep(keep), F.col(prompt).alias("prompt"),
                          F.get(ch, index)["content"].alias("chosen"),
                          F.get(rj, index)["content"].alias("rejected"))


def pairs_from_label(df: DataFrame, prompt: str = "history", reply_a: str = "human_ref_A",
                     reply_b: str = "human_ref_B", label: str = "labels",
                     b_label: int = 1, keep: Sequence[str] | str | None = None) -> DataFrame:
    """Pick the preferred of two replies from a label.

    When ``label == b_label`` (1 by default) reply B is chosen and A rejected;
    for any other value, null included, A is chosen. The pair as a set is always
    the two replies. The polarity is a parameter because sources disagree on
    which reply a label of 1 favours.
    """
    is_b = F.coalesce(F.col(label) == F.lit(b_label), F.lit(False))
    return df.select(*_keep(keep), F.col(prompt).alias("prompt"),
                     F.when(is_b, F.col(reply_b)).otherwise(F.col(reply_a)).alias("chosen"),
                     F.when(is_b, F.col(reply_a)).otherwise(F.col(reply_b)).alias("rejected"))


def score_rule(score_0: Column, score_1: Column) -> Column:
    """True when answer 0 wins: strictly higher and neither score NaN.

    Ties and NaN go to answer 1 (Spark would rank NaN above every number).
    """
    return (score_0 > score_1) & ~F.isnan(score_0) & ~F.isnan(score_1)


def score_columns(prompt: Column, answer_0: Column, answer_1: Column,
                  score_0: Column, score_1: Column) -> dict[str, Column]:
    first = score_rule(score_0, score_1)
    return {
        "prompt": prompt,
        "chosen": F.when(first, answer_0).otherwise(answer_1),
        "rejected": F.when(first, answer_1).otherwise(answer_0),
    }


def null_score(score_0: str = "score_0", score_1: str = "score_1") -> Column:
    return F.col(score_0).isNull() | F.col(score_1).isNull()


def _scored(df: DataFrame, strict: bool, score_0: str, score_1: str) -> DataFrame:
    if strict:
        return require(df, ~null_score(score_0, score_1), "scored comparison has a null score")
    return df.where(~null_score(score_0, score_1))


def pairs_from_scores(df: DataFrame, question: str = "question", text_field: str = "full_text",
                      answer_0: str = "answer_0", answer_1: str = "answer_1",
                      score_0: str = "score_0", score_1: str = "score_1",
                      strict: bool = True, keep: Sequence[str] | str | None = None) -> DataFrame:
    """Two scored answers per question: answer 0 is chosen only when strictly better.

    Prompt is ``question.full_text`` (null for a null question). A null score
    fails the run with ``strict``, otherwise the row is dropped.
    """
    cols = score_columns(F.col(question)[text_field], F.col(answer_0), F.col(answer_1),
                         F.col(score_0), F.col(score_1))
    return _scored(df, strict, score_0, score_1).select(
        *_keep(keep), *[c.alias(n) for n, c in cols.items()])


def annotate_score_pairs(df: DataFrame, question: str = "question",
                         text_field: str = "full_text", answer_0: str = "answer_0",
                         answer_1: str = "answer_1", score_0: str = "score_0",
                         score_1: str = "score_1", strict: bool = True) -> DataFrame:
    """:func:`pairs_from_scores`' rule, adding the triple beside all input columns."""
    cols = score_columns(F.col(question)[text_field], F.col(answer_0), F.col(answer_1),
                         F.col(score_0), F.col(score_1))
    return _scored(df, strict, score_0, score_1).withColumns(cols)


def pairs_from_answers(df: DataFrame, id_col: str = "question_id", question: str = "question",
                       answers: str = "answers", score: str = "pm_score", seed: int = 42,
                       keep: Sequence[str] | str | None = None) -> DataFrame:
    """Best answer as chosen, a seeded draw among the other scored answers as rejected.

    Run :func:`~prefspark.operators.filters.filter_answered_questions` first: a
    row with fewer than two scored answers fails the run. The draw is uniform
    over ranks 1..n-1: rank ``1 + h mod (n - 1)`` where ``h`` is
    :func:`~prefspark.functions.hashing.pick_hash` of the row id, so it never
    picks the top answer and repeats exactly on every run.
    """
    ranked = "__ranked"
    with_rank = df.withColumn(ranked, ranked_answers(answers, score))
    n = F.size(F.col(ranked))
    checked = require(with_rank, n >= 2, "question has fewer than two scored answers")
    k = F.lit(1) + F.pmod(pick_hash(seed, F.col(id_col)), (n - 1).cast("bigint")).cast("int")
    return checked.select(*_keep(keep), F.col(question).alias("prompt"),
                          F.get(F.col(ranked), 0)["answer"]["text"].alias("chosen"),
                          F.get(F.col(ranked), k)["answer"]["text"].alias("rejected"))


def apply_chat_template(df: DataFrame, prompt: str = "prompt") -> DataFrame:
    """Wrap the prompt column in the chat template; every other column unchanged."""
    return df.withColumn(prompt, chat_template(prompt))
