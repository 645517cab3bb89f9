"""Fit tokenized pairs into a prompt limit and a total sequence limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _size0(ids: Column) -> Column:
    return F.coalesce(F.size(ids), F.lit(0))


def last_n(ids: Column, n: int) -> Column:
    """The last ``n`` elements (all if shorter); null stays null.

    ``slice(a, -n, n)`` would be empty for arrays shorter than ``n``, hence
    the double reverse.
    """
    return F.reverse(F.slice(F.reverse(ids), 1, n))


def fit_token_budget(df: DataFrame, max_length: int = 512, max_prompt_length: int = 128,
                     prompt: str = "prompt_input_ids", chosen: str = "chosen_input_ids",
                     rejected: str = "rejected_input_ids",
                     flag: str = "truncated") -> DataFrame:
    """Keep the last ``max_prompt_length`` prompt ids, then the first
    ``max_length - kept prompt`` ids of each reply; flag rows that lost ids.

    Keeping the end of the prompt preserves an assistant marker placed there
    by the chat template. A null list counts as empty for the budget and stays
    null.
    """
    p = F.col(prompt)
    kept_prompt = last_n(p, max_prompt_length)
    budget = F.lit(max_length) - _size0(kept_prompt)
    budget = F.greatest(budget, F.lit(0))
    c, r = F.col(chosen), F.col(rejected)
    cut = ((_size0(p) > F.lit(max_prompt_length)) | (_size0(c) > budget)
           | (_size0(r) > budget))
    return df.withColumns({
        prompt: kept_prompt,
        chosen: F.slice(c, 1, budget),
        rejected: F.slice(r, 1, budget),
        flag: cut,
    })
