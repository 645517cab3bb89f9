"""A word-pair language model as a table of counts, and replies scored by it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prefspark.operators.ordering import materialized

#: Log-probabilities are summed in these whole steps, so that equal replies get
#: equal sums whatever order their tokens are added in.
_STEPS = 1 << 40
#: Word pairs with at least one in so many of all occurrences, which can't be more
#: than this many, are sent to every task instead of being joined by their key.
FREQUENT = 10_000


def reply_logps(tokens: DataFrame, key: str, vocab_size: int, start: int) -> DataFrame:
    """Log-probability of both replies of every pair under the table's own word-pair model.

    ``tokens`` holds a unique, never null ``key`` and the id lists
    ``prompt_input_ids``, ``chosen_input_ids`` and ``rejected_input_ids``. The
    word before a reply's first is the prompt's last, or ``start`` if it has
    none. A word ``b`` after ``a`` has probability
    ``(n(a, b) + 1) / (n(a) + vocab_size)``, counted over both replies of all rows.

    Returns the key, ``ref_chosen``, ``ref_rejected``, ``chosen_tokens`` and
    ``rejected_tokens``. A null reply has nulls, an empty one 0.
    """
    last = F.coalesce(F.try_element_at("prompt_input_ids", F.lit(-1)), F.lit(start))

    def words(reply: str, side: int):
        ids = F.coalesce(F.col(reply), F.array().cast("array<int>"))
        before = F.concat(F.array(last), ids)
        return F.transform(ids, lambda word, i: F.struct(
            F.lit(side).alias("side"), F.get(before, i).alias("a"), word.alias("b")))

    tokens = materialized(tokens)
    found = tokens.select(key, F.explode(F.concat(
        words("chosen_input_ids", 0), words("rejected_input_ids", 1))).alias("w")).select(key, "w.*")
    counts = materialized(found.groupBy("a", "b").agg(F.count("*").alias("n")))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    of_a = counts.groupBy("a").agg(F.sum("n").alias("n_a"))
    logs = materialized(counts.join(of_a, "a").select(
        "a", "b", (F.col("n") * FREQUENT >= total).alias("frequent"),
        F.round(F.log((F.col("n") + 1) / (F.col("n_a") + vocab_size)) * _STEPS).cast("bigint").alias("logp")))

    def sums(rows: DataFrame) -> DataFrame:
        return rows.groupBy(key).agg(*[F.sum(F.when(F.col("side") == i, F.col("logp"))).alias(name)
                                       for i, name in enumerate(("chosen", "rejected"))])

    frequent = F.broadcast(logs.where("frequent").select("a", "b", "logp"))
    rare = found.join(frequent, ["a", "b"], "left_anti").join(logs.where("NOT frequent"), ["a", "b"])
    scored = sums(found.join(frequent, ["a", "b"])).unionByName(sums(rare)).groupBy(key).agg(
        F.sum("chosen").alias("chosen"), F.sum("rejected").alias("rejected"))

    def sized(reply: str):
        return F.when(F.col(reply).isNotNull(), F.size(reply)).cast("bigint")

    return tokens.join(scored, key, "left").select(
        key, *[F.when(F.col(f"{side}_input_ids").isNotNull(), F.coalesce(side, F.lit(0)) / _STEPS).alias(f"ref_{side}")
               for side in ("chosen", "rejected")],
        *[sized(f"{side}_input_ids").alias(f"{side}_tokens") for side in ("chosen", "rejected")])
