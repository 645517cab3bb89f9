"""A sanity baseline for preference labels: predict the label from reply features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prefspark.jobs.common import table


def _slog(c: Column) -> Column:
    return F.signum(c) * F.log1p(F.abs(c))


def reply_features(df: DataFrame) -> DataFrame:
    """Features of the two replies: vote comparisons and counts, text lengths (log scale)."""
    a, b = F.coalesce(F.col("score_A"), F.lit(0)), F.coalesce(F.col("score_B"), F.lit(0))
    la = F.log1p(F.coalesce(F.length("human_ref_A"), F.lit(0)))
    lb = F.log1p(F.coalesce(F.length("human_ref_B"), F.lit(0)))
    return df.withColumns({
        "f_a": _slog(a.cast("double")), "f_b": _slog(b.cast("double")),
        "f_diff": _slog((b - a).cast("double")), "f_more": F.signum((b - a).cast("double")),
        "f_bwin": (b > a).cast("double"), "f_awin": (a > b).cast("double"),
        "f_la": la, "f_lb": lb, "f_ldiff": lb - la,
    })


#: Vote features only: which reply has more votes, by how much, and the counts.
#: Text lengths carry little signal on their own and add noise to small samples.
FEATURES = ["f_awin", "f_bwin", "f_diff", "f_a", "f_b"]


def length_preference_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Logistic regression on reply features; predictions for held-out comparisons.

    Rows with label 0 or 1 only; comparisons with id divisible by 5 are held
    out, the rest train. Returns ``p_b`` (probability that label is 1) and the
    0/1 prediction for each held-out row.
    """
    df = table(spark, tables, "labelled_pairs").where(F.col("labels").isin(0, 1))
    feats = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        reply_features(df)).withColumn("label", F.col("labels").cast("double"))
    test = F.pmod(F.col("comparison_id"), F.lit(5)) == 0
    model = LogisticRegression(maxIter=100, regParam=0.01).fit(feats.where(~test))
    scored = model.transform(feats.where(test))
    p_b = vector_to_array("probability")[1]
    return scored.select("comparison_id", p_b.alias("p_b"),
                         (p_b >= 0.5).cast("int").alias("predicted"))
