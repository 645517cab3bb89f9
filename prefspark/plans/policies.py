"""Runs that train preference policies and measure them on pairs they haven't seen."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prefspark.functions.preference import dpo_loss
from prefspark.operators.ordering import seeded_shuffle
from prefspark.operators.policy import (
    PolicySettings, load_policy, margin_measures, policy_margins, policy_tokens, save_policies, train_policies)
from prefspark.plans.mixed import source_pairs
from prefspark.plans.prepare import load_pairs, prepare_pairs, source_name
from prefspark.plans.recipes import recipe_for

#: Parts of the training pairs that are left out in turn to learn how far to trust a margin.
FOLDS = 5


def _has_split(spark: SparkSession, source: str | None, tables: str | None) -> bool:
    return bool(source and tables and recipe_for(source) is None) and "split" in spark.read.parquet(
        f"{tables.rstrip('/')}/{source}.parquet").columns


def prepare_and_train_pairs(spark: SparkSession, vocab: DataFrame, output: str, source: str | None = None,
                            path: str | None = None, cap: int | None = None, tables: str | None = None,
                            settings: PolicySettings = PolicySettings(), every: int = 10,
                            printer=print) -> DataFrame:
    """Prepare one source's pairs, train a policy on them and report its progress.

    Source, path and cap are as for :func:`prepare_pairs`. A plain table with a
    ``split`` column is trained on its ``train`` rows and measured on its ``test``
    rows too; other sources have no test pairs, whose measures are null then. The
    policy is saved as ``<output>/<source name>``. Returns a row for every
    ``every``-th step from 0, the untrained policy, and for the last.
    """
    if not source and not path:
        raise ValueError("give a source name or a path to JSON-lines files")
    held_out = _has_split(spark, source, tables)
    pairs = prepare_pairs(spark, source, path, cap, tables, printer=printer,
                          split="train" if held_out else None).withColumn("trains", F.lit(1))
    if held_out:
        pairs = pairs.unionByName(load_pairs(spark, source, tables=tables, split="test").withColumn("trains", F.lit(0)))
    tokens = policy_tokens(pairs, vocab, ["trains", "position"], [])
    train, test = F.col("trains") == 1, F.col("trains") == 0
    log = []

    def measure(step, weights) -> None:
        if step % every and step != settings.steps:
            return
        margin = F.col("margins")[0]
        seen, unseen = (margin_measures(F.when(which, margin)) for which in (train, test))
        log.append((step, *policy_margins(tokens, weights, settings.beta).agg(
            F.count_if(train), F.count_if(test), seen["loss"], unseen["loss"], unseen["margin"],
            F.avg(F.when(test, (margin > 0).cast("double")))).first()))
        printer(f"step {step}: loss {log[-1][3]} on training pairs, {log[-1][4]} on others")

    weights = train_policies(tokens, 1, settings, measure)
    save_policies(spark, {source_name(source, path): weights[0]}, output)
    return spark.createDataFrame(log, "step bigint, train_pairs bigint, test_pairs bigint, train_loss double, "
                                      "test_loss double, test_margin double, test_accuracy double")


def compare_training_sources(sources: Mapping[str, DataFrame], vocab: DataFrame,
                             settings: PolicySettings = PolicySettings()) -> DataFrame:
    """Train one policy per source and measure each on the unseen pairs of all.

    Every fifth ``row_id`` is a test pair. The policies share their passes over the
    pairs, but none learns from another's. A row per source trained on, if it has
    training pairs, and source tested on, if it has test pairs.
    """
    names = list(sources)
    unseen = F.col("row_id") % 5 == 0
    bits = F.coalesce(*[F.when(F.col("source") == name, F.lit(1 << i)) for i, name in enumerate(names)])
    tokens = policy_tokens(source_pairs(sources).withColumn("trains", F.when(unseen, F.lit(0)).otherwise(bits)),
                           vocab, ["source", "row_id"], ["trains"])
    weights = train_policies(tokens, len(names), settings)
    trained = {r["source"]: r["count"] for r in tokens.where("trains > 0").groupBy("source").count().collect()}
    trained_on = F.array(*[F.lit(name) for name in names])
    counts = F.array(*[F.lit(trained.get(name, 0)) for name in names]).cast("array<bigint>")
    measures = margin_measures(F.col("margin"))
    return policy_margins(tokens.where("trains = 0"), weights, settings.beta).select(
        F.col("source").alias("tested_on"), F.posexplode("margins").alias("policy", "margin")).groupBy(
        "policy", "tested_on").agg(
        F.count("*").alias("test_pairs"), measures["loss"].alias("mean_loss"),
        measures["margin"].alias("mean_margin"), measures["accuracy"].alias("accuracy")).select(
        F.get(trained_on, F.col("policy")).alias("trained_on"), "tested_on",
        F.get(counts, F.col("policy")).alias("train_pairs"), "test_pairs", "mean_loss", "mean_margin",
        "accuracy").where("train_pairs > 0")


def training_size_curve(train: DataFrame, test: DataFrame, vocab: DataFrame, key: str, name: str, output: str,
                        smallest: int = 100, settings: PolicySettings = PolicySettings()) -> DataFrame:
    """Measure policies trained on ever more pairs: whether more data still helps.

    The training pairs are shuffled once; each policy learns from the first n,
    for n = ``smallest``, doubling, and at last all. Each is saved as
    ``<output>/<name>-<n>`` and measured on all ``test`` pairs. A row per size.
    """
    spark, text = train.sparkSession, ["prompt", "chosen", "rejected"]
    placed = seeded_shuffle(train.select(key, *text), key, stable_input=True)
    total = placed.count()
    sizes = []
    while smallest << len(sizes) < total:
        sizes.append(smallest << len(sizes))
    sizes += [total] if total else []
    schema = "train_pairs bigint, test_pairs bigint, test_loss double, test_margin double, test_accuracy double"
    if not sizes:
        return spark.createDataFrame([], schema)
    trains = sum((F.when(F.col("position") < n, F.lit(1 << i)).otherwise(F.lit(0)).cast("bigint")
                  for i, n in enumerate(sizes)), F.lit(0).cast("bigint"))
    pairs = placed.withColumn("trains", trains).drop("position").unionByName(
        test.select(key, *text).withColumn("trains", F.lit(0).cast("bigint")))
    tokens = policy_tokens(pairs, vocab, [key], ["trains"])
    weights = train_policies(tokens, len(sizes), settings)
    save_policies(spark, {f"{name}-{n}": w for n, w in zip(sizes, weights, strict=True)}, output)
    measures = margin_measures(F.col("margin"))
    found = {r["policy"]: tuple(r)[1:] for r in policy_margins(tokens.where("trains = 0"), weights, settings.beta).select(
        F.posexplode("margins").alias("policy", "margin")).groupBy("policy").agg(
        F.count("*"), *measures.values()).collect()}
    return spark.createDataFrame([(n, *found.get(i, (0, None, None, None))) for i, n in enumerate(sizes)], schema)


def train_labeller(pairs: DataFrame, vocab: DataFrame, key: str, folder: str,
                   settings: PolicySettings = PolicySettings()) -> None:
    """Train and save a policy that :func:`label_replies` can label with.

    Further policies each leave out a fifth of the pairs. Their margins on those
    pairs show how likely a margin of some size is right; the factor that turns
    it into a probability is saved with the policy.
    """
    spark = pairs.sparkSession
    everyone = (1 << FOLDS + 1) - 1
    fold = F.pmod(F.xxhash64(key), F.lit(FOLDS)).cast("int")
    left_out = F.get(F.array(*[F.lit(everyone - (2 << i)) for i in range(FOLDS)]), fold)
    tokens = policy_tokens(pairs.select(key, "prompt", "chosen", "rejected").withColumns(
        {"trains": left_out, "fold": fold}), vocab, [key], ["trains", "fold"])
    weights = train_policies(tokens, FOLDS + 1, settings)
    margin = F.get("margins", F.col("fold") + 1)
    factors = [2 ** (i / 4) for i in range(-40, 25)]
    losses = policy_margins(tokens, weights, settings.beta).where(margin != 0).agg(
        *[F.avg(dpo_loss(margin * f)) for f in factors]).first()
    factor = min(zip(losses, factors, strict=True))[1] if losses[0] is not None else 1.0
    save_policies(spark, {"policy": weights[0]}, folder)
    spark.createDataFrame([(factor, settings.beta)], "factor double, beta double").coalesce(1).write.mode(
        "overwrite").parquet(f"{folder}/trust")


def label_replies(pairs: DataFrame, vocab: DataFrame, key: str, folder: str, first: str = "reply_a",
                  second: str = "reply_b") -> DataFrame:
    """Choose the better of two replies with a saved policy.

    Returns the key, ``prompt``, ``chosen``, ``rejected`` and ``confidence``, the
    estimated probability that people would choose alike. A null text counts as
    empty but stays null. Without a preference, as between equal replies, the
    first is chosen, with confidence 0.5.
    """
    trust = pairs.sparkSession.read.parquet(f"{folder}/trust").first()
    weights = load_policy(pairs.sparkSession, f"{folder}/policy")
    texts = pairs.select(key, "prompt", F.col(first).alias("chosen"), F.col(second).alias("rejected"))
    tokens = policy_tokens(texts, vocab, [key], ["prompt", "chosen", "rejected"])
    margin = F.col("margins")[0]

    def pick(a: str, b: str) -> Column:
        return F.when(margin < 0, F.col(b)).otherwise(F.col(a))

    return policy_margins(tokens, weights[None], trust["beta"]).select(
        key, "prompt", pick("chosen", "rejected").alias("chosen"), pick("rejected", "chosen").alias("rejected"),
        (1 / (1 + F.exp(-trust["factor"] * F.abs(margin)))).alias("confidence"))
