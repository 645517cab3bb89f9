"""Jobs that train prompt-reading preference policies on the given tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prefspark.jobs.common import out_path, table
from prefspark.plans import policies
from prefspark.plans.recipes import RECIPES


def prepare_and_train_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Train a policy on the lesson pairs and report its progress on unseen ones."""
    return policies.prepare_and_train_pairs(spark, table(spark, tables, "vocab"), out_path(spark, "models"),
                                            source="lesson_pairs", tables=tables)


def compare_training_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How well a policy trained on one source's pairs ranks every source's."""
    return policies.compare_training_sources({shape: table(spark, tables, r.table) for shape, r in RECIPES.items()},
                                             table(spark, tables, "vocab"))


def training_size_curve(spark: SparkSession, tables: str) -> DataFrame:
    """How the policy for the lesson pairs improves with their number."""
    lessons = table(spark, tables, "lesson_pairs")
    return policies.training_size_curve(
        lessons.where("split = 'train'"), lessons.where("split = 'test'"), table(spark, tables, "vocab"), "pair_id",
        "lesson_pairs", out_path(spark, "models"))
