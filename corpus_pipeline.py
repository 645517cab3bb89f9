"""From raw documents to packed training sequences, one stored stage after another.

Every stage reads what the one before kept and writes its result, so a failed
run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prefspark.llm.decontamination import drop_contaminated
from prefspark.llm.exact_dedup import drop_exact_duplicates
from prefspark.llm.jobs import packed_sequences
from prefspark.llm.language_id import keep_identified
from prefspark.llm.scratch import Scratch
from prefspark.llm.simhash_dedup import drop_near_duplicates


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters to tell a language by; the others go."""
    return keep_identified(docs)


def exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The longest original of each group of equal texts."""
    return drop_exact_duplicates(docs)


def near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs, shingle=3, radius=2)


def benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in full-length training sequences, with their token ids."""
    return packed_sequences(docs)


STAGES = [("language", language), ("exact_duplicates", exact), ("near_duplicates", near),
          ("benchmark_leaks", benchmark), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents and return the packed sequences."""
    scratch = Scratch(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir), name)
    return docs
