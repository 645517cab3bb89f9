"""Ready-made jobs of the text operators: ``(spark, folder of tables) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prefspark.jobs.common import table
from prefspark.llm.decontamination import contaminated_passages
from prefspark.llm.exact_dedup import exact_duplicates
from prefspark.llm.html_text import extract_text
from prefspark.llm.language_id import (address_suffix, declared_in_markup, host_of,
                                       identify_languages)
from prefspark.llm.lm_scoring import cross_entropy_difference
from prefspark.llm.packing import pack_documents
from prefspark.llm.scratch import Scratch
from prefspark.llm.simhash_dedup import near_duplicates
from prefspark.llm.substring_dedup import repeated_passages
from prefspark.llm.token_files import read_token_files, write_token_files
from prefspark.llm.token_trees import masking_edits, recount_after_edits
from prefspark.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls

#: Hosts and paths that a crawl keeps or leaves out; the longest rule that fits decides.
SITE_RULES = [UrlRule.under("net", "/", BLOCK), UrlRule.under("example.net", "/en/", ALLOW),
              UrlRule.under("example.com", "/de/", BLOCK), UrlRule.under("org", "/fr/", ALLOW)]


def vocabulary_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Which document stays of each group with equal texts."""
    return exact_duplicates(table(spark, tables, "documents"))


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked within two bits."""
    return near_duplicates(table(spark, tables, "documents"), shingle=3, radius=2).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items that documents repeat."""
    return contaminated_passages(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def packed_sequences(docs: DataFrame) -> DataFrame:
    """Documents packed with the word vocabulary; each ends with id 2."""
    return pack_documents(docs, vocabulary_file("word_bpe_49k.json"), end_id=2)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packed_sequences(table(spark, tables, "documents")).withColumn(
        "ids_crc32", F.crc32("ids")).drop("ids")


def page_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every page, from its text, markup, address and host."""
    pages = table(spark, tables, "pages")
    return identify_languages(pages, ["page_id", "url"], "html", declared_in_markup(pages["html"]),
                              address_suffix(pages["url"]), host_of(pages["url"]), markup=True)


def token_file_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents' token ids to files and list what the files hold."""
    path = Scratch(spark).path("token_files")
    write_token_files(table(spark, tables, "documents"), path, vocabulary_file("byte_bpe_50k.json"), 0)
    return read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(table(spark, tables, "pages"))


def target_likeness(spark: SparkSession, tables: str) -> DataFrame:
    """How much like the documents labelled good each document reads, word after word."""
    good = table(spark, tables, "labels").where("quality = 1 AND coalesce(toxic, 0) = 0")
    return cross_entropy_difference(table(spark, tables, "documents"), good, order=2)


def masked_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts of all documents before and after personal data is masked."""
    docs = table(spark, tables, "documents")
    return recount_after_edits(docs, masking_edits(docs["text"]), vocabulary_file("byte_bpe_50k.json"),
                               ["doc_id"])


def shared_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that repeat passages of others, and where."""
    return repeated_passages(table(spark, tables, "documents"))


def judged_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages the site rules allow or block, and by which rule."""
    return judge_urls(table(spark, tables, "pages"), SITE_RULES)
