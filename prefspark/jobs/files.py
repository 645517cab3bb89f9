"""Jobs that write files: templated JSON lines, pair exports, the upserted pairs table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prefspark.jobs.common import out_path, table
from prefspark.jobs.pairs import RATED_KEEP_SQL, STEM_SAMPLE_TEMPLATED_SQL, stem_sample_templated
from prefspark.operators import filters, pairs
from prefspark.operators.upsert import latest_per_key, write_deliveries
from prefspark.plans.jsonl import OUT_NAME, templated_lines
from prefspark.functions.text import last_segment
from prefspark.session import ensure_checkpoint_dir
from prefspark.sources.jsonl import OK, read_jsonl, write_jsonl, write_lines

PAIR_SCHEMA = "prompt string, chosen string, rejected string"


def template_jsonl_quarantined(spark: SparkSession, tables: str) -> DataFrame:
    """Template every valid exported line; set bad lines aside with their reason.

    The classified lines are checkpointed once, then written twice: ok records
    as JSON lines under ``processed/out_name=<file name>``, bad lines under
    ``quarantine/lines`` with ``status`` as the reason.
    """
    ensure_checkpoint_dir(spark)
    lines = table(spark, tables, "raw_lines")
    done = templated_lines(lines).withColumn(OUT_NAME, last_segment("file")).checkpoint()
    ok = done.where(F.col("status") == F.lit(OK))
    write_lines(ok.withColumn("value", F.col("record")), out_path(spark, "templated", "processed"),
                partition_by=[OUT_NAME])
    (done.where(F.col("status") != F.lit(OK))
     .select("file", "line_no", "line", F.col("status").alias("reason"))
     .write.mode("overwrite").parquet(out_path(spark, "templated", "quarantine", "lines")))
    return done.select("file", "line_no", "status", "prompt")


def write_pairs_jsonl(spark: SparkSession, tables: str) -> DataFrame:
    """Code pairs written as JSON lines (nulls written, non-ASCII as is), read back."""
    df = pairs.pairs_from_columns(table(spark, tables, "code_pairs"), keep="pair_id")
    path = out_path(spark, "processed", "code_pairs")
    write_jsonl(df, path)
    return read_jsonl(spark, path, "pair_id bigint, " + PAIR_SCHEMA)


def export_templated_sample_jsonl(spark: SparkSession, tables: str) -> DataFrame:
    """The 50-pair templated sample written as JSON lines for a trainer, read back."""
    sample = stem_sample_templated(spark, tables).select("prompt", "chosen", "rejected")
    path = out_path(spark, "processed", "stem_sample")
    write_jsonl(sample.coalesce(1), path)
    return read_jsonl(spark, path, PAIR_SCHEMA)


UPSERT_COLUMNS = ("pair_id", "prompt", "chosen", "rejected", "rating", "rejected_rating",
                  "ingested_at")


def upsert_stem_pairs_table(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain a pairs table keyed by pair id from monthly deliveries of rated rows.

    The passing rows are written once, each to the delivery of its month of
    arrival. A delivery replaces only itself, so running one again, as is done
    here with the latest, changes nothing. Returns the latest row of every pair.
    """
    rows = filters.filter_rated_pairs(table(spark, tables, "rated_pairs")).select(
        *UPSERT_COLUMNS, F.date_format("ingested_at", "yyyy-MM").alias("month"))
    path = out_path(spark, "tables", "stem_pair_deliveries", input_tag(tables))
    write_deliveries(rows, path, "month")
    stored = spark.read.schema(rows.schema).parquet(path)
    last = stored.agg(F.max("month")).first()[0]
    write_deliveries(rows.where(F.col("month") == F.lit(last)), path, "month")
    stored = spark.read.schema(rows.schema).parquet(path)
    return latest_per_key(stored.select(*UPSERT_COLUMNS), "pair_id", "ingested_at").select(*UPSERT_COLUMNS[:-1])


def input_tag(tables: str) -> str:
    """A short, stable name for an input folder, so each input gets its own table."""
    return hashlib.md5(tables.rstrip("/").encode()).hexdigest()[:12]


# Reference SQL (DuckDB) for the file jobs, used by the tests.
TEMPLATE_JSONL_QUARANTINED_SQL = """
WITH c AS (
  SELECT file, line_no,
         CASE WHEN regexp_full_match(line, '\\s*') THEN 'blank'
              WHEN NOT json_valid(line) THEN 'malformed'
              WHEN json_type(CASE WHEN json_valid(line) THEN line END) <> 'OBJECT'
                THEN 'not_object'
              WHEN json_type(CASE WHEN json_valid(line) THEN line END, '$.prompt') IS NULL
                THEN 'no_prompt'
              ELSE 'ok' END AS status,
         CASE WHEN json_valid(line) THEN line END AS doc
  FROM raw_lines)
SELECT file, line_no, status,
       CASE WHEN status = 'ok' AND json_type(doc, '$.prompt') <> 'NULL' THEN
         '<|im_start|>user' || chr(10) ||
         CASE WHEN json_type(doc, '$.prompt') = 'VARCHAR' THEN json_extract_string(doc, '$.prompt')
              ELSE json_extract(doc, '$.prompt')::VARCHAR END ||
         '<|im_end|>' || chr(10) || '<|im_start|>assistant' || chr(10) END AS prompt
FROM c WHERE status <> 'blank'"""

WRITE_PAIRS_JSONL_SQL = """
SELECT pair_id, input AS prompt, accepted AS chosen, rejected FROM code_pairs"""

EXPORT_TEMPLATED_SAMPLE_JSONL_SQL = f"""
SELECT prompt, chosen, rejected FROM ({STEM_SAMPLE_TEMPLATED_SQL})"""

UPSERT_STEM_PAIRS_TABLE_SQL = f"""
SELECT DISTINCT pair_id, prompt, chosen, rejected, rating, rejected_rating
FROM rated_pairs WHERE {RATED_KEEP_SQL}"""
