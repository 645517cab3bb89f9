"""Streaming jobs over Parquet tables that keep receiving files."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from prefspark.jobs.common import out_path
from prefspark.operators import filters, pairs
from prefspark.operators.metrics import preference_summary
from prefspark.plans.jsonl import templated_lines
from prefspark.sources.jsonl import OK


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream.

    The table is a folder ``<name>.parquet`` of part files, or files
    ``<name>*.parquet`` in ``folder``.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files, found = _file_system(spark, path)
    if files.getFileStatus(found).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)


def _file_system(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def read_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What a stream has written so far; a stream without output gives no rows."""
    files, found = _file_system(spark, path)
    if not files.exists(found):
        return spark.createDataFrame([], schema)
    # Folder names such as batch=3 would be read as a further column.
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def stream_dir(spark: SparkSession, job: str, source: str) -> str:
    """Per-job, per-input folder holding a stream's checkpoint and sinks."""
    tag = hashlib.md5(source.rstrip("/").encode()).hexdigest()[:12]
    return out_path(spark, "streams", job, tag)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def rated_filter_stream(stream: DataFrame) -> DataFrame:
    """Rated rows passing the quality filter, reduced to the id and the triple."""
    return filters.filter_rated_pairs(stream).select("pair_id", "prompt", "chosen", "rejected")


def chat_pairs_stream(stream: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readable records as triples, records with a short list for quarantine)."""
    bad = pairs.short_list(F.col("chosen")) | pairs.short_list(F.col("rejected"))
    good = pairs.pairs_from_chat(stream.where(~bad), keep="record_id")
    return good, stream.where(bad).withColumn("reason", F.lit("short_messages"))


def streaming_rated_filter(spark: SparkSession, tables: str, dest: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Append filtered rated triples to a Parquet sink as files arrive; read it back."""
    base = dest or stream_dir(spark, "rated_filter", tables)
    kept = rated_filter_stream(stream_table(spark, tables, "rated_pairs", max_files))
    q = (kept.writeStream.format("parquet").option("checkpointLocation", f"{base}/checkpoint")
         .option("path", f"{base}/pairs").trigger(availableNow=True).start())
    run_to_end(q)
    return read_sink(spark, f"{base}/pairs", kept.schema)


def streaming_chat_pairs(spark: SparkSession, tables: str, dest: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Adapt arriving chat records to triples; short-list records go to quarantine."""
    base = dest or stream_dir(spark, "chat_pairs", tables)
    good, bad = chat_pairs_stream(stream_table(spark, tables, "chat_prefs", max_files))
    queries = [
        good.writeStream.format("parquet").option("checkpointLocation", f"{base}/checkpoint")
        .option("path", f"{base}/pairs").trigger(availableNow=True).start(),
        bad.writeStream.format("parquet")
        .option("checkpointLocation", f"{base}/quarantine_checkpoint")
        .option("path", f"{base}/quarantine").trigger(availableNow=True).start(),
    ]
    for q in queries:
        run_to_end(q)
    return read_sink(spark, f"{base}/pairs", good.schema)


def streaming_template_lines(spark: SparkSession, tables: str, dest: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Template exported lines as they arrive; bad lines are quarantined.

    Each micro-batch writes its results, templated records and quarantined
    lines into folders named by the batch id (overwriting), so a batch replayed
    after a restart replaces its own output instead of adding to it.
    """
    base = dest or stream_dir(spark, "template_lines", tables)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        done = templated_lines(batch)
        part = f"batch={batch_id}"
        done.select("file", "line_no", "status", "prompt").write.mode("overwrite") \
            .parquet(f"{base}/results/{part}")
        done.where(F.col("status") == F.lit(OK)).select(F.col("record").alias("value")) \
            .write.mode("overwrite").text(f"{base}/processed/{part}")
        done.where(F.col("status") != F.lit(OK)) \
            .select("file", "line_no", "line", F.col("status").alias("reason")) \
            .write.mode("overwrite").parquet(f"{base}/quarantine/{part}")

    q = (stream_table(spark, tables, "raw_lines", max_files).writeStream
         .foreachBatch(write_batch).option("checkpointLocation", f"{base}/checkpoint")
         .trigger(availableNow=True).start())
    run_to_end(q)
    return read_sink(spark, f"{base}/results", StructType.fromDDL(
        "file string, line_no bigint, status string, prompt string"))


def streaming_policy_metrics(spark: SparkSession, tables: str, dest: str | None = None,
                             max_files: int | None = None, beta: float = 0.1) -> DataFrame:
    """Per-checkpoint preference metrics kept up to date as evaluation rows arrive.

    The running sums and counts live in the stream's state store; each batch
    overwrites the (one row per checkpoint) result table with the complete
    current result.
    """
    base = dest or stream_dir(spark, "policy_metrics", tables)
    summary = preference_summary(stream_table(spark, tables, "policy_logps", max_files),
                                 ["checkpoint"], beta)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/metrics")

    q = (summary.writeStream.outputMode("complete").foreachBatch(write_batch)
         .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    run_to_end(q)
    return read_sink(spark, f"{base}/metrics", summary.schema)
