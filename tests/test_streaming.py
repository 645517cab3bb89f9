"""Streams over tables that receive files in several batches, with restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from prefspark.jobs.common import table
from prefspark.jobs.pairs import filter_rated_pairs
from prefspark.operators.upsert import latest_per_key, merge_latest, read_current, write_deliveries
from prefspark.operators import filters
from prefspark.streaming import jobs as streams
from tests.compare import _same, _sort_key, spark_rows
from tests.conftest import data_dir


def _split_table(src_dir, name, dest, parts):
    """Copy a table into ``parts`` files named ``<name>-<i>.parquet``; returns the paths."""
    tbl = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    size = -(-tbl.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest, f"{name}-{i}.parquet")
        pq.write_table(tbl.slice(i * size, size), path)
        paths.append(path)
    return paths


def _hide(paths):
    for p in paths:
        os.rename(p, p + ".pending")


def _show(paths):
    for p in paths:
        os.rename(p + ".pending", p)


def _same_rows(a, b, columns):
    x = sorted(spark_rows(a, columns), key=_sort_key)
    y = sorted(spark_rows(b, columns), key=_sort_key)
    assert len(x) == len(y)
    assert all(_same(p, q) for p, q in zip(x, y))


def _run_in_two_parts(spark, scratch_dir, name, job, parts=4):
    src = data_dir("odd")
    tables = os.path.join(scratch_dir, "tables")
    os.makedirs(tables)
    paths = _split_table(src, name, tables, parts)
    sink = os.path.join(scratch_dir, "sink")
    schema_only = os.path.join(tables, f"{name}.parquet")
    pq.write_table(pq.read_table(paths[0]).slice(0, 0), schema_only)
    _hide(paths[parts // 2:])
    job(spark, tables, dest=sink, max_files=1)
    _show(paths[parts // 2:])
    job(spark, tables, dest=sink, max_files=1)
    return job(spark, tables, dest=sink, max_files=1)


def test_rated_filter_stream_restarts(spark, scratch_dir):
    out = _run_in_two_parts(spark, scratch_dir, "rated_pairs", streams.streaming_rated_filter)
    want = filter_rated_pairs(spark, data_dir("odd"))
    _same_rows(out, want, ["pair_id", "prompt", "chosen", "rejected"])


def test_chat_stream_restarts(spark, scratch_dir):
    out = _run_in_two_parts(spark, scratch_dir, "chat_prefs", streams.streaming_chat_pairs)
    chat = table(spark, data_dir("odd"), "chat_prefs")
    from prefspark.operators.pairs import pairs_from_chat
    _same_rows(out, pairs_from_chat(chat, strict=False, keep="record_id"),
               ["record_id", "prompt", "chosen", "rejected"])
    quarantined = spark.read.parquet(os.path.join(scratch_dir, "sink", "quarantine"))
    assert quarantined.count() + out.count() == chat.count()


def test_template_stream_restarts(spark, scratch_dir):
    from prefspark.jobs.files import template_jsonl_quarantined
    out = _run_in_two_parts(spark, scratch_dir, "raw_lines", streams.streaming_template_lines)
    want = template_jsonl_quarantined(spark, data_dir("odd"))
    _same_rows(out, want, ["file", "line_no", "status", "prompt"])


def test_upsert_is_idempotent_and_order_free(spark, scratch_dir):
    rated = filters.filter_rated_pairs(table(spark, data_dir("odd"), "rated_pairs"))
    cols = ["pair_id", "prompt", "chosen", "rejected", "rating", "rejected_rating", "ingested_at"]
    halves = rated.randomSplit([0.5, 0.5], seed=7)
    path = os.path.join(scratch_dir, "pairs_table")
    for part in (halves[1], halves[0], halves[0]):
        merge_latest(spark, path, part, "pair_id", "ingested_at", cols)
    current = read_current(spark, path)
    assert current.count() == rated.select("pair_id").distinct().count()
    assert current.groupBy("pair_id").count().where("count > 1").count() == 0


def test_delivery_writes_only_itself(spark, scratch_dir):
    """Made-up deliveries: a later one replaces rows, a repeated one changes nothing."""
    schema, path = "k int, v string, at int, month string", f"{scratch_dir}/table"

    def deliver(*rows):
        write_deliveries(spark.createDataFrame(rows, schema), path, "month")
        files = {name for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}
        table = latest_per_key(spark.read.schema(schema).parquet(path).drop("month"), "k", "at")
        return files, sorted(map(tuple, table.select("k", "v").collect()))

    early = [(1, "a", 1, "01"), (2, "b", 1, "01"), (2, "b", 1, "01")]
    files, rows = deliver(*early)
    assert rows == [(1, "a"), (2, "b")]
    more, rows = deliver((2, "c", 5, "02"), (3, None, 5, "02"))
    assert files < more and rows == [(1, "a"), (2, "c"), (3, None)]
    assert deliver(*early)[1] == rows


def test_upsert_job_can_run_again(spark, scratch_dir):
    from prefspark.jobs import files
    key = "spark.prefspark.outputDir"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, scratch_dir)
        first, again = (sorted(map(tuple, files.upsert_stem_pairs_table(spark, data_dir("sf0.001")).collect()))
                        for _ in range(2))
    finally:
        spark.conf.set(key, before)
    assert again == first and first


def test_streams_read_tables_of_part_files(spark, scratch_dir):
    """A table stored as a folder streams like a single file; no output gives no rows."""
    rows = spark.read.parquet(data_dir("sf0.001") + "/rated_pairs.parquet")
    rows.repartition(5).write.parquet(f"{scratch_dir}/in/rated_pairs.parquet")
    streamed = streams.streaming_rated_filter(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    again = streams.streaming_rated_filter(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    assert streamed.count() == again.count() == streams.rated_filter_stream(rows).count() > 0
    rows.limit(0).write.parquet(f"{scratch_dir}/none/rated_pairs.parquet")
    assert streams.streaming_rated_filter(spark, f"{scratch_dir}/none", f"{scratch_dir}/no_out").count() == 0
