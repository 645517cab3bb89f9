"""Keyed upserts into a Parquet table, kept as its deliveries or as numbered versions.

With :func:`write_deliveries` a merge writes only its own rows, and readers take
the latest row of each key. With :func:`merge_latest` each merge writes a complete new version folder ``<table>/version=<n>`` and
readers take the highest version whose write committed (``_SUCCESS``), so a
stopped merge never leaves a half-written current table. A row replaces the
stored row of its key only when it is at least as recent, which makes a merge
order-independent and re-running a batch a no-op.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, table: str, prefix: str = "version=",
                       marker: str = "_SUCCESS") -> list[int]:
    """Numbers of the ``<prefix><n>`` folders under ``table`` holding ``marker``, ascending.

    A Spark write leaves ``_SUCCESS`` only once it has committed, so a folder
    without it is the remains of a stopped write and is ignored.
    """
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), marker)
            if fs.exists(done):
                out.append(int(name[len(prefix):]))
    return sorted(out)


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The latest committed version, or None for a table not created yet."""
    versions = committed_versions(spark, table)
    if not versions:
        return None
    return spark.read.parquet(f"{table.rstrip('/')}/version={versions[-1]}")


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """One row per key: the one with the greatest ``order`` value.

    ``max_by`` is a partial aggregate, so many copies of one key are folded
    together in each task before the exchange.
    """
    cols = [c for c in df.columns if c != key]
    best = F.max_by(F.struct(*cols), F.struct(F.col(order), *[F.col(c) for c in cols
                                                             if c != order]))
    return df.groupBy(key).agg(best.alias("__row")).select(key, "__row.*")


def merge_latest(spark: SparkSession, table: str, batch: DataFrame, key: str,
                 order: str, columns: Sequence[str] | None = None) -> int:
    """Upsert ``batch`` into ``table`` by ``key``, keeping the latest ``order``.

    Returns the new version number.
    """
    cols = list(columns or batch.columns)
    root = table.rstrip("/")
    versions = committed_versions(spark, table)
    # Stored rows and the whole batch go through one aggregation: copies
    # inside the batch and the stored row of a key are folded together in a
    # single exchange.
    rows = batch.select(*cols)
    if versions:
        rows = spark.read.parquet(f"{root}/version={versions[-1]}").select(*cols) \
            .unionByName(rows)
    merged = latest_per_key(rows, key, order)
    version = (versions[-1] + 1) if versions else 0
    merged.write.mode("overwrite").parquet(f"{root}/version={version}")
    return version


def write_deliveries(batch: DataFrame, table: str, delivery: str) -> None:
    """Add rows to a table that is kept as its deliveries, named in the column ``delivery``.

    Only the deliveries in ``batch`` are written, each to a folder of its own, so
    the cost doesn't grow with the table, and delivering again changes nothing.
    Rows are resolved when they are read, by :func:`latest_per_key`.
    """
    batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(delivery).parquet(table)


def drop_versions(spark: SparkSession, table: str, versions: Sequence[int]) -> None:
    """Delete the given version folders of ``table``.

    For versions the caller wrote itself and that a newer committed version
    has replaced; readers of the current version are not affected.
    """
    fs, root = _fs(spark, table)
    jvm = spark.sparkContext._jvm
    for version in versions:
        fs.delete(jvm.org.apache.hadoop.fs.Path(root, f"version={version}"), True)


__all__ = ["committed_versions", "drop_versions", "latest_per_key", "merge_latest",
           "read_current", "write_deliveries"]
