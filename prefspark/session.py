"""Session helpers: recommended settings and the shared folders jobs write to."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

#: Settings the jobs are tuned for. AQE re-plans joins and aggregations at run
#: time and splits skewed join partitions; the session time zone is pinned so
#: timestamps read the same everywhere; checkpoint files are deleted once no
#: DataFrame refers to them, so stored intermediates do not pile up. Arrow
#: batches for the tokenizer's lookup are kept to 2,000 rows: texts run to tens
#: of thousands of words, and a batch is held whole in a Python worker.
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_CONF = "spark.prefspark.outputDir"


def build_session(master: str | None = None, app_name: str = "prefspark",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    return sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)


def _is_local(spark: SparkSession) -> bool:
    """With a local master every task runs in this process, so a folder on
    this machine is storage all of them reach; on a cluster it is not."""
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to.

    Uses the folder the session names; with none named, a local master gets a
    fresh local folder and a cluster is an error.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir()
    configured = checkpoint_dir(spark)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "No checkpoint folder: set spark.checkpoint.dir to a folder every "
                "executor can reach")
        configured = os.path.join(tempfile.mkdtemp(prefix="prefspark-"), "checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def output_root(spark: SparkSession) -> str:
    """Folder the ready-made jobs write their outputs under.

    ``spark.prefspark.outputDir`` if set, else ``<spark.checkpoint.dir>/prefspark``.
    Both must name storage shared by all executors. With neither set, a local
    master uses the folder :func:`ensure_checkpoint_dir` picks, and a cluster
    is an error.
    """
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or \
        spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
        if not base and _is_local(spark):
            base = ensure_checkpoint_dir(spark)
        if base:
            base = os.path.dirname(base.rstrip("/"))
    if not base:
        raise RuntimeError(
            f"No output folder: set {OUTPUT_DIR_CONF} or spark.checkpoint.dir")
    return base.rstrip("/") + "/prefspark"
