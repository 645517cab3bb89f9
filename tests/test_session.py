"""Session helpers: where jobs checkpoint and write when the session names no folder."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
import textwrap

from tests.conftest import data_dir

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_local_session_without_folders_uses_a_fresh_local_one():
    # A separate process with an empty Spark configuration folder, so no
    # default checkpoint folder is set.
    conf_dir = tempfile.mkdtemp(prefix="run-")
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {REPO!r})
        from pyspark.sql import SparkSession
        spark = (SparkSession.builder.master("local[2]")
                 .config("spark.ui.enabled", "false").getOrCreate())
        assert not spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        from prefspark.session import output_root
        from prefspark.jobs import pairs
        root = output_root(spark)
        rows = pairs.prepare_rated_stem_pairs(spark, {data_dir("sf0.001")!r}).count()
        print("ROOT", root)
        print("CHECKPOINT", spark.sparkContext.getCheckpointDir())
        print("ROWS", rows)
    """)
    env = dict(os.environ, SPARK_CONF_DIR=conf_dir)
    done = subprocess.run([sys.executable, "-c", script], env=env, capture_output=True,
                          text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    lines = dict(line.split(" ", 1) for line in done.stdout.splitlines()
                 if line.split(" ", 1)[0] in ("ROOT", "CHECKPOINT", "ROWS"))
    assert int(lines["ROWS"]) > 0
    checkpoint = lines["CHECKPOINT"].removeprefix("file:")
    assert checkpoint.startswith(tempfile.gettempdir())
    # Outputs go beside the checkpoints, in the same fresh folder.
    assert lines["ROOT"].removeprefix("file:").startswith(os.path.dirname(checkpoint))
