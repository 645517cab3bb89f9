"""Intermediate tables of one run, kept in the folder all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from prefspark.session import output_root


class Scratch:
    """A new folder of Parquet tables under the session's output folder.

    A stored table cuts the lineage: a lost executor costs its running tasks,
    never the steps before. Tables that a returned DataFrame still reads stay;
    :meth:`drop` removes those that this object wrote and no step needs again.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = f"{output_root(spark)}/llm/{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def path(self, name: str) -> str:
        """Path of a new table in this folder."""
        return f"{self._root}/{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return the stored table."""
        path = self.path(name)
        df.write.parquet(path)
        self._written.add(name)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table written by :meth:`keep`."""
        if name in self._written:
            self._written.remove(name)
            path = self._spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
