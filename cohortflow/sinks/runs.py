"""Result tables that many runs continue, each replacing the scopes it computed.

A run first writes its rows beside those of earlier runs. One small commit record then names it the
current run of each of its scopes, and readers take every scope's rows from its current run. So a
reader never sees rows of two runs in one scope, a run that stops half-way changes nothing, and a
scope that a run did not compute keeps its rows. Rows are never moved or deleted: the folder of a
run that ``superseded_runs`` lists can be removed once no job reads an older state any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.sinks import storage as ST

SCOPE = ["exp_id", "client", "segment"]
COMMITS = "run string, exp_id bigint, client string, segment string"


class ContinuedTables:
    """The tables under ``root``, which any session can read and continue."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.commits = spark, root, f"{root}/commits"

    def _committed(self) -> DataFrame:
        if not ST.exists(self.spark, self.commits):
            return self.spark.createDataFrame([], COMMITS)
        return self.spark.read.schema(COMMITS).parquet(self.commits)

    def new_run(self) -> str:
        """A name for a run, which sorts after all committed ones."""
        last = self._committed().agg(F.max("run")).first()[0]
        return f"{int(last.split('-')[0]) + 1 if last else 1:09d}-{uuid.uuid4().hex}"

    def write(self, run: str, table: str, rows: DataFrame) -> None:
        """Store the run's rows of one table by month; readers don't see them yet. ``rows`` has the scope and ``dt``."""
        (rows.withColumn("run", F.lit(run)).withColumn("month", F.date_format("dt", "yyyyMM"))
         .repartition("month", *SCOPE).sortWithinPartitions("month", *SCOPE)
         .write.mode("append").partitionBy("run", "month").parquet(f"{self.root}/{table}"))

    def commit(self, run: str, scopes: Iterable[tuple[int, str, str]]) -> None:
        """Make the run current in its scopes, also in those without rows. The record is one file, so it appears at once."""
        record = self.spark.createDataFrame([(run, *scope) for scope in scopes], COMMITS)
        record.coalesce(1).write.mode("append").parquet(self.commits)

    def current(self) -> DataFrame:
        """Each scope's current run."""
        return self._committed().groupBy(*SCOPE).agg(F.max("run").alias("run"))

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """The current rows of every scope, with ``run`` and ``month``."""
        stored = T.StructType([*schema.fields, T.StructField("run", T.StringType()), T.StructField("month", T.StringType())])
        path = f"{self.root}/{table}"
        if not ST.exists(self.spark, path):
            return self.spark.createDataFrame([], stored)
        return self.spark.read.schema(stored).parquet(path).join(self.current(), ["run", *SCOPE]).select(*stored.fieldNames())

    def superseded_runs(self) -> DataFrame:
        """Committed runs that are no scope's current one."""
        return self._committed().select("run").distinct().join(self.current(), "run", "left_anti")
