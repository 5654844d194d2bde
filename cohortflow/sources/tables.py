"""Reading the input logs with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortflow.schemas import INPUTS, require_columns


def table_path(base_dir: str, name: str) -> str:
    """Location of one input table under ``base_dir`` (a folder of ``<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read an input log with its declared schema, so types never drift with the files."""
    schema = INPUTS[name]
    df = spark.read.schema(schema).parquet(table_path(base_dir, name))
    return require_columns(df, schema.fieldNames(), name)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read an input log as a file stream, in stored order, with its declared schema.

    A table stored as a folder of files streams that folder; a table stored as one file
    streams its folder, filtered to that file's name.
    """
    reader = spark.readStream.schema(INPUTS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base_dir, name)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path) or ".")


class Tables:
    """Lazy accessor for the input logs of one data folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUTS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
