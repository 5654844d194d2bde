"""Tables the jobs write: enrolments, cumulative and result tables, the message log, CSV.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``; each
run takes a fresh sub-folder unless the caller passes a table location. Layouts are
partitioned by scope and month, so replacing one experiment scope rewrites only its
own partitions.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCOPE_PARTITIONS = ["exp_id", "client", "segment", "month"]


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; jobs that write need one."""
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "cohortflow", job, uuid.uuid4().hex)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut the lineage of ``df``: write it once as Parquet under the shared folder and read it back.

    A written table is computed once (a reliable ``checkpoint`` of an unpersisted plan
    computes it twice) and survives lost executors.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def month_of_epoch(c: str = "exp_start_dt"):
    return F.date_format(F.timestamp_seconds(F.col(c)), "yyyyMM")


def create_if_absent(spark: SparkSession, path: str, schema: T.StructType, partitions: list[str]) -> None:
    """Create an empty partitioned Parquet table at ``path`` unless one is there."""
    if not exists(spark, path):
        spark.createDataFrame([], schema).write.mode("append").partitionBy(*partitions).parquet(path)


def append(df: DataFrame, path: str, partitions: list[str]) -> None:
    df.write.mode("append").partitionBy(*partitions).parquet(path)


def append_staged(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Append ``df`` through a staged copy beside the table, marked when all of it has arrived.

    The table is never read and appended by one plan, and ``finish_appends`` can complete
    an append that stopped half-way.
    """
    spark = df.sparkSession
    stage = os.path.join(f"{path}_staged", uuid.uuid4().hex)
    df.write.mode("errorifexists").parquet(stage)
    append(spark.read.schema(df.schema).parquet(stage), path, partitions)
    _mark(spark, stage)


def finish_appends(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], partitions: list[str]) -> None:
    """Append what is missing, by ``keys``, of every staged copy whose append did not end."""
    for stage in _unfinished(spark, f"{path}_staged"):
        rows, there = spark.read.schema(schema).parquet(stage), spark.read.schema(schema).parquet(path)
        rest = new_run_dir(spark, "unfinished_append")
        rows.join(there.select(*keys), keys, "left_anti").select(*schema.fieldNames()).write.parquet(rest)
        append(spark.read.schema(schema).parquet(rest), path, partitions)
        _mark(spark, stage)


def _unfinished(spark: SparkSession, root: str) -> list[str]:
    """Staged copies that were written whole but have no mark."""
    if not exists(spark, root):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    names = {f.getPath().getName() for f in found}
    stages = [os.path.join(root, n) for n in sorted(names) if not n.endswith(".done") and f"{n}.done" not in names]
    return [s for s in stages if exists(spark, os.path.join(s, "_SUCCESS"))]


def _mark(spark: SparkSession, stage: str) -> None:
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{stage}.done")
    done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(done).close()


def _sql_string(s: str) -> str:
    return s.replace("\\", "\\\\").replace("'", "\\'")


def _table_name(path: str) -> str:
    return "cohortflow_" + uuid.uuid5(uuid.NAMESPACE_URL, path).hex


def replace_scope(df: DataFrame, path: str, exp_id: int, client: str, segment: str) -> None:
    """Replace every month of one (experiment, client, segment) scope with ``df``'s rows.

    A static-partition ``INSERT OVERWRITE`` on the scope columns clears all of the scope's
    months (even when ``df`` is empty) and leaves every other scope untouched. The table
    is created on first use. ``df`` carries the data columns and ``month``.
    """
    spark = df.sparkSession
    data_cols = [c for c in df.columns if c not in ("exp_id", "client", "segment", "month")]
    types = dict(df.dtypes)
    name = _table_name(path)
    cols_ddl = ", ".join(f"`{c}` {types[c]}" for c in data_cols)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols_ddl}, exp_id bigint, client string, segment string, "
              f"month string) USING parquet PARTITIONED BY (exp_id, client, segment, month) LOCATION '{path}'")
    view = f"{name}_incoming"
    df.select(*data_cols, "month").createOrReplaceTempView(view)
    with _static_overwrite(spark):
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (exp_id={int(exp_id)}, client='{_sql_string(client)}', "
                  f"segment='{_sql_string(segment)}', month) SELECT {', '.join('`%s`' % c for c in data_cols)}, month "
                  f"FROM {view}")
    spark.catalog.dropTempView(view)


def replace_experiment(df: DataFrame, path: str, exp_id: int) -> None:
    """Replace every scope and month of one experiment with ``df``'s rows (all its scopes).

    Used when a run recomputes all of an experiment's scopes: one static-partition
    overwrite on ``exp_id`` clears stale months of every scope in a single job.
    """
    spark = df.sparkSession
    data_cols = [c for c in df.columns if c not in ("exp_id", "client", "segment", "month")]
    types = dict(df.dtypes)
    name = _table_name(path)
    cols_ddl = ", ".join(f"`{c}` {types[c]}" for c in data_cols)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols_ddl}, exp_id bigint, client string, segment string, "
              f"month string) USING parquet PARTITIONED BY (exp_id, client, segment, month) LOCATION '{path}'")
    view = f"{name}_incoming"
    df.select(*data_cols, "client", "segment", "month").createOrReplaceTempView(view)
    with _static_overwrite(spark):
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (exp_id={int(exp_id)}, client, segment, month) "
                  f"SELECT {', '.join('`%s`' % c for c in data_cols)}, client, segment, month FROM {view}")
    spark.catalog.dropTempView(view)


class _static_overwrite:
    def __init__(self, spark: SparkSession):
        self.spark = spark

    def __enter__(self):
        self.before = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static")
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")

    def __exit__(self, *exc):
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", self.before)


def read_scope_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row stored at ``path``, whichever session or catalogue wrote it."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def conform_output(df: DataFrame) -> DataFrame:
    """Before a write: null strings become '', null integers 0, NaN and null floats null."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.coalesce(c, F.lit(""))
        elif isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            c = F.coalesce(c, F.lit(0).cast(f.dataType))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_csv(frames: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each kind of table as CSV with a header, one folder per kind, partitioned by client and segment.

    Returns, from the files read back, the number of data rows per (kind, client, segment).
    """
    spark = next(iter(frames.values())).sparkSession
    counts = []
    for kind, df in frames.items():
        path = os.path.join(root, kind)
        df.write.mode("errorifexists").option("header", True).partitionBy("client", "segment").csv(path)
        fields = [f for f in df.schema.fields if f.name not in ("client", "segment")]
        schema = T.StructType(fields + [T.StructField("client", T.StringType()),
                                        T.StructField("segment", T.StringType())])
        back = spark.read.schema(schema).option("header", True).csv(path)
        counts.append(back.groupBy("client", "segment").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(kind).alias("kind"), "client", "segment", "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
