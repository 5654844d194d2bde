"""Checking segment options before any job runs, so that a faulty one stops its own scope and no other.

Predicates are SQL text that people type into the experiment catalogue. Each distinct text is
analysed against the columns of the table it selects from. Those that pass are then tried on three
plain rows: that compiles their constant parts, such as regular expressions and date formats,
which would otherwise fail in the first task of every experiment.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from py4j.protocol import Py4JJavaError

from cohortflow import settings as S
from cohortflow.operators import subscriptions as SUB
from cohortflow.schemas import FIRST_EXPOSURE, INPUTS

#: Predicates that are tried in one job; few enough for Spark to compile them together.
TOGETHER = 16


@contextmanager
def lenient_casts(spark: SparkSession) -> Iterator[None]:
    """Conditions built inside give null where a cast fails, so that the row fails the predicate and not the job."""
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def selected_table(option: str, client: str) -> str:
    """Name of the table whose columns a segment option may use."""
    if option == "uwf":
        return "web_events" if client == S.WEB_CLIENT else "app_events"
    return {"uhf": "first_exposure", "swf": "subscription_events", "shf": "subscription_lifecycle"}[option]


def _schema(spark: SparkSession, table: str) -> T.StructType:
    if table == "first_exposure":
        return FIRST_EXPOSURE
    if table == "subscription_lifecycle":
        return SUB.fold(spark.createDataFrame([], INPUTS["subscription_events"])).select(*SUB.LIFECYCLE_COLUMNS).schema
    return INPUTS[table]


def _plain_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """Three rows: nulls, zeros and ones."""
    def value(x, kind: T.DataType):
        if isinstance(kind, T.ArrayType):
            return F.array(value(x, kind.elementType))
        if isinstance(kind, T.TimestampType):
            return F.timestamp_seconds(x)
        return F.date_from_unix_date(x.cast("int")) if isinstance(kind, T.DateType) else x.cast(kind)

    number = F.col("id") - 1
    return spark.range(0, 3, 1, 1).select(*[F.when(number >= 0, value(number, f.dataType)).alias(f.name) for f in schema.fields])


def _fault(exc: Exception) -> str:
    """What went wrong: the error's own words, or those of the first cause in the task that failed."""
    if isinstance(exc, Py4JJavaError):
        cause = exc.java_exception
        while cause.getCause() is not None:
            cause = cause.getCause()
        return str(cause.toString())
    return exc.getMessage().strip() or type(exc).__name__


def predicate_faults(spark: SparkSession, wanted: Iterable[tuple[str, str]]) -> dict[tuple[str, str], str]:
    """The fault of every (table, predicate) that is not one boolean expression Spark can run."""
    faults, sound = {}, {}
    frames: dict[str, DataFrame] = {}
    with lenient_casts(spark):
        for table, text in dict.fromkeys(wanted):
            if table not in frames:
                frames[table] = _plain_rows(spark, _schema(spark, table))
            try:
                frames[table].where(F.expr(text))
                sound.setdefault(table, []).append(text)
            except PySparkException as exc:
                faults[table, text] = _fault(exc)
        for table, texts in sound.items():
            for i in range(0, len(texts), TOGETHER):
                faults.update({(table, text): fault for text, fault in _trial(frames[table], texts[i:i + TOGETHER]).items()})
    return faults


def _trial(rows: DataFrame, texts: list[str]) -> dict[str, str]:
    """Run predicates on plain rows; if they fail together, run each half alone until the faulty ones are found."""
    try:
        rows.select(*[F.expr(text).alias(f"p{i}") for i, text in enumerate(texts)]).collect()
        return {}
    except (PySparkException, Py4JJavaError) as exc:
        if len(texts) == 1:
            return {texts[0]: _fault(exc)}
    half = len(texts) // 2
    return _trial(rows, texts[:half]) | _trial(rows, texts[half:])
