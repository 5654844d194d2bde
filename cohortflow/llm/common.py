"""Steps that several of the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.sinks.storage import new_run_dir

#: A word: a run of characters other than the space and U+0009 to U+000D.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    The rows are then computed once, and a lost executor costs no recomputation.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without its columns of these names, whatever their case."""
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def set_apart(docs: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others in one struct, so that columns which an operator adds can't replace them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def put_back(rows: DataFrame, columns: list[str], *used: str) -> list[Column]:
    """Column expressions that give rows of ``set_apart`` their old columns and order again."""
    return [rows[c] if c in used else rows["_others"][c].alias(c) for c in columns]


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    """UTF-8 bytes of all texts; sizes the partitions of what follows."""
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
