"""Intermediate tables in the folder that all executors share.

Operators that read an intermediate result more than once write it there, so a
lost executor costs a few re-read files and never a recomputed plan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.join import shared_folder

_made: list[str] = []


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table in the shared folder and read it back."""
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    _made.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the documents whose ``doc_id`` is in ``dropped``, with the columns they had."""
    ids = store(dropped.select("doc_id").distinct(), "dropped")
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)


def made() -> int:
    """How many tables ``store`` has written in this process and not deleted."""
    return len(_made)


def release(spark: SparkSession, tables: slice = slice(None)) -> int:
    """Delete tables that ``store`` wrote in this process; returns how many.

    ``tables`` chooses among them in the order of writing. Call it once the
    results that read them have been written.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(p) for p in _made[tables]]
    del _made[tables]
    return sum(bool(path.getFileSystem(conf).delete(path, True)) for path in paths)
