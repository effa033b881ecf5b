"""Access to the catalog tables stored as Parquet under one root folder.

Each table lives at ``{root}/{name}.parquet``. Readers return lazy DataFrames,
so Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TITLES = "title_basics"
RATINGS = "title_ratings"
RATING_UPDATES = "rating_updates"
TITLE_LINES = "title_lines"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def titles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TITLES)


def ratings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RATINGS)


def rating_updates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RATING_UPDATES)


def title_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TITLE_LINES)


def save_bucketed(df: DataFrame, table: str, path: str, key: str = "tconst", buckets: int = 512) -> DataFrame:
    """Store ``df`` as a table bucketed and sorted by ``key`` at ``path``.

    Titles and ratings bucketed the same way on ``tconst`` join, and
    aggregate per title, without a shuffle: every later query reads
    co-partitioned buckets instead of moving both tables again. ``path``
    must be new (nothing is replaced), on storage every executor reads; the
    table is registered in the session's catalog under ``table``.
    """
    df.write.bucketBy(buckets, key).sortBy(key).option("path", path).mode("errorifexists").saveAsTable(table)
    return df.sparkSession.table(table)
