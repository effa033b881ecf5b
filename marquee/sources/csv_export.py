"""CSV sink for title tables.

Writes comma-separated text with a header, replacing the target folder and
everything in it. ``single_file`` funnels the rows into one writer task
after a parallel upstream (a shuffle to one partition rather than a
``coalesce``, which would pull the whole upstream plan into that one task).
Spark's CSV writer trims leading and trailing white space of strings and
quotes values holding commas or quotes, so a read-back with the titles
schema returns the values unchanged except for that trimming, with an empty
string reading back as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.schema import TITLE_SCHEMA


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header into ``path``, replacing its contents."""
    if not path:
        raise ValueError("a target folder is required")
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").option("header", "true").csv(path)


def read_titles_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported titles folder back with the titles schema."""
    return spark.read.schema(TITLE_SCHEMA).option("header", "true").csv(path)
