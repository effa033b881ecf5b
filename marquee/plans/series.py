"""How many series run at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.sources import catalog


def series_running(titles: DataFrame) -> DataFrame:
    """Stretches of years with an equal number of running series, by genres string.

    A series runs from its start year to its end year, or for ever without
    one, and counts once where its records overlap. The starts and ends of all
    series are summed up to one change per genres and year before the running
    total, so no task sees more than a group's years. ``to_year`` is NULL for a
    stretch that never ends; years without series are left out.
    """
    first, last = F.col("startYear").cast("long"), F.col("endYear").cast("long")
    records = titles.where(F.col("titleType").isin("tvSeries", "tvMiniSeries") & F.col("startYear").isNotNull())
    records = records.where(F.col("endYear").isNull() | (F.col("endYear") >= F.col("startYear")))
    for_ever = F.lit(2**40)
    runs = records.groupBy("genres", "tconst", first.alias("first")).agg(F.max(F.coalesce(last, for_ever)).alias("last"))
    # a record that begins within an earlier one of the same series adds only the years after it
    before = Window.partitionBy("genres", "tconst").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    fresh = runs.withColumn("first", F.greatest(F.col("first"), F.max("last").over(before) + 1)).where("first <= last")
    steps = F.array(F.struct(F.col("first").alias("year"), F.lit(1).alias("step")), F.struct((F.col("last") + 1).alias("year"), F.lit(-1).alias("step")))
    changes = fresh.select("genres", F.inline(steps)).where(F.col("year") <= for_ever)
    changes = changes.groupBy("genres", "year").agg(F.sum("step").alias("change")).where("change != 0")
    years = Window.partitionBy("genres").orderBy("year")
    return changes.select(
        "genres",
        F.col("year").cast("int").alias("from_year"),
        (F.lead("year").over(years) - 1).cast("int").alias("to_year"),
        F.sum("change").over(years).alias("n_running"),
    ).where("n_running > 0")


def series_running_job(spark: SparkSession, root: str) -> DataFrame:
    """``series_running`` of the titles under ``root``."""
    return series_running(catalog.titles(spark, root))


SERIES_RUNNING_SQL = """
WITH series AS (
  SELECT * FROM title_basics
  WHERE titleType IN ('tvSeries', 'tvMiniSeries') AND startYear IS NOT NULL AND coalesce(endYear >= startYear, true)),
years AS (SELECT unnest(range((SELECT min(startYear) FROM series), (SELECT greatest(max(startYear), max(endYear)) + 2 FROM series))) AS year),
counts AS (
  SELECT genres, year, count(DISTINCT tconst) AS n_running
  FROM series JOIN years ON year >= startYear AND (endYear IS NULL OR year <= endYear) GROUP BY ALL),
starts AS (
  SELECT *, year - row_number() OVER (PARTITION BY genres, n_running ORDER BY year) AS stretch FROM counts)
SELECT genres, min(year)::INT AS from_year,
       CASE WHEN max(year) < (SELECT max(year) FROM years) THEN max(year)::INT END AS to_year, n_running
FROM starts GROUP BY genres, n_running, stretch
"""
