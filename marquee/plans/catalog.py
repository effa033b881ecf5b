"""The catalog queries over titles: counts, top-k, filters and group profiles.

Groups are always whole ``genres`` strings compared exactly: ``Comedy,Drama``
is its own group, case and spaces matter, and NULL is a group. Every title
type counts. Top-k lists break ties explicitly so their answer is determined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.aggregate import (
    approx_distinct_by,
    count_by,
    duplicate_keys,
    mean_by,
    numeric_stats_by,
    quantiles_by,
)
from marquee.operators.join import attach_group_aggregates
from marquee.operators.profile import numeric_summary, table_profile
from marquee.operators.topk import top_k, top_value_per_group
from marquee.sources import catalog

TOP_N = 10
SHORT_RUNTIME = 10


# --- profile -----------------------------------------------------------------


def dataset_info(titles: DataFrame) -> DataFrame:
    """One row per column with its position, name and type, plus table counts."""
    return table_profile(titles)


def dataset_info_job(spark: SparkSession, root: str) -> DataFrame:
    return dataset_info(catalog.titles(spark, root))


DATASET_INFO_SQL = """
SELECT v.ordinal, v.column_name, v.data_type, 9 AS n_columns,
       (SELECT count(*) FROM title_basics) AS n_rows
FROM (VALUES (1, 'tconst', 'string'), (2, 'titleType', 'string'),
             (3, 'primaryTitle', 'string'), (4, 'originalTitle', 'string'),
             (5, 'isAdult', 'int'), (6, 'startYear', 'int'), (7, 'endYear', 'int'),
             (8, 'runtimeMinutes', 'int'), (9, 'genres', 'string'))
     AS v(ordinal, column_name, data_type)
"""


def numeric_stats(titles: DataFrame) -> DataFrame:
    """count, mean, stddev, min and max of start year, runtime and adult flag."""
    return numeric_summary(titles, ["startYear", "runtimeMinutes", "isAdult"])


def numeric_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return numeric_stats(catalog.titles(spark, root))


NUMERIC_STATS_SQL = """
SELECT unnest(['count', 'mean', 'stddev', 'min', 'max']) AS summary,
       unnest([count(startYear), avg(startYear), stddev_samp(startYear),
               min(startYear), max(startYear)]::DOUBLE[]) AS startYear,
       unnest([count(runtimeMinutes), avg(runtimeMinutes), stddev_samp(runtimeMinutes),
               min(runtimeMinutes), max(runtimeMinutes)]::DOUBLE[]) AS runtimeMinutes,
       unnest([count(isAdult), avg(isAdult), stddev_samp(isAdult),
               min(isAdult), max(isAdult)]::DOUBLE[]) AS isAdult
FROM title_basics
"""


# --- counts and means per group -------------------------------------------------


def count_by_genres(titles: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n genres strings with most titles; ties by genres, NULL first."""
    counts = count_by(titles, "genres")
    return top_k(counts, [F.col("count").desc(), F.col("genres").asc_nulls_first()], n)


def count_by_genres_job(spark: SparkSession, root: str) -> DataFrame:
    return count_by_genres(catalog.titles(spark, root))


COUNT_BY_GENRES_SQL = """
SELECT genres, count(*) AS "count" FROM title_basics GROUP BY genres
ORDER BY "count" DESC, genres ASC NULLS FIRST LIMIT 10
"""


def count_by_year(titles: DataFrame, n: int = TOP_N) -> DataFrame:
    """Title counts of the n latest start years (not the busiest); NULL ranks last."""
    counts = count_by(titles, "startYear")
    return top_k(counts, [F.col("startYear").desc_nulls_last()], n)


def count_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return count_by_year(catalog.titles(spark, root))


COUNT_BY_YEAR_SQL = """
SELECT startYear, count(*) AS "count" FROM title_basics GROUP BY startYear
ORDER BY startYear DESC NULLS LAST LIMIT 10
"""


def count_by_title_type(titles: DataFrame) -> DataFrame:
    """Rows per title type, every group."""
    return count_by(titles, "titleType")


def count_by_title_type_job(spark: SparkSession, root: str) -> DataFrame:
    return count_by_title_type(catalog.titles(spark, root))


COUNT_BY_TITLE_TYPE_SQL = """
SELECT titleType, count(*) AS "count" FROM title_basics GROUP BY titleType
"""


def avg_runtime_by_genres(titles: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n genres strings with the highest mean runtime; NULL means rank last."""
    means = mean_by(titles, "genres", "runtimeMinutes", "avg_length")
    return top_k(means, [F.col("avg_length").desc_nulls_last(), F.col("genres").asc_nulls_first()], n)


def avg_runtime_by_genres_job(spark: SparkSession, root: str) -> DataFrame:
    return avg_runtime_by_genres(catalog.titles(spark, root))


AVG_RUNTIME_BY_GENRES_SQL = """
SELECT genres, avg(runtimeMinutes) AS avg_length FROM title_basics GROUP BY genres
ORDER BY avg_length DESC NULLS LAST, genres ASC NULLS FIRST LIMIT 10
"""


def avg_runtime_by_year(titles: DataFrame) -> DataFrame:
    """Per start year: number of known runtimes and their mean."""
    return mean_by(titles, "startYear", "runtimeMinutes", "avg_length", count_name="n_runtime").select(
        "startYear", "n_runtime", "avg_length"
    )


def avg_runtime_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return avg_runtime_by_year(catalog.titles(spark, root))


AVG_RUNTIME_BY_YEAR_SQL = """
SELECT startYear, count(runtimeMinutes) AS n_runtime, avg(runtimeMinutes) AS avg_length
FROM title_basics GROUP BY startYear
"""


def runtime_stats_by_genres(titles: DataFrame) -> DataFrame:
    """Per genres string: count, mean, sample deviation, min and max runtime."""
    return numeric_stats_by(
        titles,
        "genres",
        "runtimeMinutes",
        ("n_runtime", "mean_runtime", "stddev_runtime", "min_runtime", "max_runtime"),
    )


def runtime_stats_by_genres_job(spark: SparkSession, root: str) -> DataFrame:
    return runtime_stats_by_genres(catalog.titles(spark, root))


RUNTIME_STATS_BY_GENRES_SQL = """
SELECT genres, count(runtimeMinutes) AS n_runtime, avg(runtimeMinutes) AS mean_runtime,
       stddev_samp(runtimeMinutes) AS stddev_runtime, min(runtimeMinutes) AS min_runtime,
       max(runtimeMinutes) AS max_runtime
FROM title_basics GROUP BY genres
"""


def adult_share_by_year(titles: DataFrame) -> DataFrame:
    """Per start year: titles, adult titles (flag exactly 1) and the adult share.

    The share divides by the rows whose flag is known; NULL when none is.
    """
    adult = F.col("isAdult") == 1
    grouped = titles.groupBy("startYear").agg(
        F.count(F.lit(1)).alias("n_titles"),
        F.count(F.when(adult, 1)).alias("n_adult"),
        F.count("isAdult").alias("_known"),
    )
    return grouped.select(
        "startYear",
        "n_titles",
        "n_adult",
        F.when(F.col("_known") > 0, F.col("n_adult") / F.col("_known")).alias("adult_share"),
    )


def adult_share_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return adult_share_by_year(catalog.titles(spark, root))


ADULT_SHARE_BY_YEAR_SQL = """
SELECT startYear, count(*) AS n_titles,
       count(*) FILTER (WHERE isAdult = 1) AS n_adult,
       CAST(count(*) FILTER (WHERE isAdult = 1) AS DOUBLE) / nullif(count(isAdult), 0) AS adult_share
FROM title_basics GROUP BY startYear
"""


def runtime_quantiles_by_genres(titles: DataFrame) -> DataFrame:
    """Per genres string: runtime count and quartiles, from the numbers of titles of each runtime."""
    return quantiles_by(
        titles,
        "genres",
        "runtimeMinutes",
        (0.25, 0.5, 0.75),
        ("p25", "p50", "p75"),
        count_name="n_runtime",
    )


def runtime_quantiles_by_genres_job(spark: SparkSession, root: str) -> DataFrame:
    return runtime_quantiles_by_genres(catalog.titles(spark, root))


def approx_distinct_titles_by_genres(titles: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per genres string: exact row count and an HLL sketch count of title ids."""
    return approx_distinct_by(titles, "genres", "tconst", "n_titles", "n_rows", lg_config_k=lg_config_k).select(
        "genres", "n_rows", F.greatest(F.col("n_titles"), F.lit(1)).alias("n_titles")
    )


def approx_distinct_titles_by_genres_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_titles_by_genres(catalog.titles(spark, root))


def duplicate_title_ids(titles: DataFrame) -> DataFrame:
    """Title ids found in two or more rows, with their row and distinct-record counts.

    Distinct records compare all columns with NULL equal to NULL, which is how
    grouping treats NULLs.
    """
    return duplicate_keys(titles, "tconst")


def duplicate_title_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_title_ids(catalog.titles(spark, root))


DUPLICATE_TITLE_IDS_SQL = """
SELECT tconst, sum(n) AS n_rows, count(*) AS n_distinct
FROM (SELECT tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear,
             runtimeMinutes, genres, count(*) AS n
      FROM title_basics GROUP BY ALL)
GROUP BY tconst HAVING sum(n) >= 2
"""


# --- filters and top-k -------------------------------------------------------------


def longest_titles(titles: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n longest titles with a positive runtime; ties by tconst, then title."""
    positive = titles.where(F.col("runtimeMinutes") > 0)
    order = [
        F.col("runtimeMinutes").desc(),
        F.col("tconst").asc_nulls_first(),
        F.col("primaryTitle").asc_nulls_first(),
    ]
    return top_k(positive.select("tconst", "primaryTitle", "runtimeMinutes"), order, n).select(
        "primaryTitle", "runtimeMinutes"
    )


def longest_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return longest_titles(catalog.titles(spark, root))


LONGEST_TITLES_SQL = """
SELECT primaryTitle, runtimeMinutes FROM title_basics WHERE runtimeMinutes > 0
ORDER BY runtimeMinutes DESC, tconst ASC NULLS FIRST, primaryTitle ASC NULLS FIRST LIMIT 10
"""


def adult_titles(titles: DataFrame) -> DataFrame:
    """All titles whose adult flag is exactly 1 (a stray 5 is not adult)."""
    return titles.where(F.col("isAdult") == 1).select("primaryTitle", "startYear")


def adult_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return adult_titles(catalog.titles(spark, root))


ADULT_TITLES_SQL = "SELECT primaryTitle, startYear FROM title_basics WHERE isAdult = 1"


def short_title_count(titles: DataFrame, limit: int = SHORT_RUNTIME) -> DataFrame:
    """Number of rows with a runtime strictly below ``limit`` minutes."""
    return titles.where(F.col("runtimeMinutes") < limit).agg(F.count(F.lit(1)).alias("short_count"))


def short_title_count_job(spark: SparkSession, root: str) -> DataFrame:
    return short_title_count(catalog.titles(spark, root))


SHORT_TITLE_COUNT_SQL = "SELECT count(*) AS short_count FROM title_basics WHERE runtimeMinutes < 10"


def short_titles_by_genres(titles: DataFrame, limit: int = SHORT_RUNTIME) -> DataFrame:
    """Per genres string, the number of rows shorter than ``limit`` minutes."""
    return count_by(titles.where(F.col("runtimeMinutes") < limit), "genres", "short_count")


def short_titles_by_genres_job(spark: SparkSession, root: str) -> DataFrame:
    return short_titles_by_genres(catalog.titles(spark, root))


SHORT_TITLES_BY_GENRES_SQL = """
SELECT genres, count(*) AS short_count FROM title_basics WHERE runtimeMinutes < 10 GROUP BY genres
"""


def drop_incomplete(titles: DataFrame) -> DataFrame:
    """Rows whose start year, runtime and adult flag are all present."""
    return titles.na.drop("any", subset=["startYear", "runtimeMinutes", "isAdult"])


def drop_incomplete_job(spark: SparkSession, root: str) -> DataFrame:
    return drop_incomplete(catalog.titles(spark, root))


DROP_INCOMPLETE_SQL = """
SELECT * FROM title_basics
WHERE startYear IS NOT NULL AND runtimeMinutes IS NOT NULL AND isAdult IS NOT NULL
"""


# --- one winner per group ---------------------------------------------------------


def _tie_order() -> list:
    """Ties on runtime go to the smaller tconst, then title (NULL first)."""
    return [F.col("tconst").asc_nulls_first(), F.col("primaryTitle").asc_nulls_first()]


def longest_per_genres(titles: DataFrame, n: int = TOP_N) -> DataFrame:
    """Each genres string's longest title, then the n longest of those winners."""
    winners = top_value_per_group(
        titles.select("genres", "tconst", "primaryTitle", "runtimeMinutes"), ["genres"], "runtimeMinutes", _tie_order()
    )
    order = [F.col("runtimeMinutes").desc_nulls_last(), F.col("genres").asc_nulls_first()]
    return top_k(winners, order, n).select("genres", "primaryTitle", "runtimeMinutes")


def longest_per_genres_job(spark: SparkSession, root: str) -> DataFrame:
    return longest_per_genres(catalog.titles(spark, root))


LONGEST_PER_GENRES_SQL = """
SELECT genres, primaryTitle, runtimeMinutes FROM (
  SELECT genres, primaryTitle, runtimeMinutes,
         row_number() OVER (PARTITION BY genres ORDER BY runtimeMinutes DESC NULLS LAST,
                            tconst ASC NULLS FIRST, primaryTitle ASC NULLS FIRST) AS rn
  FROM title_basics)
WHERE rn = 1 ORDER BY runtimeMinutes DESC NULLS LAST, genres ASC NULLS FIRST LIMIT 10
"""


def longest_per_title_type(titles: DataFrame) -> DataFrame:
    """Each title type's longest title."""
    return top_value_per_group(
        titles.select("titleType", "tconst", "primaryTitle", "runtimeMinutes"),
        ["titleType"],
        "runtimeMinutes",
        _tie_order(),
    )


def longest_per_title_type_job(spark: SparkSession, root: str) -> DataFrame:
    return longest_per_title_type(catalog.titles(spark, root))


LONGEST_PER_TITLE_TYPE_SQL = """
SELECT titleType, tconst, primaryTitle, runtimeMinutes FROM (
  SELECT titleType, tconst, primaryTitle, runtimeMinutes,
         row_number() OVER (PARTITION BY titleType ORDER BY runtimeMinutes DESC NULLS LAST,
                            tconst ASC NULLS FIRST, primaryTitle ASC NULLS FIRST) AS rn
  FROM title_basics)
WHERE rn = 1
"""


# --- group means attached to rows ------------------------------------------------------


def genres_avg_window(titles: DataFrame) -> DataFrame:
    """Every title with the mean runtime of its genres string attached.

    Computed as aggregate-then-join rather than a window over ``genres``: the
    hot genres strings never have to fit in one task.
    """
    rows = titles.select("genres", "primaryTitle", "runtimeMinutes")
    return attach_group_aggregates(rows, ["genres"], [F.avg("runtimeMinutes").alias("avg_len_genre")])


def genres_avg_window_job(spark: SparkSession, root: str) -> DataFrame:
    return genres_avg_window(catalog.titles(spark, root))


GENRES_AVG_WINDOW_SQL = """
SELECT genres, primaryTitle, runtimeMinutes,
       avg(runtimeMinutes) OVER (PARTITION BY genres) AS avg_len_genre
FROM title_basics
"""


def runtime_vs_genre_mean(titles: DataFrame) -> DataFrame:
    """Each title's runtime next to its genres mean, and the difference."""
    rows = titles.select("tconst", "genres", "runtimeMinutes")
    with_mean = attach_group_aggregates(rows, ["genres"], [F.avg("runtimeMinutes").alias("avg_len_genre")])
    return with_mean.select(
        "tconst",
        "genres",
        "runtimeMinutes",
        "avg_len_genre",
        (F.col("runtimeMinutes") - F.col("avg_len_genre")).alias("runtime_diff"),
    )


def runtime_vs_genre_mean_job(spark: SparkSession, root: str) -> DataFrame:
    return runtime_vs_genre_mean(catalog.titles(spark, root))


RUNTIME_VS_GENRE_MEAN_SQL = """
SELECT tconst, genres, runtimeMinutes, avg_len_genre, runtimeMinutes - avg_len_genre AS runtime_diff
FROM (SELECT tconst, genres, runtimeMinutes,
             avg(runtimeMinutes) OVER (PARTITION BY genres) AS avg_len_genre
      FROM title_basics)
"""
