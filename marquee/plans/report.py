"""The catalog report job: ingest title files, profile, query and export.

One parse of the TSV files feeds the profile, the ten catalog queries (with
a ratings table for the two joins) and the CSV export. The parsed rows are
written once as Parquet to a work folder and read back, so the report's
queries scan a columnar copy with pruning and pushdown instead of
re-parsing text for each result, and the lineage back to the text is cut.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.join import bounded_broadcast, materialize
from marquee.operators.profile import SUMMARY_NAMES, table_profile
from marquee.operators.topk import top_k
from marquee.plans import catalog as cq
from marquee.plans import ratings as rq
from marquee.sources.csv_export import write_csv
from marquee.sources.lines import read_title_tsv_exact

NUMERIC = ("startYear", "runtimeMinutes", "isAdult")


@dataclass
class TitleReport:
    titles: DataFrame
    results: dict[str, DataFrame]


def report_summary(titles: DataFrame) -> DataFrame:
    """One scan, three groupings: the whole table, each genres string, each year.

    A grouping-sets aggregate (set 0 = whole table, 1 = genres, 2 = startYear)
    computes the row count, the numeric summary, the short-title count,
    counts and mean runtimes in one pass with a map-side phase; the result
    has one row per genres string and year plus one, so it is materialized
    once and every summary result reads it.
    """
    runtime = F.col("runtimeMinutes")
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(runtime).alias("avg_runtime"),
        F.count(F.when(runtime < cq.SHORT_RUNTIME, 1)).alias("short_count"),
    ]
    for c in NUMERIC:
        v = F.col(c)
        aggs += [
            F.count(v).cast("double").alias(f"{c}__count"),
            F.avg(v).cast("double").alias(f"{c}__mean"),
            F.stddev_samp(v).cast("double").alias(f"{c}__stddev"),
            F.min(v).cast("double").alias(f"{c}__min"),
            F.max(v).cast("double").alias(f"{c}__max"),
        ]
    grouped = titles.groupingSets([[], ["genres"], ["startYear"]], "genres", "startYear").agg(
        *aggs, F.grouping_id().alias("_gid")
    )
    # grouping_id has one bit per grouping column (genres, startYear), set when it is rolled up
    kind = F.when(F.col("_gid") == 3, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return materialize(grouped.withColumn("grouping", kind).drop("_gid"))


def report_queries(titles: DataFrame, ratings: DataFrame) -> dict[str, DataFrame]:
    """Profile and catalog query results over one titles table, by name.

    The six results that are aggregates of the whole table, of genres strings
    or of years come from one grouping-sets pass (``report_summary``); the
    genres means it holds are also what ``genres_avg_window`` joins back.
    Each result equals its stand-alone query.
    """
    summary = report_summary(titles)
    whole = summary.where(F.col("grouping") == 0)
    by_genres = summary.where(F.col("grouping") == 1)
    by_year = summary.where(F.col("grouping") == 2)

    info = table_profile(titles, counted=whole.select("n_rows"))
    stats = whole.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("summary"), *[F.col(f"{c}__{s}").alias(c) for c in NUMERIC])
                    for s in SUMMARY_NAMES
                ]
            )
        )
    )
    genre_counts = by_genres.select("genres", F.col("n_rows").alias("count"))
    genre_means = by_genres.select("genres", F.col("avg_runtime").alias("avg_length"))
    # the summary is already materialized, so the size check only counts it
    means_side = bounded_broadcast(
        by_genres.select(F.col("genres").alias("_g"), F.col("avg_runtime").alias("avg_len_genre")),
        materialize_first=False,
    )
    rows = titles.select("genres", "primaryTitle", "runtimeMinutes")
    with_means = rows.join(means_side, rows["genres"].eqNullSafe(means_side["_g"]), "left").drop("_g")
    return {
        "dataset_info": info,
        "numeric_stats": stats,
        "count_by_genres": top_k(genre_counts, [F.col("count").desc(), F.col("genres").asc_nulls_first()], cq.TOP_N),
        "count_by_year": top_k(
            by_year.select("startYear", F.col("n_rows").alias("count")), [F.col("startYear").desc_nulls_last()], cq.TOP_N
        ),
        "longest_titles": cq.longest_titles(titles),
        "adult_titles": cq.adult_titles(titles),
        "short_title_count": whole.select("short_count"),
        "avg_runtime_by_genres": top_k(
            genre_means, [F.col("avg_length").desc_nulls_last(), F.col("genres").asc_nulls_first()], cq.TOP_N
        ),
        "join_ratings": rq.join_ratings(titles, ratings),
        "high_rated_titles": rq.high_rated_titles(titles, ratings),
        "longest_per_genres": cq.longest_per_genres(titles),
        "genres_avg_window": with_means,
    }


def results_as_json(results: dict[str, DataFrame]) -> DataFrame:
    """All results as one table: the result's name, and each of its rows as a JSON object.

    Nulls are written out, and doubles have six decimals, rounded half up.
    """

    def rows(name: str, df: DataFrame) -> DataFrame:
        values = [F.col(c).cast("decimal(38,6)").alias(c) if t == "double" else F.col(c) for c, t in df.dtypes]
        return df.select(F.lit(name).alias("name"), F.to_json(F.struct(*values), {"ignoreNullFields": "false"}).alias("row_json"))

    return reduce(DataFrame.unionByName, [rows(*item) for item in results.items()])


def title_report(
    spark: SparkSession,
    input_path: str | list[str],
    ratings: DataFrame,
    export_path: str,
    work_path: str,
    single_file: bool = False,
    doubled: bool = False,
) -> TitleReport:
    """Run the report: parse, persist as Parquet, export CSV, and build results.

    The parsed rows are written as Parquet into a new folder under
    ``work_path``, which must be on storage every executor can read. The
    export holds the parsed rows as CSV with a header. Results are lazy
    DataFrames.
    """
    parsed = read_title_tsv_exact(spark, input_path, doubled=doubled)
    parsed_path = f"{work_path.rstrip('/')}/parsed-{uuid.uuid4().hex}"
    parsed.write.parquet(parsed_path)
    titles = spark.read.schema(parsed.schema).parquet(parsed_path)
    write_csv(titles, export_path, single_file=single_file)
    return TitleReport(titles=titles, results=report_queries(titles, ratings))
