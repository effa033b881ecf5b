"""Queries over titles joined with ratings, and the rating-feed merge.

Titles and ratings meet on ``tconst`` by exact, case-sensitive equality; NULL
ids never match and repeated ids multiply. The join strategy is left to
Spark: a ratings table under the broadcast threshold (known from file sizes)
is broadcast, a large one is joined by shuffle, with adaptive execution
splitting skewed partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import utc_date
from marquee.operators.aggregate import duplicate_keys
from marquee.operators.join import bounded_broadcast, shared_folder
from marquee.operators.merge import latest_per_key, upsert
from marquee.operators.topk import first_per_group
from marquee.sources import catalog

HIGH_RATING = 6.0
RATING_VALUES = ("averageRating", "numVotes")
# Update order: latest event time wins, then the larger update id.
UPDATE_ORDER = ("updated_at", "update_id")


def _ratings_side(ratings: DataFrame, max_broadcast_bytes: int | None) -> DataFrame:
    """The ratings side of a join, broadcast when asked and its row count allows."""
    return ratings if max_broadcast_bytes is None else bounded_broadcast(ratings, max_broadcast_bytes)


def join_ratings(titles: DataFrame, ratings: DataFrame, max_broadcast_bytes: int | None = None) -> DataFrame:
    """Title, rating and vote count for every matching (title, rating) pair.

    With ``max_broadcast_bytes`` the ratings side is broadcast if its
    estimated size is at most that; otherwise Spark chooses the strategy.
    """
    side = _ratings_side(ratings.select("tconst", *RATING_VALUES), max_broadcast_bytes)
    return titles.select("tconst", "primaryTitle").join(side, "tconst").select(
        "primaryTitle", "averageRating", "numVotes"
    )


def join_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    return join_ratings(catalog.titles(spark, root), catalog.ratings(spark, root))


JOIN_RATINGS_SQL = """
SELECT b.primaryTitle, r.averageRating, r.numVotes
FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst
"""


def high_rated_titles(
    titles: DataFrame,
    ratings: DataFrame,
    threshold: float = HIGH_RATING,
    max_broadcast_bytes: int | None = None,
) -> DataFrame:
    """Joined pairs rated strictly above ``threshold``.

    The rating filter is applied to the ratings side before the join, where it
    is pushed into the Parquet scan.
    """
    good = ratings.where(F.col("averageRating") > threshold).select("tconst", "averageRating")
    good = _ratings_side(good, max_broadcast_bytes)
    return titles.select("tconst", "primaryTitle").join(good, "tconst").select("primaryTitle", "averageRating")


def high_rated_titles_job(spark: SparkSession, root: str) -> DataFrame:
    return high_rated_titles(catalog.titles(spark, root), catalog.ratings(spark, root))


HIGH_RATED_TITLES_SQL = """
SELECT b.primaryTitle, r.averageRating
FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst
WHERE r.averageRating > 6.0
"""


def enrich_titles_with_ratings(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """All nine title columns of every rated title row, plus rating and votes."""
    return titles.join(ratings.select("tconst", *RATING_VALUES), "tconst").select(*titles.columns, *RATING_VALUES)


def enrich_titles_with_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    return enrich_titles_with_ratings(catalog.titles(spark, root), catalog.ratings(spark, root))


ENRICH_TITLES_WITH_RATINGS_SQL = """
SELECT b.*, r.averageRating, r.numVotes
FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst
"""


def _per_title_side(per_title: DataFrame) -> DataFrame:
    """A per-title ratings aggregate, ready to be joined with titles.

    It goes through the size-checked broadcast: materialized once, then
    broadcast when small. When large, it reaches the join as a plain shuffle
    of checkpointed rows, which is what adaptive execution needs to split a
    hot title id's partition on the titles side (it cannot split a join
    input that is still an aggregate).
    """
    return bounded_broadcast(per_title)


def _rating_by(titles: DataFrame, ratings: DataFrame, key: str) -> DataFrame:
    """Pairs per ``key`` and their mean rating, without materializing the pairs.

    Ratings are first reduced to one row per ``tconst`` (count and sum, with a
    map-side phase). With one ratings row per id the join cannot multiply
    rows, and a hot title id on the titles side is split by adaptive
    execution (see ``_per_title_side``). Pair counts and rating sums per
    ``key`` then follow by summing the per-id figures.
    """
    r = ratings.where(F.col("tconst").isNotNull()).groupBy("tconst").agg(
        F.count(F.lit(1)).alias("_nr"), F.sum("averageRating").alias("_sr")
    )
    pairs = titles.select("tconst", key).join(_per_title_side(r), "tconst")
    grouped = pairs.groupBy(key).agg(F.sum("_nr").alias("n_rated"), F.sum("_sr").alias("_sum"))
    return grouped.select(key, "n_rated", (F.col("_sum") / F.col("n_rated")).alias("avg_rating"))


def avg_rating_by_genres(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per genres string: number of rated pairs and their plain mean rating."""
    return _rating_by(titles, ratings, "genres")


def avg_rating_by_genres_job(spark: SparkSession, root: str) -> DataFrame:
    return avg_rating_by_genres(catalog.titles(spark, root), catalog.ratings(spark, root))


AVG_RATING_BY_GENRES_SQL = """
SELECT b.genres, count(*) AS n_rated, avg(r.averageRating) AS avg_rating
FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst GROUP BY b.genres
"""


def avg_rating_by_year(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per start year: number of rated pairs and their plain mean rating."""
    return _rating_by(titles, ratings, "startYear")


def avg_rating_by_year_job(spark: SparkSession, root: str) -> DataFrame:
    return avg_rating_by_year(catalog.titles(spark, root), catalog.ratings(spark, root))


AVG_RATING_BY_YEAR_SQL = """
SELECT b.startYear, count(*) AS n_rated, avg(r.averageRating) AS avg_rating
FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst GROUP BY b.startYear
"""


def top_rated_per_genres(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each genres string's best-rated pair.

    Order: higher rating, then more votes, then tconst and primaryTitle
    ascending. Only a title's best rating row can win, so ratings are first
    reduced to that row per id, which bounds the join by the number of ids.
    """
    best = ratings.where(F.col("tconst").isNotNull()).groupBy("tconst").agg(
        F.max(F.struct(*[F.col(c) for c in RATING_VALUES])).alias("_b")
    ).select("tconst", *[F.col(f"_b.{c}").alias(c) for c in RATING_VALUES])
    pairs = titles.select("genres", "tconst", "primaryTitle").join(_per_title_side(best), "tconst")
    order = [
        F.col("averageRating").desc_nulls_last(),
        F.col("numVotes").desc_nulls_last(),
        F.col("tconst").asc_nulls_first(),
        F.col("primaryTitle").asc_nulls_first(),
    ]
    return first_per_group(pairs, ["genres"], order).select(
        "genres", "tconst", "primaryTitle", "averageRating", "numVotes"
    )


def top_rated_per_genres_job(spark: SparkSession, root: str) -> DataFrame:
    return top_rated_per_genres(catalog.titles(spark, root), catalog.ratings(spark, root))


TOP_RATED_PER_GENRES_SQL = """
SELECT genres, tconst, primaryTitle, averageRating, numVotes FROM (
  SELECT b.genres, b.tconst, b.primaryTitle, r.averageRating, r.numVotes,
         row_number() OVER (PARTITION BY b.genres ORDER BY r.averageRating DESC NULLS LAST,
                            r.numVotes DESC NULLS LAST, b.tconst ASC NULLS FIRST,
                            b.primaryTitle ASC NULLS FIRST) AS rn
  FROM title_basics b JOIN title_ratings r ON b.tconst = r.tconst)
WHERE rn = 1
"""


def daily_update_counts(updates: DataFrame, limit_hours: int = 48) -> DataFrame:
    """Batch form of the streamed daily counts, for backfills and checks.

    Per UTC event day: updates that arrived at most ``limit_hours`` after
    their event time, each update once (redeliveries are identical rows),
    distinct titles among them and their mean rating.
    """
    cols = ["update_id", "tconst", "averageRating", "updated_at", "received_at"]
    once = updates.select(*cols).distinct()
    in_time = once.where(F.col("received_at") <= F.col("updated_at") + F.expr(f"INTERVAL {limit_hours} HOURS"))
    per_title = in_time.groupBy(utc_date("updated_at").alias("day"), "tconst").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("averageRating").alias("_s")
    )
    daily = per_title.groupBy("day").agg(
        F.sum("_n").alias("n_updates"), F.count(F.lit(1)).alias("n_titles"), F.sum("_s").alias("_sum")
    )
    return daily.select("day", "n_updates", "n_titles", (F.col("_sum") / F.col("n_updates")).alias("avg_rating"))


def daily_update_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_update_counts(catalog.rating_updates(spark, root))


# Day is the UTC calendar date of the event time, computed from epoch seconds.
DAILY_UPDATE_COUNTS_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(epoch(updated_at) / 86400) AS INTEGER) AS day,
       count(*) AS n_updates, count(DISTINCT tconst) AS n_titles, avg(averageRating) AS avg_rating
FROM (SELECT DISTINCT * FROM rating_updates
      WHERE epoch(received_at) - epoch(updated_at) <= 48 * 3600)
GROUP BY 1
"""


# --- ratings quality ------------------------------------------------------------------


def orphan_ratings(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating rows whose title id matches no title record (NULL ids included).

    An anti join against the titles' distinct ids: the distinct collapses any
    repeated id before the shuffle, so a hot id costs one row per partition.
    """
    ids = titles.select("tconst").where(F.col("tconst").isNotNull()).distinct()
    return ratings.join(ids, on="tconst", how="left_anti").select("tconst", *RATING_VALUES)


def orphan_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    return orphan_ratings(catalog.titles(spark, root), catalog.ratings(spark, root))


ORPHAN_RATINGS_SQL = """
SELECT r.tconst, r.averageRating, r.numVotes FROM title_ratings r
WHERE NOT EXISTS (SELECT 1 FROM title_basics b WHERE b.tconst = r.tconst)
"""


def duplicate_rating_ids(ratings: DataFrame) -> DataFrame:
    """Title ids with two or more rating rows, with row and distinct-row counts."""
    return duplicate_keys(ratings.select("tconst", *RATING_VALUES), "tconst")


def duplicate_rating_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_rating_ids(catalog.ratings(spark, root))


DUPLICATE_RATING_IDS_SQL = """
SELECT tconst, sum(n) AS n_rows, count(*) AS n_distinct
FROM (SELECT tconst, averageRating, numVotes, count(*) AS n FROM title_ratings GROUP BY ALL)
GROUP BY tconst HAVING sum(n) >= 2
"""


# --- rating feed --------------------------------------------------------------------


def latest_updates(updates: DataFrame) -> DataFrame:
    """Per title, the winning update: latest ``updated_at``, then larger id.

    Redelivered copies are identical rows, so they cannot change the winner;
    ``received_at`` plays no part, so late updates count by event time.
    """
    return latest_per_key(updates, "tconst", UPDATE_ORDER, ["update_id", *RATING_VALUES, "updated_at"])


def rating_updates_latest(updates: DataFrame) -> DataFrame:
    """Current rating of each title from the feed, with its number of updates.

    Rows sharing an update id are copies, identical in every column, so a
    ``distinct`` over the needed columns leaves each update once; it is a hash
    aggregate on the whole row, which spreads even a hot title's updates over
    tasks. Counting the remaining rows per title then counts distinct ids.
    """
    cols = ["update_id", "tconst", *RATING_VALUES, "updated_at"]
    once = updates.select(*cols).distinct()
    return latest_per_key(
        once, "tconst", UPDATE_ORDER, ["update_id", *RATING_VALUES, "updated_at"], count_name="n_updates"
    )


def rating_updates_latest_job(spark: SparkSession, root: str) -> DataFrame:
    return rating_updates_latest(catalog.rating_updates(spark, root))


RATING_UPDATES_LATEST_SQL = """
SELECT tconst, update_id, averageRating, numVotes, updated_at, n_updates FROM (
  SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY updated_at DESC, update_id DESC) AS rn,
         count(DISTINCT update_id) OVER (PARTITION BY tconst) AS n_updates
  FROM rating_updates)
WHERE rn = 1
"""


def ratings_merge(ratings: DataFrame, updates: DataFrame) -> DataFrame:
    """The ratings table after upserting each updated title's winning update.

    Target rows of an updated title take the winner's values (duplicates stay
    duplicates), updated titles without a target row are added, and all other
    rows, NULL ids included, pass through. An update without a title id names
    no title and is ignored, so re-merging the same updates changes nothing.
    """
    titled = updates.where(F.col("tconst").isNotNull())
    winners = latest_updates(titled).select("tconst", *RATING_VALUES)
    return upsert(ratings.select("tconst", *RATING_VALUES), winners, "tconst", list(RATING_VALUES))


def rewrite_ratings(spark: SparkSession, ratings_path: str, updates: DataFrame, out_path: str) -> DataFrame:
    """Write the merged ratings table to ``out_path`` and return it as written.

    The merge reads the current table at ``ratings_path``, so the new version
    goes to a different, new folder (nothing is replaced); the caller then
    points readers at it. Merging the same updates into the new version
    again yields the same rows.
    """
    if out_path.rstrip("/") == ratings_path.rstrip("/"):
        raise ValueError("write the merged table to a new folder, not over the table being read")
    current = spark.read.parquet(ratings_path)
    ratings_merge(current, updates).write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def ratings_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the merged ratings as a new table version in the shared folder and return it."""
    version = f"{shared_folder(spark)}/ratings-{uuid.uuid4().hex}"
    return rewrite_ratings(spark, catalog.table_path(root, catalog.RATINGS), catalog.rating_updates(spark, root), version)


RATINGS_MERGE_SQL = """
WITH w AS (
  SELECT tconst, averageRating, numVotes FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY updated_at DESC, update_id DESC) AS rn
    FROM rating_updates WHERE tconst IS NOT NULL) WHERE rn = 1)
SELECT r.tconst, coalesce(w.averageRating, r.averageRating) AS averageRating,
       CASE WHEN w.tconst IS NULL THEN r.numVotes ELSE w.numVotes END AS numVotes
FROM title_ratings r LEFT JOIN w ON r.tconst = w.tconst
UNION ALL
SELECT w.tconst, w.averageRating, w.numVotes FROM w
WHERE NOT EXISTS (SELECT 1 FROM title_ratings r WHERE r.tconst = w.tconst)
"""


def rating_history(updates: DataFrame) -> DataFrame:
    """Each title's ratings with the period in which they held, from all its updates.

    A rating holds from ``valid_from`` until ``valid_to``, the title's next
    event time (NULL: still holds). Copies count once; of updates with the same
    event time the one with the larger id wins. The winners are found with a
    partial aggregate, so copies and ties fold before titles are brought together.
    Updates are put in order by title and UTC month, so the work of one task does
    not grow with a title's history; the last of a month ends where the title's
    next month with updates begins.
    """
    month = F.trunc(utc_date("updated_at"), "month")
    winner = F.max(F.struct("update_id", *RATING_VALUES)).alias("_w")
    moments = updates.groupBy("tconst", "updated_at").agg(winner).withColumn("_month", month)
    following = F.lead("updated_at").over(Window.partitionBy("tconst", "_month").orderBy("updated_at"))
    starts = updates.groupBy(F.col("tconst").alias("_title"), month.alias("_of")).agg(F.min("updated_at").alias("_start"))
    next_start = F.lead("_start").over(Window.partitionBy("_title").orderBy("_of"))
    months = starts.select("_title", "_of", next_start.alias("_next"))
    same_month = F.col("tconst").eqNullSafe(F.col("_title")) & F.col("_month").eqNullSafe(F.col("_of"))
    return moments.withColumn("_following", following).join(months, same_month).select(
        "tconst",
        F.col("updated_at").alias("valid_from"),
        F.coalesce("_following", "_next").alias("valid_to"),
        *(F.col(f"_w.{c}").alias(c) for c in RATING_VALUES),
    )


def rating_history_job(spark: SparkSession, root: str) -> DataFrame:
    return rating_history(catalog.rating_updates(spark, root))


RATING_HISTORY_SQL = """
SELECT tconst, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY tconst ORDER BY updated_at) AS valid_to,
       averageRating, numVotes
FROM (SELECT *, row_number() OVER (PARTITION BY tconst, updated_at ORDER BY update_id DESC) AS rn FROM rating_updates)
WHERE rn = 1
"""
