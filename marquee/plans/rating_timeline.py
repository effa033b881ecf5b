"""Jobs that follow each title's ratings through time.

A few titles receive a large share of all updates. So updates are put in order
by title and day or month, never by title alone, and what passes from one
period to the next comes from a small table with a row for each of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import utc_date
from marquee.operators.join import materialize
from marquee.plans.ratings import rating_history
from marquee.sources import catalog


def rating_as_known(updates: DataFrame) -> DataFrame:
    """For each update, its title's rating as known when it arrived, and whether it replaced that.

    Updates arrive in the order of ``received_at``, then ``update_id``; copies
    count once. Known is the earlier arrival with the latest ``updated_at``,
    then the larger id; without one the known columns are NULL. An update
    replaces what is older by the same order, so late ones change nothing.
    """
    feed = updates.dropDuplicates(["update_id"]).select(
        "update_id",
        "tconst",
        "received_at",
        utc_date("received_at").alias("_day"),
        F.struct("updated_at", "update_id", "averageRating", "numVotes").alias("_event"),
    )
    feed = materialize(feed)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    arrived = before.partitionBy("tconst", "_day").orderBy("received_at", "update_id")
    days = feed.groupBy(F.col("tconst").alias("_title"), F.col("_day").alias("_of")).agg(F.max("_event").alias("_latest"))
    earlier = days.select("_title", "_of", F.max("_latest").over(before.partitionBy("_title").orderBy("_of")).alias("_earlier"))
    same_day = F.col("tconst").eqNullSafe(F.col("_title")) & F.col("_day").eqNullSafe(F.col("_of"))
    known = F.greatest("_today", "_earlier")
    return (
        feed.withColumn("_today", F.max("_event").over(arrived))
        .join(earlier, same_day)
        .withColumn("_known", known)
        .select(
            "update_id",
            "tconst",
            "received_at",
            F.col("_known.averageRating").alias("known_rating"),
            F.col("_known.numVotes").alias("known_votes"),
            F.col("_known.updated_at").alias("known_since"),
            (F.col("_known").isNull() | (F.col("_event") > F.col("_known"))).alias("replaces"),
        )
    )


def rating_as_known_job(spark: SparkSession, root: str) -> DataFrame:
    """``rating_as_known`` of the update feed under ``root``."""
    return rating_as_known(catalog.rating_updates(spark, root))


RATING_AS_KNOWN_SQL = """
WITH arrived AS (
  SELECT *, max({'at': updated_at, 'id': update_id, 'rating': averageRating, 'votes': numVotes}) OVER (
           PARTITION BY tconst ORDER BY received_at, update_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known
  FROM (SELECT DISTINCT * FROM rating_updates))
SELECT update_id, tconst, received_at, known.rating AS known_rating, known.votes AS known_votes, known.at AS known_since,
       known IS NULL OR updated_at > known.at OR (updated_at = known.at AND update_id > known.id) AS replaces
FROM arrived
"""


def rating_turning_points(updates: DataFrame) -> DataFrame:
    """Peaks and troughs of each title's ratings: tconst, from_time, to_time, kind and averageRating.

    Equal ratings in a row form a level. A level above both levels beside it
    is a peak and one below both a trough; the first and last are neither.
    """
    history = rating_history(updates).select("tconst", "valid_from", "averageRating", F.trunc(utc_date("valid_from"), "month").alias("_month"))
    rated = _with_neighbour(materialize(history), F.lag, F.struct("averageRating"), "_before")
    before, rating = F.col("_before.averageRating"), F.col("averageRating")
    levels = materialize(rated.where(~rating.eqNullSafe(before)))  # the first rows of levels
    beside = _with_neighbour(levels, F.lead, F.struct("averageRating", "valid_from"), "_after")
    after = F.col("_after.averageRating")
    kind = F.when((rating > before) & (rating > after), "peak").when((rating < before) & (rating < after), "trough")
    return beside.select(
        "tconst", F.col("valid_from").alias("from_time"), F.col("_after.valid_from").alias("to_time"), kind.alias("kind"), "averageRating"
    ).where(F.col("kind").isNotNull())


def _with_neighbour(rows: DataFrame, shift, value: Column, name: str) -> DataFrame:
    """``rows`` with the ``value`` of the title's row before (``F.lag``) or after (``F.lead``) each, across months."""
    within = shift(value).over(Window.partitionBy("tconst", "_month").orderBy("valid_from"))
    nearest = (F.max_by if shift is F.lag else F.min_by)(value, "valid_from")
    months = rows.groupBy(F.col("tconst").alias("_title"), F.col("_month").alias("_of")).agg(nearest.alias("_edge"))
    months = months.select("_title", "_of", shift("_edge").over(Window.partitionBy("_title").orderBy("_of")).alias("_beyond"))
    same_month = F.col("tconst").eqNullSafe(F.col("_title")) & F.col("_month").eqNullSafe(F.col("_of"))
    joined = rows.withColumn("_within", within).join(months, same_month)
    return joined.withColumn(name, F.coalesce("_within", "_beyond")).drop("_title", "_of", "_within", "_beyond")


def rating_turning_points_job(spark: SparkSession, root: str) -> DataFrame:
    """``rating_turning_points`` of the update feed under ``root``."""
    return rating_turning_points(catalog.rating_updates(spark, root))


RATING_TURNING_POINTS_SQL = """
WITH moments AS (
  SELECT tconst, updated_at, averageRating FROM rating_updates
  QUALIFY row_number() OVER (PARTITION BY tconst, updated_at ORDER BY update_id DESC) = 1),
levels AS (
  SELECT * FROM moments
  QUALIFY averageRating IS DISTINCT FROM lag(averageRating) OVER (PARTITION BY tconst ORDER BY updated_at)),
beside AS (
  SELECT tconst, updated_at AS from_time, lead(updated_at) OVER w AS to_time, averageRating,
         lag(averageRating) OVER w AS before, lead(averageRating) OVER w AS after
  FROM levels WINDOW w AS (PARTITION BY tconst ORDER BY updated_at))
SELECT tconst, from_time, to_time, CASE WHEN averageRating > before THEN 'peak' ELSE 'trough' END AS kind, averageRating
FROM beside WHERE (averageRating > before AND averageRating > after) OR (averageRating < before AND averageRating < after)
"""
