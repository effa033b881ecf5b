"""Fold stored rating updates into ratings snapshots, one calendar month at a time.

The snapshots of several months share one table. It holds each rating once for
every state that it was in, with the months between which that state held, so
a month adds the ratings that it changes and not another copy of all of them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import utc_date
from marquee.plans.ratings import RATING_VALUES, UPDATE_ORDER

_STATE = [*UPDATE_ORDER, *RATING_VALUES]
FOLD_SCHEMA = "fold_month date, n_updates long, n_inserted long, n_changed long, n_rows long, snapshot string, follows string"


def fold_months(spark: SparkSession, ratings: DataFrame, updates: DataFrame, folder: str) -> DataFrame:
    """Fold each month of ``updates`` that is not folded in full yet, oldest first, and return all folds.

    ``ratings`` is the table before the first fold. Months are UTC months of
    ``received_at``. When a folded month has received more updates since, it
    and the months after it are folded again, into new snapshots; the old ones
    stay on disk and no longer count.
    A snapshot keeps with each rating the update it came from, so an update
    that arrives late never replaces a newer one. All months that are due are
    folded in one pass over the table. They count from the moment their rows
    are appended to ``{folder}/fold-log``, after their snapshots are complete:
    a restart repeats an unfinished pass and skips what was folded before.
    """
    base = folder.rstrip("/")
    log = f"{base}/fold-log"
    spark.createDataFrame([], FOLD_SCHEMA).write.mode("append").parquet(log)  # so that there is a table to read
    rows = spark.read.schema(FOLD_SCHEMA).parquet(log).collect()
    done = {(r.fold_month, r.n_updates, r.follows): r.snapshot for r in rows}
    dated = updates.withColumn("fold_month", F.trunc(utc_date("received_at"), "month"))
    counted = dated.select("fold_month", "update_id").distinct().groupBy("fold_month").agg(F.count("*").alias("n"))
    months = sorted((r.fold_month, r.n) for r in counted.collect())
    current: list[str] = []
    while len(current) < len(months) and (key := (*months[len(current)], current[-1] if current else None)) in done:
        current.append(done[key])
    due = months[len(current) :]
    if due:
        before = read_snapshot(spark, current[-1]) if current else _first_snapshot(ratings, updates)
        table = f"{base}/ratings-{uuid.uuid4().hex}"
        _states(before, dated.where(F.col("fold_month") >= F.lit(due[0][0]))).write.parquet(table)
        sizes = spark.read.parquet(table).groupBy("since", "until", "change").agg(F.count("*").alias("n")).collect()
        folds = []
        for month, n_updates in due:
            inserted, changed = (sum(s.n for s in sizes if (s.since, s.change) == (month, c)) for c in ("added", "changed"))
            n_rows = sum(s.n for s in sizes if (s.since or month) <= month and (s.until is None or s.until > month))
            follows = current[-1] if current else None
            current.append(f"{table}/{month}")
            folds.append((month, n_updates, inserted, changed, n_rows, current[-1], follows))
        spark.createDataFrame(folds, FOLD_SCHEMA).coalesce(1).write.mode("append").parquet(log)
    return spark.read.schema(FOLD_SCHEMA).parquet(log).where(F.col("snapshot").isin(current)).drop("follows")


def read_snapshot(spark: SparkSession, snapshot: str) -> DataFrame:
    """A snapshot's ratings, each with the update that it came from (null: none).

    ``snapshot`` is the name that ``fold_months`` gives: a table's folder and a month.
    """
    table, month = snapshot.rsplit("/", 1)
    at, since, until = F.lit(dt.date.fromisoformat(month)), F.col("since"), F.col("until")
    held = (since.isNull() | (since <= at)) & (until.isNull() | (until > at))
    return spark.read.parquet(table).where(held).drop("since", "until", "change")


def _first_snapshot(ratings: DataFrame, updates: DataFrame) -> DataFrame:
    source = [F.lit(None).cast(updates.schema[c].dataType).alias(c) for c in UPDATE_ORDER]
    return ratings.select("tconst", *[F.col(c).cast(updates.schema[c].dataType).alias(c) for c in RATING_VALUES], *source)


def _states(before: DataFrame, updates: DataFrame) -> DataFrame:
    """The ratings of ``before`` and of new titles, one row for each state that they are in.

    A state holds from the month ``since`` (null: from before the updates) up
    to the month ``until`` (null: it is the newest). ``change`` tells whether
    it ``added`` the title's rating or ``changed`` its values.
    """
    monthly = updates.where("tconst is not null").groupBy("tconst", "fold_month").agg(F.max(F.struct(*_STATE)).alias("state"))
    earlier = Window.partitionBy("tconst").orderBy("fold_month").rowsBetween(Window.unboundedPreceding, -1)
    newer = monthly.withColumn("best", F.max("state").over(earlier)).where("best is null or state > best")
    step = F.struct(F.col("fold_month").alias("since"), "state")
    steps = newer.groupBy("tconst").agg(F.sort_array(F.collect_list(step)).alias("steps"))

    own = F.struct(*_STATE)  # nulls sort first, so that any update is newer than a rating that came from none
    first = F.array(F.struct(F.lit(None).cast("date").alias("since"), own.alias("state")))
    later = F.filter("steps", lambda s: s["state"] > own)
    kept = before.join(steps, "tconst", "left").select("tconst", F.when(F.col("steps").isNull(), first).otherwise(F.concat(first, later)).alias("steps"))
    added = steps.join(before.select("tconst").where("tconst is not null").distinct(), "tconst", "left_anti")

    rows = kept.unionByName(added).select("tconst", "steps", F.posexplode("steps").alias("i", "step"))
    was, until = F.get("steps", F.col("i") - 1), F.get("steps", F.col("i") + 1)["since"]
    values = [F.struct(*[s["state"][c].alias(c) for c in RATING_VALUES]) for s in (was, F.col("step"))]
    change = F.when(F.col("step.since").isNull(), None).when(was.isNull(), "added").when(values[0] != values[1], "changed")
    return rows.select("tconst", *[f"step.state.{c}" for c in _STATE], "step.since", until.alias("until"), change.alias("change"))
