"""Alerts for titles whose vote count jumps, kept current over the rating update feed.

An update is a jump if it has more than twice the votes of the title's update
before it, at most a day earlier. A title's first jump raises an alert, jumps
of the next 24 hours belong to it, and the first jump after those raises the
next one. Redelivered updates count once, and those that arrived over 48 hours
late not at all.

Alerts depend only on what happened before them. So each micro-batch is added
to the stored updates, and alerts are written anew from the day before its
earliest update on. While the feed arrives in order these are a few days,
whatever the length of its history; older updates cost more and are still
counted. Arrival order, batch borders and restarts make no difference.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.columns import utc_date
from marquee.streaming.rating_feed import append_updates, stored_updates

_DAY_US = 24 * 3600 * 1_000_000
_CHAIN_SCHEMA = "tconst string, at long, n_jumps long, peak_votes long"
_ALERT_SCHEMA = "tconst string, alert_at timestamp, n_jumps long, peak_votes long"
_LOG_SCHEMA = f"{_ALERT_SCHEMA}, from_day date, batch_id int"


def vote_jumps(updates: DataFrame, growth: int = 2, late_hours: int = 48) -> DataFrame:
    """(tconst, at, update_id, votes) of updates with over ``growth`` times the votes of a day before; ``at`` in microseconds.

    The update before is looked up within one title and day, to which the
    title's last update of the day before is added, so that no task has to
    order the whole history of a title.
    """
    late = F.col("received_at") > F.col("updated_at") + F.expr(f"INTERVAL {late_hours} HOURS")
    this = F.struct(F.unix_micros("updated_at").alias("at"), "update_id", F.col("numVotes").alias("votes"))
    once = updates.where(~late).select("tconst", utc_date("updated_at").alias("day"), this.alias("u")).distinct()
    last = once.groupBy("tconst", "day").agg(F.max("u").alias("u"))
    known = once.withColumn("before", F.lit(False)).unionByName(
        last.select("tconst", F.date_add("day", 1).alias("day"), "u", F.lit(True).alias("before"))
    )
    previous = F.lag("u").over(Window.partitionBy("tconst", "day").orderBy("u"))
    grown = (F.col("u.votes") > growth * F.col("p.votes")) & (F.col("u.at") - F.col("p.at") <= _DAY_US)
    return known.withColumn("p", previous).where(~F.col("before") & grown).select("tconst", "u.*")


def _chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Alerts of jumps sorted by title and time; a row without votes is an alert that is stored already."""
    title, start, n, peak = None, None, 0, 0
    for rows in batches:
        done = []
        for tconst, at, votes in zip(rows["tconst"], rows["at"], rows["votes"]):
            if tconst == title and at - start <= _DAY_US:
                if n:
                    n, peak = n + 1, max(peak, int(votes))
                continue
            if n:
                done.append((title, start, n, peak))
            title, start = tconst, at
            n, peak = (0, 0) if votes < 0 else (1, int(votes))
        yield pd.DataFrame(done, columns=["tconst", "at", "n_jumps", "peak_votes"])
    if n:
        yield pd.DataFrame([(title, start, n, peak)], columns=["tconst", "at", "n_jumps", "peak_votes"])


def burst_alerts(jumps: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """(tconst, alert_at, n_jumps, peak_votes) of the jumps that follow the ``stored`` alerts.

    Sorted rows pass through the tasks once, and a task remembers one alert at a time.
    """
    rows = jumps.select("tconst", "at", "update_id", "votes")
    if stored is not None:
        none = F.lit(-1).cast("long")
        rows = rows.unionByName(
            stored.select("tconst", F.unix_micros("alert_at").alias("at"), none.alias("update_id"), none.alias("votes"))
        )
    ordered = rows.repartition("tconst").sortWithinPartitions("tconst", "at", "update_id")
    found = ordered.select("tconst", "at", "votes").mapInPandas(_chain, _CHAIN_SCHEMA)
    return found.select("tconst", F.timestamp_micros("at").alias("alert_at"), "n_jumps", "peak_votes")


def start_burst_alerts(stream: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep alerts current in ``folder`` while updates arrive; a replayed batch overwrites its own folders."""
    base = folder.rstrip("/")

    def renew(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = batch.agg(F.min(utc_date("updated_at"))).first()[0]
        if first is None:
            return
        append_updates(batch, batch_id, f"{base}/updates")
        from_day = first - dt.timedelta(days=1)
        # the day before is needed for comparison, not for alerts of its own
        updates = stored_updates(spark, f"{base}/updates").where(
            (F.col("batch_id") <= batch_id) & (F.col("day") >= from_day - dt.timedelta(days=1))
        )
        jumps = vote_jumps(updates).where(utc_date(F.timestamp_micros("at")) >= F.lit(from_day))
        stored = None
        if batch_id:
            stored = _current(spark, base, batch_id).where(
                utc_date("alert_at") == F.lit(from_day - dt.timedelta(days=1))
            )
        mark = spark.createDataFrame([(None, None, None, None)], _ALERT_SCHEMA)
        alerts = burst_alerts(jumps, stored).unionByName(mark).withColumn("from_day", F.lit(from_day))
        alerts.write.mode("overwrite").parquet(f"{base}/alerts/batch_id={batch_id}")

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(renew)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def _current(spark: SparkSession, base: str, before_batch: int | None = None) -> DataFrame:
    """Alerts that no later batch has written anew. Each batch leaves one row without a title, with its first day."""
    log = spark.read.schema(_LOG_SCHEMA).parquet(f"{base}/alerts")
    if before_batch is not None:
        log = log.where(F.col("batch_id") < before_batch)
    later = Window.orderBy("batch_id").rowsBetween(1, Window.unboundedFollowing)  # one row per batch
    until = log.where(F.col("tconst").isNull()).select("batch_id", F.min("from_day").over(later).alias("until"))
    valid = F.col("until").isNull() | (utc_date("alert_at") < F.col("until"))
    return log.where(F.col("tconst").isNotNull()).join(until, "batch_id").where(valid)


def read_burst_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """(tconst, alert_at, n_jumps, peak_votes): every alert of the updates that have arrived so far."""
    return _current(spark, folder.rstrip("/")).select("tconst", "alert_at", "n_jumps", "peak_votes")
