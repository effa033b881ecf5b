"""Streaming jobs over the rating update feed.

Results do not depend on arrival order, batch boundaries or restarts. Each
micro-batch is compared with what the table already holds for its event days,
so no state grows with the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.columns import utc_date
from marquee.plans.ratings import daily_update_counts, latest_updates, ratings_merge
from marquee.schema import RATING_UPDATES_SCHEMA
from marquee.streaming.changelog import ANY_AGE, changelog_writer



def updates_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rating updates arriving as Parquet files in ``folder``, as a stream."""
    r = spark.readStream.schema(RATING_UPDATES_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(folder)


def append_updates(batch: DataFrame, batch_id: int, table_path: str) -> None:
    """Add a micro-batch's updates to a Parquet table by batch and UTC event day, each update once.

    Copies of an update are equal in every column, so one batch's copies fold
    in a ``distinct``, and earlier ones are found among the stored updates of
    the same event days. A replayed batch overwrites its own folder.
    """
    new = batch.distinct().withColumn("day", utc_date("updated_at"))
    if batch_id:
        days = [r.day for r in new.select("day").distinct().collect()]
        stored = stored_updates(batch.sparkSession, table_path).where(F.col("day").isin(days) & (F.col("batch_id") < batch_id))
        new = new.join(stored.select("day", "update_id"), ["day", "update_id"], "left_anti")
    new.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{table_path}/batch_id={batch_id}")


def start_dedup(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each update once to a Parquet table (``append_updates``)."""
    base = table_path.rstrip("/")

    def append_new(batch: DataFrame, batch_id: int) -> None:
        append_updates(batch, batch_id, base)

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append_new)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def stored_updates(spark: SparkSession, table_path: str) -> DataFrame:
    """Stored updates with the batch that brought them and their event day."""
    schema = T.StructType([*RATING_UPDATES_SCHEMA.fields, T.StructField("batch_id", T.IntegerType()), T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(table_path)


def read_dedup(spark: SparkSession, table_path: str) -> DataFrame:
    return stored_updates(spark, table_path).select(*RATING_UPDATES_SCHEMA.names)


def read_per_day(spark: SparkSession, table_path: str) -> DataFrame:
    """Daily counts of the stored updates (day, n_updates, n_titles, avg_rating), without those over 48 hours late."""
    return daily_update_counts(read_dedup(spark, table_path))


def start_upsert(stream: DataFrame, log_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Record each micro-batch's winning update per title in a change log.

    Winners are reduced within the batch, and the table is read as the
    latest update per title over all batches, by event time. Taking a
    maximum is idempotent and order-free, so replays, restarts, late and
    redelivered updates all leave the same result.
    """
    write = changelog_writer(log_path)

    def reduce_and_write(batch: DataFrame, batch_id: int) -> None:
        write(latest_updates(batch), batch_id)

    w = stream.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(reduce_and_write)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


_UPDATE_COLUMNS = ["update_id", "tconst", "averageRating", "numVotes", "updated_at"]


def _winners_log(spark: SparkSession, log_path: str, snapshot: str | None) -> DataFrame:
    """Recorded winners with their batch ids, after ``snapshot`` if given."""
    log = spark.read.parquet(log_path).select(*_UPDATE_COLUMNS, "batch_id")
    if snapshot is None:
        return log
    snap = spark.read.parquet(snapshot).select(*_UPDATE_COLUMNS, "batch_id")
    through = snap.agg(F.max("batch_id")).first()[0]
    if through is not None:
        log = log.where(F.col("batch_id") > F.lit(through))
    return log.unionByName(snap)


def snapshot_upserts(spark: SparkSession, log_path: str, out: str, snapshot: str | None = None) -> DataFrame:
    """Write each title's winning update so far, with the last batch id covered, to a new folder.

    Reads given it as ``snapshot`` skip every batch it covers; nothing is removed.
    """
    rows = _winners_log(spark, log_path, snapshot)
    through = rows.agg(F.max("batch_id")).first()[0]
    winners = latest_updates(rows.drop("batch_id")).select(*_UPDATE_COLUMNS)
    winners.withColumn("batch_id", F.lit(through).cast("int")).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def read_upserted_ratings(
    spark: SparkSession, ratings: DataFrame, log_path: str, snapshot: str | None = None
) -> DataFrame:
    """The ratings table with every recorded winner merged in.

    ``snapshot`` (from ``snapshot_upserts``) stands in for the batches it covers.
    """
    return ratings_merge(ratings, _winners_log(spark, log_path, snapshot).drop("batch_id"))
