"""The ratings table, brought up to date with every batch of the rating update feed.

Each micro-batch writes the next version of the table from the one before. A
row keeps the event time and id of the update it shows, so that an update that
arrives after a newer one of its title changes nothing. Reading the table is
reading its newest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.merge import latest_per_key, upsert
from marquee.plans.ratings import RATING_VALUES, UPDATE_ORDER

_SCHEMA = "tconst string, averageRating double, numVotes long, updated_at timestamp, update_id long"
#: Versions that stay: the newest, and the one before for a replayed batch and for readers that have it open.
_KEPT = 2


def _apply(table: DataFrame, updates: DataFrame) -> DataFrame:
    """``table`` with the rows of updated titles showing their latest update, be it a new or a known one."""
    columns = ["tconst", *RATING_VALUES, *UPDATE_ORDER]
    new = latest_per_key(updates.where(F.col("tconst").isNotNull()), "tconst", UPDATE_ORDER, columns[1:])
    known = table.where(F.col("updated_at").isNotNull()).join(new.select("tconst"), "tconst", "left_semi")
    winners = latest_per_key(new.select(*columns).unionByName(known.select(*columns)), "tconst", UPDATE_ORDER, columns[1:])
    return upsert(table, winners, "tconst", columns[1:])


def _versions(spark: SparkSession, base: str) -> list[int]:
    """Numbers of the completely written versions, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base}/version=*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found)


def _read(spark: SparkSession, base: str, version: int) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(f"{base}/version={version}")


def start_ratings_table(
    stream: DataFrame, ratings: DataFrame, folder: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Apply arriving updates to ``ratings``, the table before any update, in versions under ``folder``.

    A replayed batch starts from the version before it and overwrites its own.
    Versions that this call wrote are deleted once two newer ones exist.
    """
    base = folder.rstrip("/")
    written: list[int] = []

    def renew(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = [v for v in _versions(spark, base) if v < batch_id]
        if before:
            table = _read(spark, base, before[-1])
        else:
            table = ratings.select("tconst", *RATING_VALUES, *[F.lit(None).cast(t).alias(c) for c, t in zip(UPDATE_ORDER, ("timestamp", "long"))])
        _apply(table, batch).write.mode("overwrite").parquet(f"{base}/version={batch_id}")
        written.append(batch_id)
        while len(written) > _KEPT:
            old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base}/version={written.pop(0)}")
            old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(renew)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def read_ratings_table(spark: SparkSession, ratings: DataFrame, folder: str) -> DataFrame:
    """(tconst, averageRating, numVotes) after the updates so far; ``ratings`` itself before the first."""
    versions = _versions(spark, folder.rstrip("/"))
    newest = _read(spark, folder.rstrip("/"), versions[-1]) if versions else ratings
    return newest.select("tconst", *RATING_VALUES)
