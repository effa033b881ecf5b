"""Idempotent per-batch change log for stateful streaming results."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"

#: Reader option ``maxFileAge``: files moved in keep old times, and none may be skipped for its age.
ANY_AGE = "36500d"


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=N``.

    Overwriting that one folder makes a replay of batch N after a failure
    produce the same table as a single run.
    """
    base = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/{BATCH_COLUMN}={batch_id}")

    return write


def start_changelog(
    result: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str = "update",
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start writing a streaming result's changed rows to a change log."""
    w = result.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    w = w.foreachBatch(changelog_writer(path))
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def _latest(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    latest = rows.groupBy(*keys).agg(F.max(F.struct(F.col(BATCH_COLUMN), *[F.col(v) for v in values])).alias("_l"))
    return latest.select(*keys, F.col(f"_l.{BATCH_COLUMN}").alias(BATCH_COLUMN), *[F.col(f"_l.{v}").alias(v) for v in values])


def read_latest(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    values: Sequence[str],
    snapshot: str | None = None,
) -> DataFrame:
    """The current table: per key, the values written by the latest batch.

    NULL keys form their own group. A partial aggregate takes the maximum of
    (batch_id, values) per key, so hot keys are reduced before the shuffle.
    With ``snapshot`` (written by ``snapshot_changelog``) only the batches
    after it are read from the log, pruned by the ``batch_id`` folders, so the
    read no longer grows with the stream's whole history.
    """
    log = spark.read.parquet(path)
    cols = [*keys, BATCH_COLUMN, *values]
    if snapshot is not None:
        snap = spark.read.parquet(snapshot)
        through = snap.agg(F.max(BATCH_COLUMN)).first()[0]
        if through is not None:
            log = log.where(F.col(BATCH_COLUMN) > F.lit(through))
        log = log.select(*cols).unionByName(snap.select(*cols))
    return _latest(log.select(*cols), keys, values).drop(BATCH_COLUMN)


def snapshot_changelog(
    spark: SparkSession, path: str, keys: Sequence[str], values: Sequence[str], out: str, snapshot: str | None = None
) -> DataFrame:
    """Write the current table, tagged with the batch ids it covers, to a new folder ``out``.

    Later reads pass ``out`` as ``snapshot`` and skip every batch it covers;
    a snapshot can itself start from an earlier one. Nothing is removed.
    """
    log = spark.read.parquet(path)
    cols = [*keys, BATCH_COLUMN, *values]
    if snapshot is not None:
        snap = spark.read.parquet(snapshot)
        through = snap.agg(F.max(BATCH_COLUMN)).first()[0]
        if through is not None:
            log = log.where(F.col(BATCH_COLUMN) > F.lit(through))
        log = log.select(*cols).unionByName(snap.select(*cols))
    _latest(log.select(*cols), keys, values).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
