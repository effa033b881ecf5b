"""Title counts and runtime figures per genres string, kept current while title records are replaced.

What is stored are signed numbers of titles per genres string and runtime: a
batch of delivered files takes the records it replaces out of their groups and
puts the new ones in. Counts, means and also the longest runtime follow from
the sums, so no group is ever computed from the titles again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.merge import latest_per_key
from marquee.schema import TITLE_SCHEMA
from marquee.streaming.titles import LINE_POSITION, store_deliveries

_GROUP = ["genres", "runtimeMinutes"]
_COUNTS_SCHEMA = "genres string, runtimeMinutes int, n long"


def runtime_counts(titles: DataFrame, sign: int = 1) -> DataFrame:
    """Titles per genres string and runtime, times ``sign``."""
    return titles.groupBy(*_GROUP).agg((F.count(F.lit(1)) * sign).alias("n"))


def figures_by_genres(counts: DataFrame) -> DataFrame:
    """(genres, n_titles, n_runtime, avg_length, longest) from signed counts; NULL is a group, empty groups are left out."""
    left = counts.groupBy(*_GROUP).agg(F.sum("n").alias("n")).where("n <> 0")
    timed = F.when(F.col("runtimeMinutes").isNotNull(), F.col("n"))
    total = F.sum(F.col("runtimeMinutes").cast("long") * F.col("n"))
    n_runtime = F.coalesce(F.sum(timed), F.lit(0))
    return left.groupBy("genres").agg(
        F.sum("n").alias("n_titles"),
        n_runtime.alias("n_runtime"),
        (total / F.nullif(n_runtime, F.lit(0))).alias("avg_length"),
        F.max("runtimeMinutes").alias("longest"),
    )


def _changes(titles: DataFrame, delivered: DataFrame, batch_id: int) -> DataFrame:
    """Signed counts of the records that a batch brings and of those they replace.

    A title's record is its last delivered line by file name and line number,
    whichever batch brought it, or all its rows of ``titles`` before the first.
    """
    touched = delivered.where(F.col("batch_id") == batch_id).select("tconst").distinct()
    lines = delivered.where(F.col("batch_id") <= batch_id).join(touched, "tconst", "left_semi")
    after = latest_per_key(lines, "tconst", LINE_POSITION, _GROUP)
    before = latest_per_key(lines.where(F.col("batch_id") < batch_id), "tconst", LINE_POSITION, _GROUP)
    given = titles.join(touched, "tconst", "left_semi").join(before.select("tconst"), "tconst", "left_anti")
    replaced = before.select(*_GROUP).unionByName(given.select(*_GROUP))
    return runtime_counts(after).unionByName(runtime_counts(replaced, -1))


def start_genres_figures(
    files: DataFrame, titles: DataFrame, folder: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Load arriving title files into ``folder`` and keep the figures of ``titles`` with these records current.

    ``titles`` is the table before any file, the same at every start. The first
    batch stores its counts as well; a replayed batch overwrites its own folders.
    """
    base = folder.rstrip("/")

    def renew(batch: DataFrame, batch_id: int) -> None:
        store_deliveries(batch, batch_id, base)
        delivered = _delivered(batch.sparkSession, base)
        counts = _changes(titles, delivered, batch_id)
        if batch_id == 0:
            counts = counts.unionByName(runtime_counts(titles))
        summed = counts.groupBy(*_GROUP).agg(F.sum("n").alias("n")).where("n <> 0")
        summed.write.mode("overwrite").parquet(f"{base}/counts/batch_id={batch_id}")

    w = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(renew)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def _delivered(spark: SparkSession, base: str) -> DataFrame:
    schema = "source_file string, line_no int, batch_id int, " + ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in TITLE_SCHEMA
    )
    return spark.read.schema(schema).parquet(f"{base}/titles")


def read_genres_figures(spark: SparkSession, folder: str) -> DataFrame:
    """The figures after every file that has arrived so far."""
    return figures_by_genres(spark.read.schema(_COUNTS_SCHEMA).parquet(f"{folder.rstrip('/')}/counts"))
