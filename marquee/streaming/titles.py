"""Streaming jobs over title records: continuous ingest and group aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.merge import latest_per_key
from marquee.schema import TITLE_LINES_SCHEMA, TITLE_SCHEMA
from marquee.sources.lines import classify_lines, numbered_lines, parse_clean, read_title_tsv_exact
from marquee.streaming.changelog import ANY_AGE, read_latest, start_changelog


def title_files_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Paths of title TSV files landing in ``folder``, each once, as a stream.

    Files must appear atomically (written elsewhere, then moved in).
    """
    schema = "path string, modificationTime timestamp, length long, content binary"  # only the path is read
    r = spark.readStream.format("binaryFile").schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.load(folder).select("path")


def start_title_ingest(
    files: DataFrame, table_path: str, checkpoint: str, clean: bool = False, available_now: bool = True
) -> StreamingQuery:
    """Parse arriving files like the batch ingest and append them to a Parquet titles table.

    The checkpoint records which files were taken, and a replayed batch
    overwrites its own folder, so a restart neither skips nor repeats a file.
    """
    base = table_path.rstrip("/")

    def ingest(batch: DataFrame, batch_id: int) -> None:
        paths = [r.path for r in batch.collect()]  # names of new files, not their contents
        if paths:
            titles = read_title_tsv_exact(batch.sparkSession, paths, clean=clean)
            titles.write.mode("overwrite").parquet(f"{base}/batch_id={batch_id}")

    w = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def read_ingested_titles(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of a streamed titles table."""
    return spark.read.schema(TITLE_SCHEMA).parquet(table_path).select(*TITLE_SCHEMA.names)


#: A delivered line's place: of a title's lines, the last one by file name and line number counts.
LINE_POSITION = ["source_file", "line_no"]


def store_deliveries(files: DataFrame, batch_id: int, folder: str) -> None:
    """Store the title records of a batch of files in ``{folder}/titles`` and their bad lines in ``{folder}/bad``.

    A line is bad if it is malformed or names no title. Of a title's lines in
    one batch the last one by file name and line number is stored. A replayed
    batch overwrites its own folders.
    """
    paths = [r.path for r in files.collect()]  # names of new files, not their contents
    if not paths:
        return
    lines = classify_lines(numbered_lines(files.sparkSession, paths))
    parsed = lines.select(*LINE_POSITION, "line", "malformed", *parse_clean(F.col("line")))
    bad = F.col("malformed") | F.col("tconst").isNull()
    last = latest_per_key(parsed.where(~bad), "tconst", LINE_POSITION, [*LINE_POSITION, *TITLE_SCHEMA.names[1:]])
    last.write.mode("overwrite").parquet(f"{folder}/titles/batch_id={batch_id}")
    parsed.where(bad).select(*LINE_POSITION, "line").write.mode("overwrite").parquet(f"{folder}/bad/batch_id={batch_id}")


def start_title_deliveries(files: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store the records and bad lines of arriving title files (``store_deliveries``)."""
    base = folder.rstrip("/")

    def load(batch: DataFrame, batch_id: int) -> None:
        store_deliveries(batch, batch_id, base)

    w = files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(load)
    w = w.trigger(availableNow=True) if available_now else w
    return w.start()


def read_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(source_file, line_no, line) of the lines that ``start_title_deliveries`` set aside."""
    return spark.read.schema(TITLE_LINES_SCHEMA[1:]).parquet(f"{folder.rstrip('/')}/bad")


def refresh_titles(titles: DataFrame, folder: str, out_path: str) -> DataFrame:
    """Write ``titles`` with every delivered title's rows replaced by its last record, as a new table version.

    Titles that were not delivered keep all their rows. Refreshing the new
    version again changes nothing, so each version can start from the one before.
    """
    spark = titles.sparkSession
    delivered = spark.read.parquet(f"{folder.rstrip('/')}/titles")
    last = latest_per_key(delivered, "tconst", LINE_POSITION, TITLE_SCHEMA.names[1:])
    kept = titles.select(*TITLE_SCHEMA.names).join(last.select("tconst"), "tconst", "left_anti")
    kept.unionByName(last).write.mode("errorifexists").parquet(out_path)
    return spark.read.schema(TITLE_SCHEMA).parquet(out_path)


def titles_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Title records arriving as Parquet files in ``folder``, as a stream."""
    r = spark.readStream.schema(TITLE_SCHEMA).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(folder)


def count_by_stream(stream: DataFrame, key: str) -> DataFrame:
    """Running row count per ``key`` (NULL is a group) as a streaming aggregate."""
    return stream.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def avg_runtime_by_genres_stream(stream: DataFrame) -> DataFrame:
    """Running count of known runtimes and their mean per genres string."""
    return stream.groupBy("genres").agg(
        F.count("runtimeMinutes").alias("n_runtime"), F.avg("runtimeMinutes").alias("avg_length")
    )


def start_group_counts(result: DataFrame, log_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep a streaming group aggregate current in a change log (update mode)."""
    return start_changelog(result, log_path, checkpoint, output_mode="update", available_now=available_now)


def read_group_table(
    spark: SparkSession, log_path: str, key: str, values: list[str], snapshot: str | None = None
) -> DataFrame:
    """The current per-group table kept by ``start_group_counts``.

    ``snapshot`` (from ``changelog.snapshot_changelog``) skips the batches it covers.
    """
    return read_latest(spark, log_path, [key], values, snapshot=snapshot)
