"""Ingest jobs for raw title TSV files: validation, loading and quarantine."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schema import TITLE_LINES_SCHEMA, TITLE_SCHEMA
from marquee.sources import catalog
from marquee.sources.lines import classify_lines, numbered_lines, parse_clean, read_title_tsv_exact, validate_lines


def ingest_title_files(
    spark: SparkSession, path: str | list[str], table_path: str, clean: bool = False, doubled: bool = False
) -> DataFrame:
    """Parse title TSV files and append them to a Parquet titles table.

    Returns the table as written. Appending never touches rows already in
    the table.
    """
    read_title_tsv_exact(spark, path, clean, doubled).write.mode("append").parquet(table_path)
    return spark.read.schema(TITLE_SCHEMA).parquet(table_path)


def quarantine_title_files_to(
    spark: SparkSession, path: str | list[str], titles_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Load well-formed lines into ``titles_path`` and malformed ones into ``quarantine_path``.

    The files are read and classified once; the classified lines are kept
    (memory and disk, recomputable from lineage) for the two appends, so the
    text is not parsed twice. Every data line lands in exactly one table.
    """
    classified = classify_lines(numbered_lines(spark, path)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        classified.where(~F.col("malformed")).select(*parse_clean(F.col("line"))).write.mode("append").parquet(
            titles_path
        )
        classified.where(F.col("malformed")).select("source_file", "line_no", "line").write.mode("append").parquet(
            quarantine_path
        )
    finally:
        classified.unpersist()
    quarantine_schema = TITLE_LINES_SCHEMA[1:]
    return (
        spark.read.schema(TITLE_SCHEMA).parquet(titles_path),
        spark.read.schema(quarantine_schema).parquet(quarantine_path),
    )


def title_tsv_validate(lines: DataFrame) -> DataFrame:
    """Per source file: line counts by kind and whether the header is right."""
    return validate_lines(lines)


def validate_title_files(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The same per-file check, reading the TSV files themselves."""
    return validate_lines(numbered_lines(spark, path))


def title_tsv_validate_job(spark: SparkSession, root: str) -> DataFrame:
    return title_tsv_validate(catalog.title_lines(spark, root))


# A data line is malformed unless it has nine tab-separated fields and each of
# fields 5 to 8 is \N or a plain 32-bit integer.
TITLE_TSV_VALIDATE_SQL = r"""
WITH l AS (
  SELECT source_file, line_no, line, string_split(line, chr(9)) AS f FROM title_lines
), c AS (
  SELECT *, line_no <> 1 AND line <> '' AS is_data,
         len(f) <> 9
         OR NOT list_bool_and([x = '\N' OR (regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL)
                               FOR x IN f[5:8]]) AS bad
  FROM l
)
SELECT source_file, count(*) AS n_lines,
       count(*) FILTER (WHERE line = '') AS n_empty,
       count(*) FILTER (WHERE is_data) AS n_data,
       count(*) FILTER (WHERE is_data AND bad) AS n_malformed,
       coalesce(bool_or(line_no = 1 AND line = 'tconst' || chr(9) || 'titleType' || chr(9) || 'primaryTitle'
                        || chr(9) || 'originalTitle' || chr(9) || 'isAdult' || chr(9) || 'startYear' || chr(9)
                        || 'endYear' || chr(9) || 'runtimeMinutes' || chr(9) || 'genres'), false) AS header_ok
FROM c GROUP BY source_file
"""
