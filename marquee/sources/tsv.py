"""Typed readers for tab-separated title files with a header line.

Two readings are offered:

* ``read_title_tsv(..., clean=False)`` is Spark's CSV reader with its default
  quoting and no missing-value marker, the way the catalog's files are
  usually loaded: ``\\N`` stays text in string columns, a field that opens
  with a double quote is unquoted (an unclosed quote swallows the rest of
  the line), short rows are padded with NULL, extra fields are dropped and
  an integer field that is not a plain 32-bit integer becomes NULL.
* ``read_title_tsv(..., clean=True)`` also treats ``\\N`` as NULL in every
  column and double quotes as plain characters.

The header line of each file is skipped; empty lines are skipped. Files are
split and read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.schema import TITLE_SCHEMA

MISSING = "\\N"


def title_tsv_options(clean: bool = False, mode: str = "PERMISSIVE") -> dict[str, str]:
    """Reader options; ``mode`` is Spark's parse mode (PERMISSIVE, DROPMALFORMED, FAILFAST)."""
    opts = {"sep": "\t", "header": "true", "mode": mode}
    if clean:
        opts.update({"nullValue": MISSING, "quote": ""})
    return opts


def read_title_tsv(
    spark: SparkSession,
    path: str | list[str],
    clean: bool = False,
    recursive: bool = True,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """Parse title TSV files into the nine-column titles table.

    ``recursive`` reads files in sub-folders too, without turning folder
    names into partition columns. ``mode`` other than PERMISSIVE drops or
    rejects rows whose fields do not parse, instead of setting them NULL; use
    it with ``clean=True``, since otherwise every ``\\N`` in an integer
    column counts as unparsable.
    """
    reader = spark.read.schema(TITLE_SCHEMA).options(**title_tsv_options(clean, mode))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.csv(path)
