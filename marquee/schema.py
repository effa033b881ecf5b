"""Schemas of the catalog tables.

The title schema is the nine-column layout of the catalog's tab-separated
title files; every column is nullable because the files are read leniently.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column names of a title record, in file order.
TITLE_COLUMNS = (
    "tconst",
    "titleType",
    "primaryTitle",
    "originalTitle",
    "isAdult",
    "startYear",
    "endYear",
    "runtimeMinutes",
    "genres",
)

# The four integer columns of a title record.
TITLE_INT_COLUMNS = ("isAdult", "startYear", "endYear", "runtimeMinutes")

TITLE_SCHEMA = T.StructType(
    [
        T.StructField(
            name,
            T.IntegerType() if name in TITLE_INT_COLUMNS else T.StringType(),
            True,
        )
        for name in TITLE_COLUMNS
    ]
)

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("tconst", T.StringType(), True),
        T.StructField("averageRating", T.DoubleType(), True),
        T.StructField("numVotes", T.LongType(), True),
    ]
)

RATING_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType(), True),
        T.StructField("tconst", T.StringType(), True),
        T.StructField("averageRating", T.DoubleType(), True),
        T.StructField("numVotes", T.LongType(), True),
        T.StructField("updated_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

TITLE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# The header line a title file starts with: the column names joined by tabs.
TITLE_HEADER = "\t".join(TITLE_COLUMNS)
