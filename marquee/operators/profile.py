"""Table profiles: schema with row and column counts, and numeric summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_NAMES = ("count", "mean", "stddev", "min", "max")


def table_profile(df: DataFrame, counted: DataFrame | None = None) -> DataFrame:
    """One row per column: ordinal, column_name, data_type, n_columns, n_rows.

    The column list comes from the schema (metadata, not data); the row count
    is one aggregate over the table, or is taken from ``counted``, a one-row
    table with an ``n_rows`` column computed elsewhere.
    """
    fields = df.schema.fields
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("ordinal"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString().lower()).alias("data_type"),
            )
            for i, f in enumerate(fields)
        ]
    )
    if counted is None:
        counted = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.select(F.inline(entries), F.lit(len(fields)).alias("n_columns"), "n_rows").select(
        "ordinal", "column_name", "data_type", "n_columns", "n_rows"
    )


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Five rows (count, mean, stddev, min, max) with one double column per input.

    Like ``DataFrame.describe`` but typed: one pass computes every statistic,
    then a ``stack`` turns the single aggregate row into five.
    """
    aggs = []
    for c in columns:
        v = F.col(c)
        aggs += [
            F.count(v).cast("double").alias(f"{c}__count"),
            F.avg(v).cast("double").alias(f"{c}__mean"),
            F.stddev_samp(v).cast("double").alias(f"{c}__stddev"),
            F.min(v).cast("double").alias(f"{c}__min"),
            F.max(v).cast("double").alias(f"{c}__max"),
        ]
    one = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(s).alias("summary"),
                *[F.col(f"{c}__{s}").alias(c) for c in columns],
            )
            for s in SUMMARY_NAMES
        ]
    )
    return one.select(F.inline(rows))
