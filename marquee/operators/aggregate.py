"""Grouped aggregates.

All of them are hash aggregates with a partial (map-side) phase, so a hot key
such as one genres string holding a large share of the rows is reduced to one
row per input partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.join import bounded_broadcast


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "count") -> DataFrame:
    """Rows per group; NULL is a group of its own."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias(name))


def numeric_stats_by(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    names: Sequence[str] = ("n", "mean", "stddev", "min", "max"),
) -> DataFrame:
    """Non-NULL count, mean, sample deviation, minimum and maximum per group."""
    v = F.col(value)
    n, mean, sd, lo, hi = names
    return df.groupBy(*_keys(keys)).agg(
        F.count(v).alias(n),
        F.avg(v).alias(mean),
        F.stddev_samp(v).alias(sd),
        F.min(v).alias(lo),
        F.max(v).alias(hi),
    )


def mean_by(df: DataFrame, keys: str | Sequence[str], value: str, name: str, count_name: str | None = None) -> DataFrame:
    """Mean of the non-NULL values per group, optionally with their number."""
    aggs: list[Column] = []
    if count_name:
        aggs.append(F.count(value).alias(count_name))
    aggs.append(F.avg(value).alias(name))
    return df.groupBy(*_keys(keys)).agg(*aggs)


def quantiles_by(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    probabilities: Sequence[float],
    names: Sequence[str],
    count_name: str,
) -> DataFrame:
    """Non-NULL count and quantiles per group: the smallest value that covers each share of the group.

    Rows are first counted by group and value, so what is put in order per group
    are its different values, few for whole numbers such as runtimes.
    """
    group = _keys(keys)
    counts = df.groupBy(*group, value).agg(F.count(value).alias("_n"))
    whole = Window.partitionBy(*group)
    up_to = whole.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_rank", F.sum("_n").over(up_to)).withColumn("_all", F.sum("_n").over(whole))
    return ranked.groupBy(*group).agg(
        F.sum("_n").alias(count_name),
        *[F.min(F.when(F.col("_rank") >= F.col("_all") * p, F.col(value))).alias(n) for p, n in zip(probabilities, names)],
    )


def approx_distinct_by(
    df: DataFrame,
    keys: str | Sequence[str],
    value: str,
    name: str,
    count_name: str,
    lg_config_k: int = 14,
) -> DataFrame:
    """Exact row count and an HLL sketch estimate of distinct ``value`` per group.

    The DataSketches HLL sketch keeps exact coupon lists while a group is
    small and switches to 2^lg_config_k registers when it grows (relative
    standard error about 1.04 / sqrt(2^lg_config_k), 0.8% at the default),
    so small groups are counted exactly and large ones in bounded memory.
    Sketches merge across partitions, so the aggregate has a map-side phase.
    With many groups, raise ``spark.sql.objectHashAggregate.sortBased.fallbackThreshold``
    (default 128 groups per task), above which Spark sorts the rows instead.
    """
    return df.groupBy(*_keys(keys)).agg(
        F.count(F.lit(1)).alias(count_name),
        F.hll_sketch_estimate(F.hll_sketch_agg(value, lg_config_k)).alias(name),
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys found in two or more rows: key, n_rows, n_distinct (distinct whole rows).

    Distinct rows compare all columns with NULL equal to NULL, as grouping
    does. Keys alone are counted first; whole rows move only for those that
    repeat, unless these are too many to broadcast. A hot key's distinct
    records spread over tasks, as they are grouped by the whole row.
    """
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where("_n >= 2").select(F.col(key).alias("_key"))
    rows = df.join(bounded_broadcast(repeated), df[key].eqNullSafe(F.col("_key")), "left_semi")
    records = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return records.groupBy(key).agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
