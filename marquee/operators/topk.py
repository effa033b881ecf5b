"""Top-k rows and one winner per group.

``top_k`` is a sort followed by a limit, which Catalyst plans as
``TakeOrderedAndProject``: each task keeps its k best rows and only those are
merged. ``first_per_group`` is ``row_number() = 1`` over a window, which Catalyst
plans with a partial ``WindowGroupLimit`` before the shuffle, so at most one row
per group and input partition crosses the network however skewed the groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.join import bounded_broadcast


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    return df.orderBy(*order).limit(k)


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each group under ``order`` (NULL keys form a group)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_value_per_group(df: DataFrame, keys: Sequence[str], value: str, ties: Sequence[Column]) -> DataFrame:
    """Per group, the row with the largest ``value`` (NULL last), ties by ``ties``.

    Same answer as ``first_per_group`` with ``value`` descending first, but
    planned hash-first: a hash aggregate finds each group's largest value, a
    semi join (broadcast when the group table is small) keeps only the rows
    holding it, and only those candidates are ranked. Most rows are never
    sorted; a group whose rows all tie (or are all NULL) is ranked like
    before, with its partial group limit before the shuffle.
    """
    renamed = {k: f"_k{i}" for i, k in enumerate(keys)}
    best = df.groupBy(*keys).agg(F.max(value).alias("_best"))
    for k, alias in renamed.items():
        best = best.withColumnRenamed(k, alias)
    side = bounded_broadcast(best)
    cond = df[value].eqNullSafe(side["_best"])
    for k, alias in renamed.items():
        cond = cond & df[k].eqNullSafe(side[alias])
    candidates = df.join(side, on=cond, how="left_semi")
    return first_per_group(candidates, keys, [F.col(value).desc_nulls_last(), *ties])
