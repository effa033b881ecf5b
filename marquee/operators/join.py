"""Joins whose broadcast side is bounded by a measured size.

A side is broadcast only after it is materialized and counted and its
estimated size (rows times default row width) is under a bound; above the
bound the join is left to a shuffle join, where adaptive execution splits
skewed partitions.
"""

from __future__ import annotations

import tempfile
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UNITS = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}


def session_broadcast_limit(spark) -> int:
    """The session's broadcast threshold in bytes (0 when broadcasting is off).

    Read from ``spark.sql.autoBroadcastJoinThreshold`` (default 10 MB), so
    explicit broadcasts follow the same limit Spark applies on its own.
    """
    text = str(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")).strip().lower()
    number = text.rstrip("bkmg")
    unit = text[len(number):] or "b"
    value = int(float(number) * _UNITS.get(unit, 1))
    return max(0, value)


def _width(dt: T.DataType) -> int:
    """Default byte width of a value, as Spark's planner estimates it."""
    if isinstance(dt, T.StructType):
        return sum(_width(f.dataType) for f in dt.fields)
    if isinstance(dt, (T.ArrayType, T.MapType, T.BinaryType)):
        return 100
    if isinstance(dt, T.StringType):
        return 20
    if isinstance(dt, (T.LongType, T.DoubleType, T.TimestampType, T.TimestampNTZType)):
        return 8
    if isinstance(dt, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    if isinstance(dt, T.DecimalType):
        return 8 if dt.precision <= 18 else 16
    return 8


def estimated_bytes(df: DataFrame, rows: int) -> int:
    """Rows times the schema's default row width (a string counts 20 bytes)."""
    return rows * max(1, _width(df.schema))


def shared_folder(spark) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``), which all executors share.

    A local session without one gets a temporary folder; on a cluster a
    missing setting is an error, because executors have no common local disk.
    Spark keeps checkpoint files until they are deleted, or cleans them up
    itself with ``spark.cleaner.referenceTracking.cleanCheckpoints``.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-shared-"))
    return sc.getCheckpointDir().rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate to the session's checkpoint folder and cut its lineage.

    Later reads (a count, a broadcast, the other side of a join) then see the
    same rows and do not compute the plan again.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_broadcast(
    small: DataFrame, max_bytes: int | None = None, materialize_first: bool = True
) -> DataFrame:
    """``small`` marked for broadcast if its estimated size is at most ``max_bytes``.

    ``max_bytes`` defaults to the session's broadcast threshold. The side is
    materialized first, so counting it and then broadcasting it does not run
    its plan twice. The size is its row count times the schema's default row
    width. Above the bound it is returned as is and joins by shuffle.
    ``materialize_first=False`` keeps the side inside the caller's query (the
    count then runs separately), for sides whose values must come from the
    same query execution as the other side.
    """
    limit = session_broadcast_limit(small.sparkSession) if max_bytes is None else max_bytes
    if materialize_first:
        small = materialize(small)
    if limit <= 0:
        return small
    n = small.count()
    return F.broadcast(small) if estimated_bytes(small, n) <= limit else small


def attach_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    max_broadcast_bytes: int | None = None,
) -> DataFrame:
    """Every row of ``df`` with aggregates over its group appended.

    This is the two-pass form of an unordered window aggregate: a partial hash
    aggregate reduces the groups first, then the small table of group values is
    joined back on the keys with NULL-safe equality, so the NULL group keeps its
    values. Unlike a window, no task has to buffer a whole group, which matters
    when one key holds a large share of the rows.
    """
    renamed = {k: f"_g_{i}" for i, k in enumerate(keys)}
    grouped = df.groupBy(*keys).agg(*aggregates)
    for k, alias in renamed.items():
        grouped = grouped.withColumnRenamed(k, alias)
    side = bounded_broadcast(grouped, max_broadcast_bytes)
    cond = None
    for k, alias in renamed.items():
        c = df[k].eqNullSafe(side[alias])
        cond = c if cond is None else cond & c
    return df.join(side, on=cond, how="left").drop(*renamed.values())
