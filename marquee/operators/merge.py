"""Latest-wins selection and upsert of keyed rows.

The winner per key is an aggregate with a map-side phase, so a hot key is
reduced before it moves. The upsert is a left outer join plus an anti join,
both of which adaptive execution can split when a key is skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.join import estimated_bytes, materialize, session_broadcast_limit


def latest_per_key(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    values: Sequence[str],
    count_name: str | None = None,
) -> DataFrame:
    """One row per ``key`` with ``values`` of the row that is largest in ``order``.

    ``order`` is compared lexicographically, larger wins; it must make the
    winner unique up to identical rows. The winner is taken with ``max`` over a
    struct whose leading fields are the order columns, so the aggregate has a
    map-side phase. With ``count_name`` the number of rows per key is added.
    """
    fields = list(order) + [v for v in values if v not in order]
    aggs = [F.max(F.struct(*[F.col(c) for c in fields])).alias("_w")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    grouped = df.groupBy(key).agg(*aggs)
    out = [key] + [F.col(f"_w.{v}").alias(v) for v in values]
    if count_name:
        out.append(count_name)
    return grouped.select(*out)


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: str,
    values: Sequence[str],
    max_broadcast_bytes: int | None = None,
) -> DataFrame:
    """``target`` with ``values`` replaced from ``changes`` where keys match.

    ``changes`` must hold at most one row per key. Every target row is kept
    (duplicates stay duplicates, NULL keys pass through), matched rows take the
    change's values, and changes without a target row become new rows. The
    operation is idempotent: applying the same changes twice equals once.

    Planned as a left outer join of the target with the changes, whose skewed
    partitions adaptive execution can split (a full outer join cannot be
    split), plus an anti join of the changes against the target's distinct
    keys, where a hot key collapses to one row per partition before it moves.
    Both joins read ``changes``, so it is materialized once (a checkpoint in
    the session's checkpoint folder) rather than computed twice. When its
    estimated size is at most ``max_broadcast_bytes`` (default: the session's
    broadcast threshold) no target data moves at all: the changes are
    broadcast into the left join, and the changed keys already present in
    the target are found by probing a broadcast of the change keys.
    """
    changes = materialize(changes)
    c = changes.select(
        F.col(key).alias("_ck"),
        *[F.col(v).alias(f"_c_{v}") for v in values],
    )
    limit = session_broadcast_limit(target.sparkSession) if max_broadcast_bytes is None else max_broadcast_bytes
    small = limit > 0 and estimated_bytes(c, changes.count()) <= limit
    if small:
        c = F.broadcast(c)
    hit = F.col("_ck").isNotNull()
    matched = target.join(c, on=target[key] == c["_ck"], how="left")
    kept = matched.select(
        *[
            F.when(hit, F.col(f"_c_{name}")).otherwise(target[name]).alias(name) if name in values else target[name]
            for name in target.columns
        ]
    )
    target_keys = target.select(F.col(key).alias("_tk")).where(F.col("_tk").isNotNull())
    if small:
        # only the changed keys matter: find those present in the target by
        # probing a broadcast of the change keys, so no target key moves
        change_keys = F.broadcast(changes.select(F.col(key).alias("_ck2")).where(F.col("_ck2").isNotNull()))
        present = target_keys.join(change_keys, target_keys["_tk"] == change_keys["_ck2"], "left_semi").distinct()
        added = changes.join(F.broadcast(present), changes[key] == present["_tk"], "left_anti")
    else:
        added = changes.join(target_keys.distinct(), changes[key] == F.col("_tk"), "left_anti")
    padded = [
        F.col(n) if n in changes.columns else F.lit(None).cast(target.schema[n].dataType).alias(n)
        for n in target.columns
    ]
    return kept.unionByName(added.select(*padded))
