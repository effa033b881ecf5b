"""Exact duplicates: equal texts grouped by a 128-bit content hash and their bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import store, without


def content_hash(text: Column) -> Column:
    """128-bit hash of a text's UTF-8 bytes."""
    return F.unhex(F.md5(text.cast("binary")))


def exact_groups(
    docs: DataFrame,
    keep: str = "min",
    normalize: Callable[[Column], Column] | None = None,
    hash_text: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Documents are equal when their ``normalize``d texts (null: empty) are byte
    for byte equal; ``keep_id`` is the smallest or largest ("min", "max")
    ``doc_id`` among them. Grouping by hash and text together compares the
    bytes within each hash value, and partial aggregation folds copies before
    the shuffle, so a large group of copies never meets in one task. The
    documents then find their group by hash alone; only where one hash has
    several texts, the texts take part in the join as well.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    text = normalize(text) if normalize else text
    rows = docs.select("doc_id", text.alias("text")).withColumn("hash", hash_text(F.col("text")))
    pick = F.max if keep == "max" else F.min
    groups = store(
        rows.groupBy("hash", "text")
        .agg(pick("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("hash", "keep_id", "group_size", F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")),
        "text-groups",
    )
    collided = store(groups.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "collisions")
    if collided.isEmpty():
        found = rows.select("doc_id", "hash").join(groups, "hash")
    else:
        sha = F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")
        clear = rows.select("doc_id", "hash").join(groups.join(collided, "hash", "left_anti"), "hash")
        mixed = rows.join(collided, "hash", "left_semi").select("doc_id", "hash", sha)
        found = clear.unionByName(mixed.join(groups, ["hash", "text_sha256"]))
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame, keep: str = "min") -> DataFrame:
    """``docs`` with one document of each group of equal texts."""
    return without(docs, exact_groups(docs, keep).where("not kept"))
