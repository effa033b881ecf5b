"""Nearest neighbours by cosine similarity over an inverted-file index.

The index is a set of cell centres fitted on a bounded sample. Every vector
belongs to the cell with the centre most like it, and is compared with those of
the cells that it ranks first. How many cells that takes depends on the data:
few where vectors form clusters, many where they point everywhere. So the
number is measured on the sample against a full comparison.

Vectors are packed into blocks by cell, and a block meets another only if one
of its vectors searches a cell there. A pair of blocks is a row, so the work of
a large cell spreads over tasks. Blocks grow with the table: their number stays
the same, and so does the number of times that a vector is sent to another
block. Equal vectors are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.join import materialize

BLOCK_SCHEMA = "width long, keys binary, cells array<int>, sizes array<int>, searched array<array<int>>, kind string, vectors binary"
BLOCKS, LARGEST_BLOCK = 12, 65_536


@dataclass(frozen=True)
class CellIndex:
    """Cell centres (unit rows) for the vectors of one length, and how many cells a vector searches."""

    centres: np.ndarray
    searched: int

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """The cells that each unit vector searches, its own first."""
        return np.argsort(-(vectors @ self.centres.T), axis=1, kind="stable")[:, : self.searched]


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; dividing by the greatest component first keeps squares in range."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_index(sample: np.ndarray, k: int, recall: float, rounds: int = 8, tried: int = 500) -> CellIndex:
    """Fit as many cells as the root of the sample's size, and measure the search on ``tried`` of its vectors.

    Enough cells are searched to reach ``recall`` of the ``k`` nearest
    neighbours within the sample. In the whole table neighbours are nearer, so
    the same number of cells finds at least as many. A sample of under a
    thousand vectors gives a single cell, which is a full comparison.
    """
    n = len(sample)
    if n < 1000:
        return CellIndex(np.zeros((1, sample.shape[1])), 1)
    rng = np.random.default_rng(7)
    centres = sample[rng.choice(n, int(n**0.5), replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
    cell = (sample @ centres.T).argmax(axis=1)
    asked = rng.choice(n, min(tried, n), replace=False)
    likeness = sample[asked] @ sample.T
    likeness[np.arange(len(asked)), asked] = -np.inf
    neighbours = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
    place = np.argsort(np.argsort(-(sample[asked] @ centres.T), axis=1, kind="stable"), axis=1)
    needed = np.take_along_axis(place, cell[neighbours], axis=1)
    return CellIndex(centres, int(np.quantile(needed, recall, method="higher")) + 1)


def usable(vector: Column | str) -> Column:
    """True for vectors with a direction: not null, not empty, all components finite, one of them not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    rows: DataFrame, key: str, vector: str, k: int = 10, sample_rows: int = 20_000, recall: float = 0.96, block: int = 4096
) -> DataFrame:
    """(``key``, neighbour, similarity): the ``k`` rows most similar to each row, found approximately.

    ``key`` must be a unique whole number. Rows whose vector has no direction
    (see ``usable``) take no part, and vectors of different length are never
    compared. ``similarity`` is the cosine of the stored vectors in double
    precision. About ``recall`` of the rows are right; all are where at most a
    thousand vectors of one length are given. ``sample_rows`` bounds what the
    index is fitted on. A block holds ``block`` vectors, or more in large tables.
    """
    plain = rows.where(usable(vector)).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
    same = Window.partitionBy("v").orderBy("id")
    few = plain.withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= k + 1)  # copies beyond are never needed
    groups = materialize(few.groupBy("v").agg(F.min("id").alias("first"), F.collect_list("id").alias("ids")))
    n = groups.count()
    size = max(block, min(LARGEST_BLOCK, -(-n // BLOCKS)))
    # ranges differ a little in length, so a block may hold more than its share
    packed = _blocks(groups, _indexes(groups, k, sample_rows, recall), max(1, -(-n // size)), size + size // 3)
    blocks = materialize(packed.withColumn("block", F.monotonically_increasing_id()))

    best = Window.partitionBy("first").orderBy(F.desc("similarity"), "id")
    found = _compare(blocks, k + 1).withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1)
    members = found.join(groups.select(F.col("first").alias("id"), "ids"), "id").select("first", "similarity", F.explode("ids").alias("id"))
    top = members.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1)
    answers = top.groupBy("first").agg(F.sort_array(F.collect_list(F.struct("nth", "id", "similarity"))).alias("top"))
    others = F.slice(F.filter("top", lambda t: t.id != F.col("own")), 1, k)
    lists = groups.select("first", "v").join(answers, "first")
    return (
        plain.withColumnRenamed("id", "own")
        .join(lists, "v")
        .select("own", F.explode(others).alias("other"))
        .select(F.col("own").alias(key), F.col("other.id").alias("neighbour"), F.col("other.similarity").alias("similarity"))
    )


def _indexes(groups: DataFrame, k: int, sample_rows: int, recall: float) -> dict[int, CellIndex]:
    """An index for each vector length in a sample of at most ``sample_rows`` distinct vectors."""
    share = sample_rows / max(1, groups.count())
    spread = F.pmod(F.xxhash64("first"), F.lit(1_000_003)) < 1_000_003 * share
    by_width: dict[int, list] = {}
    for (v,) in groups.where(spread).select("v").limit(sample_rows).collect():
        by_width.setdefault(len(v), []).append(v)
    return {width: fit_index(unit(np.array(vs)), k, recall) for width, vs in by_width.items()}


def _index(indexes: dict[int, CellIndex], width: int) -> CellIndex:
    """A length that the sample lacks is rare: all its vectors are in one cell."""
    return indexes.get(width) or CellIndex(np.zeros((1, width)), 1)


def _blocks(groups: DataFrame, indexes: dict[int, CellIndex], parts: int, size: int) -> DataFrame:
    """Vectors packed by length and cell, with the cells that they fill, and for each cell those that its vectors search."""

    def assign(batches: Iterator) -> Iterator:
        import pandas as pd

        for batch in batches:
            for width, part in batch.groupby(batch["v"].str.len()):
                cells = _index(indexes, width).ranked(unit(np.stack(part["v"])))[:, 0]
                yield pd.DataFrame({"width": width, "cell": cells, "first": part["first"], "v": part["v"]})

    def pack(batches: Iterator) -> Iterator:
        import pyarrow as pa

        waiting: list[tuple] = []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if waiting and (len(waiting) == size or waiting[0][0] != row[0]):
                    yield packed(waiting, pa)
                    waiting = []
                waiting.append(row)
        if waiting:
            yield packed(waiting, pa)

    def packed(rows: list[tuple], pa):
        width, vectors = rows[0][0], np.array([r[3] for r in rows])
        cells, starts, sizes = np.unique([r[1] for r in rows], return_index=True, return_counts=True)
        ranked = _index(indexes, width).ranked(unit(vectors))
        with np.errstate(over="ignore"):
            short = vectors.astype(np.float32)
        stored = short if (short == vectors).all() else vectors  # half the size, if nothing is lost
        block = {
            "width": width,
            "keys": np.array([r[2] for r in rows], np.int64).tobytes(),
            "cells": cells.tolist(),
            "sizes": sizes.tolist(),
            "searched": [np.unique(part).tolist() for part in np.split(ranked, starts[1:])],
            "kind": stored.dtype.str,
            "vectors": stored.tobytes(),
        }
        ints = pa.list_(pa.int32())
        types = (pa.int64(), pa.binary(), ints, ints, pa.list_(ints), pa.string(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(block.values(), types)], names=list(block))

    placed = groups.select("first", "v").mapInPandas(assign, "width long, cell int, first long, v array<double>")
    # the key comes last in the order, so that a large cell is dealt over several partitions
    ordered = placed.repartitionByRange(parts, "width", "cell", "first").sortWithinPartitions("width", "cell", "first")
    return ordered.mapInArrow(pack, BLOCK_SCHEMA)


def _compare(blocks: DataFrame, k: int) -> DataFrame:
    """(first, id, similarity): the ``k`` best for each vector in each block with a cell that its own cell searches."""

    def best(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            for row in batch.to_pylist():
                keys, others = (np.frombuffer(row[c], np.int64) for c in ("keys", "other_keys"))
                mine, theirs = (unpacked(row, side) for side in ("", "other_"))
                cells, end = np.repeat(row["other_cells"], row["other_sizes"]), 0
                for size, searched in zip(row["sizes"], row["searched"]):
                    start, end = end, end + size
                    # a vector's own block is compared in full, so that small cells have neighbours enough
                    near = np.flatnonzero(np.isin(cells, searched) | (row["block"] == row["other"]))
                    if not len(near):
                        continue
                    held, ids, take = theirs[near], others[near], min(k, len(near))
                    step = max(1, 2**21 // len(near))
                    for at in range(start, end, step):
                        part = slice(at, min(at + step, end))
                        likeness = mine[part] @ held.T
                        top = np.argpartition(-likeness, take - 1, axis=1)[:, :take]
                        found = (np.repeat(keys[part], take), ids[top].ravel(), np.take_along_axis(likeness, top, axis=1).ravel())
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["first", "id", "similarity"])

    def unpacked(row: dict, side: str) -> np.ndarray:
        return unit(np.frombuffer(row[f"{side}vectors"], row[f"{side}kind"]).astype(float).reshape(-1, row["width"]))

    asks = blocks.select("width", "block", F.explode(F.array_distinct(F.flatten("searched"))).alias("cell"))
    holds = blocks.select("width", F.col("block").alias("other"), F.explode("cells").alias("cell"))
    pairs = asks.join(holds, ["width", "cell"]).select("block", "other").distinct()
    held = ("keys", "cells", "sizes", "kind", "vectors")
    sides = pairs.join(blocks.select("block", "width", "searched", "keys", "sizes", "kind", "vectors"), "block").join(
        blocks.select(F.col("block").alias("other"), *(F.col(c).alias(f"other_{c}") for c in held)), "other"
    )
    # a pair is little data and much work: rows are dealt out one by one
    tasks = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sides.repartition(tasks).mapInArrow(best, "first long, id long, similarity double")
