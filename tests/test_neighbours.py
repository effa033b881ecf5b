"""Nearest neighbours against a comparison of all vectors; small vectors are made up."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from marquee.operators import neighbours
from marquee.operators.neighbours import fit_index, nearest_neighbours, unit
from marquee.plans.vectors import nearest_vectors
from marquee.sources.catalog import read_table


def share_right(found, vectors: dict[int, list[float]], k: int) -> float:
    """Checks each row's similarity; returns the share of rows at least as near as the true k-th neighbour."""
    lists, right = {}, 0
    for own, other, likeness in found:
        lists.setdefault(own, {})[other] = likeness
    assert sum(map(len, lists.values())) == len(found)
    for width in {len(v) for v in vectors.values()}:
        ids = np.array([i for i, v in vectors.items() if len(v) == width])
        units = unit(np.array([vectors[i] for i in ids], float))
        at = {int(i): n for n, i in enumerate(ids)}
        for i in ids if len(ids) > 1 else []:
            likeness = units @ units[at[i]]
            others = lists.pop(int(i))
            assert len(others) == min(k, len(ids) - 1) and i not in others
            assert all(math.isclose(s, likeness[at[j]], abs_tol=1e-9) for j, s in others.items())
            likeness[at[i]] = -9
            right += sum(s >= np.sort(likeness)[-len(others)] - 1e-6 for s in others.values())
    assert not lists
    return right / max(1, len(found))


def test_table_of_embeddings_in_small_blocks(spark, data_dir):
    rows = read_table(spark, f"{data_dir}/sf0.1", "embeddings")
    vectors = {r.vec_id: r.embedding for r in rows.collect()}
    assert len(vectors) > 1000
    assert share_right([tuple(r) for r in nearest_vectors(rows).collect()], vectors, 10) >= 0.9


def test_clusters_need_few_comparisons(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16)) * 9
    points = centres[rng.integers(0, 40, 4000)] + rng.normal(size=(4000, 16))
    assert fit_index(unit(points), 5, 0.96).searched <= 8  # of 63 cells
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "id long, v array<double>")
    found = nearest_neighbours(rows, "id", "v", k=5, sample_rows=1500, block=50).collect()
    assert share_right([tuple(r) for r in found], dict(enumerate(points.tolist())), 5) >= 0.9


def test_copies_lengths_and_vectors_without_direction(spark):
    rng = random.Random(1)
    vectors = {i: [1.0, 2.0] for i in range(60)} | {i: [rng.gauss(0, 1), 1e30 * rng.random()] for i in range(60, 90)}
    vectors |= {100: [1.0] * 3, 101: [3.0, 0.0, -1.0], 102: [5.0]}  # two of one length, one alone
    odd = [(200, None), (201, []), (202, [0.0, 0.0]), (203, [1.0, None]), (204, [math.nan, 1.0]), (205, [math.inf, 1.0])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "id long, v array<float>")
    stored = {r.id: r.v for r in rows.where("id < 200").collect()}
    assert share_right([tuple(r) for r in nearest_neighbours(rows, "id", "v", k=4).collect()], stored, 4) == 1


def test_larger_tables_have_larger_blocks(spark, monkeypatch):
    """The number of blocks, and with it how often a vector is sent to others, doesn't grow with the table."""
    made, compare = [], neighbours._compare
    monkeypatch.setattr(neighbours, "_compare", lambda blocks, k: made.append(blocks.count()) or compare(blocks, k))
    for n in (1000, 4000):
        rows = spark.range(n).selectExpr("id", "array(cos(id), sin(id)) v").coalesce(1)
        assert nearest_neighbours(rows, "id", "v", k=2, block=20).count() == 2 * n
    assert made[1] <= made[0] + 8


@pytest.mark.parametrize("n", [0, 1])
def test_nothing_to_compare(spark, n):
    rows = spark.createDataFrame([(1, [1.0])][:n], "id long, v array<float>")
    assert nearest_neighbours(rows, "id", "v").collect() == []
