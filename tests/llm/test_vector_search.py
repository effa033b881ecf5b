"""Exact search against a comparison of every query with every row; all vectors are made up."""

from __future__ import annotations

import math
import random

import pytest

from marquee.llm.vector_search import blocks, exact_top_k, from_cutoff, meet

ROWS = "vec_id long, embedding array<float>, score int, query int"  # columns that the search uses as well


def expected(rows, k, every):
    held = {}
    for vec_id, vector in rows:
        if vec_id is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            held[vec_id] = max(held.get(vec_id, []), [math.floor(64 * x) for x in vector])
    found = set()
    for q in (q for q in held if q % every == 0):
        others = {i: sum(a * b for a, b in zip(held[q], v)) for i, v in held.items() if i != q and len(v) == len(held[q])}
        scores = sorted((-max(-(2**63), min(2**63 - 1, score)), i) for i, score in others.items())
        found |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return found


def check(spark, rows, k=3, every=5, block=64):
    df = spark.createDataFrame([(*row, 0, 0) for row in rows], ROWS)
    result = exact_top_k(df, k, every, block).collect()
    assert len(result) == len(set(map(tuple, result)))
    assert {tuple(r) for r in result} == expected(df.select("vec_id", "embedding").collect(), k, every)


@pytest.mark.parametrize("spread", [0.02, 1.0, 2.0**22, 2.0**40])
def test_search_equals_comparison_of_all_rows(spark, spread):
    """Coarse vectors have many ties; with great ones, scores outgrow doubles and longs."""
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, spread) for _ in range(6)]) for i in rng.sample(range(10_000), 500)]
    check(spark, rows)


def test_copies_odd_rows_and_lengths(spark):
    rng = random.Random(4)
    rows = [(i, [0.5, 0.25, -1.0, 2.0]) for i in range(300)]  # copies, queries among them
    rows += [(i, [float(rng.randint(-1, 1)) for _ in range(4)]) for i in range(300, 400)]
    rows += [(400, None), (405, [1.0, None, 0.0, 0.0]), (410, [math.nan] * 4), (415, [math.inf] * 4), (None, [9.0] * 4)]
    rows += [(420, []), (421, []), (425, [1.0]), (430, [0.0] * 9), (431, [1.0] * 9), (435, [3.0] * 4), (435, [3.0] * 4), (435, [4.0] * 4)]
    check(spark, rows)


def test_empty_table(spark):
    check(spark, [])


def test_queries_reach_the_blocks_without_the_driver(spark):
    """Repeated for every block of entries, the queries outgrow what a broadcast may hold."""
    rows = spark.createDataFrame([(i, [i % 7, i % 3], 0, 0) for i in range(90)], "id long, vector array<long>, score long, entry long")
    met = meet(blocks(rows, 10), blocks(rows.select("id", "vector"), 10), from_cutoff)
    plan = met._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert met.count() == sum(a % 7 * (b % 7) + a % 3 * (b % 3) > 0 or b == 0 for a in range(90) for b in range(90))
