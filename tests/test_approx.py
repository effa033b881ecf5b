"""Approximate aggregates meet their stated error bounds on the tables."""

from __future__ import annotations

import bisect

from marquee.plans import catalog as cq
from marquee.sources import catalog
from tests.helpers import duck


def test_quartiles_within_one_percent_rank_error(spark, sf001):
    got = {r.genres: r for r in cq.runtime_quantiles_by_genres_job(spark, sf001).collect()}
    con = duck(sf001)
    values = {}
    for g, v in con.execute("SELECT genres, runtimeMinutes FROM title_basics WHERE runtimeMinutes IS NOT NULL").fetchall():
        values.setdefault(g, []).append(v)
    for g, row in got.items():
        vs = sorted(values.get(g, []))
        assert row.n_runtime == len(vs)
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            if not vs:
                assert v is None
                continue
            n = len(vs)
            below = bisect.bisect_left(vs, v)
            at_or_below = bisect.bisect_right(vs, v)
            assert v in vs
            assert below < (q + 0.01) * n and at_or_below >= (q - 0.01) * n, (g, q, v)


def test_distinct_titles_within_five_percent(spark, sf001):
    got = {r.genres: r for r in cq.approx_distinct_titles_by_genres_job(spark, sf001).collect()}
    con = duck(sf001)
    exact = {
        g: (n, d)
        for g, n, d in con.execute(
            "SELECT genres, count(*), count(DISTINCT tconst) FROM title_basics GROUP BY genres"
        ).fetchall()
    }
    assert set(got) == set(exact)
    for g, (n, d) in exact.items():
        assert got[g].n_rows == n
        assert got[g].n_titles >= 1
        assert abs(got[g].n_titles - d) <= 0.05 * d


def test_hot_group_quartiles(spark, sf001):
    """The largest group is handled by the mergeable sketch like any other."""
    titles = catalog.titles(spark, sf001)
    hot = titles.groupBy("genres").count().orderBy("count", ascending=False).first().genres
    row = [r for r in cq.runtime_quantiles_by_genres(titles).collect() if r.genres == hot][0]
    assert row.p25 <= row.p50 <= row.p75


def test_distinct_sketch_on_groups_of_every_small_size(spark):
    """Groups of 1 to 300 distinct ids (made up for the test), each id repeated."""
    from pyspark.sql import functions as F

    from marquee.operators.aggregate import approx_distinct_by

    ids = spark.range(1, 301).withColumnRenamed("id", "size")
    rows = ids.select("size", F.explode(F.sequence(F.lit(1), F.col("size"))).alias("i")).select(
        F.col("size").cast("string").alias("g"), F.format_string("tt%08d", (F.col("i") * 7919) % 100003).alias("tconst")
    )
    rows = rows.union(rows)  # every id twice
    got = approx_distinct_by(rows, "g", "tconst", "n_titles", "n_rows").collect()
    for r in got:
        exact = int(r.g)
        assert r.n_rows == 2 * exact
        assert abs(r.n_titles - exact) <= 0.05 * exact, (exact, r.n_titles)


def test_quartile_sketch_rank_error_on_random_groups(spark):
    """Random runtimes in groups of varied sizes, one holding a third of the rows (made up)."""
    import random

    from marquee.operators.aggregate import quantiles_by

    rnd = random.Random(11)
    rows = []
    for g in range(40):
        size = 20000 if g == 0 else rnd.randint(1, 800)
        rows += [(f"g{g}", rnd.choice([None, rnd.randint(0, 400), rnd.randint(0, 60000)])) for _ in range(size)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = quantiles_by(df, "g", "v", (0.25, 0.5, 0.75), ("p25", "p50", "p75"), count_name="n").collect()
    values = {}
    for g, v in rows:
        if v is not None:
            values.setdefault(g, []).append(v)
    for r in got:
        vs = sorted(values.get(r.g, []))
        assert r.n == len(vs)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            if not vs:
                assert v is None
                continue
            n = len(vs)
            assert v in vs
            assert bisect.bisect_left(vs, v) < (q + 0.01) * n and bisect.bisect_right(vs, v) >= (q - 0.01) * n
