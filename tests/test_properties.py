"""Operators against plain-Python brute force on random small tables.

Rows are generated for the test: few distinct keys (so groups repeat), NULL
keys and values, exact duplicate rows and ties.
"""

from __future__ import annotations

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.operators.join import attach_group_aggregates
from marquee.operators.merge import latest_per_key, upsert
from marquee.operators.topk import first_per_group

SETTINGS = settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))

keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "B", "a "]))
small_ints = st.one_of(st.none(), st.integers(min_value=-3, max_value=5))
names = st.one_of(st.none(), st.sampled_from(["x", "y", "z"]))

rows_kvn = st.lists(st.tuples(keys, small_ints, names), min_size=0, max_size=25)


def _asc_nulls_first(v):
    return (0,) if v is None else (1, v)


@SETTINGS
@given(rows=rows_kvn)
def test_first_per_group_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, v int, n string")
    order = [F.col("v").desc_nulls_last(), F.col("n").asc_nulls_first()]
    got = sorted((tuple(r) for r in first_per_group(df, ["k"], order).collect()), key=repr)
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r[0]].append(r)
    expected = []
    for k, rs in groups.items():
        best = min(rs, key=lambda r: ((1,) if r[1] is None else (0, -r[1]), _asc_nulls_first(r[2])))
        expected.append(best)
    assert got == sorted(expected, key=repr)


@SETTINGS
@given(rows=rows_kvn, broadcast=st.booleans())
def test_group_mean_joined_back_matches_brute_force(spark, rows, broadcast):
    df = spark.createDataFrame(rows, "k string, v int, n string")
    limit = 1 << 20 if broadcast else 0  # 0 forces the shuffle join
    joined = attach_group_aggregates(df, ["k"], [F.avg("v").alias("m")], max_broadcast_bytes=limit)
    got = sorted((tuple(r) for r in joined.collect()), key=repr)
    sums = collections.defaultdict(list)
    for k, v, _ in rows:
        if v is not None:
            sums[k].append(v)
    expected = [(k, v, n, (sum(sums[k]) / len(sums[k])) if sums[k] else None) for k, v, n in rows]
    assert len(got) == len(expected)
    for a, b in zip(got, sorted(expected, key=repr)):
        assert a[:3] == b[:3]
        assert (a[3] is None and b[3] is None) or abs(a[3] - b[3]) < 1e-9


base_time = dt.datetime(2026, 1, 1)
updates = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=12),
        st.sampled_from(["a", "b", "c"]),
        st.integers(min_value=0, max_value=3),
    ),
    min_size=0,
    max_size=20,
)


def _update_rows(raw):
    # one update id always carries the same values, as redeliveries do
    by_id = {}
    for uid, k, t in raw:
        by_id.setdefault(uid, (uid, k, float(uid % 7) + 0.5, uid * 10, base_time + dt.timedelta(hours=t)))
    return [by_id[uid] for uid, _, _ in raw]


@SETTINGS
@given(raw=updates)
def test_latest_per_key_matches_brute_force(spark, raw):
    rows = _update_rows(raw)
    df = spark.createDataFrame(rows, "update_id bigint, tconst string, averageRating double, numVotes bigint, updated_at timestamp")
    got = {r.tconst: tuple(r)[1:] for r in latest_per_key(
        df.distinct(), "tconst", ["updated_at", "update_id"], ["update_id", "averageRating"], count_name="n"
    ).collect()}
    expected = {}
    for k in {r[1] for r in rows}:
        rs = [r for r in rows if r[1] == k]
        w = max(rs, key=lambda r: (r[4], r[0]))
        expected[k] = (w[0], w[2], len({r[0] for r in rs}))
    assert got == expected


targets = st.lists(st.tuples(st.one_of(st.none(), st.sampled_from(["a", "b", "d"])), st.integers(0, 9)), max_size=12)
changes_st = st.dictionaries(st.one_of(st.none(), st.sampled_from(["a", "b", "c"])), st.integers(10, 19), max_size=3)


@SETTINGS
@given(target=targets, changes=changes_st, broadcast=st.booleans())
def test_upsert_matches_brute_force_and_is_idempotent(spark, target, changes, broadcast):
    t = spark.createDataFrame(target, "k string, v int")
    c = spark.createDataFrame(list(changes.items()), "k string, v int")
    limit = 10_000 if broadcast else 0
    once = upsert(t, c, "k", ["v"], max_broadcast_bytes=limit)
    got = collections.Counter(tuple(r) for r in once.collect())
    present = {k for k, _ in target if k is not None}
    expected = collections.Counter(
        [(k, changes[k]) if k is not None and k in changes else (k, v) for k, v in target]
        + [(k, v) for k, v in changes.items() if k is None or k not in present]
    )
    assert got == expected
    twice = collections.Counter(tuple(r) for r in upsert(once, c, "k", ["v"], max_broadcast_bytes=limit).collect())
    non_null_expected = collections.Counter({r: n for r, n in expected.items() if r[0] is not None})
    assert collections.Counter({r: n for r, n in twice.items() if r[0] is not None}) == non_null_expected


file_sets = st.lists(
    st.lists(st.one_of(st.just(""), st.text(alphabet="ab\t\"\\N 1", min_size=1, max_size=40)), min_size=1, max_size=400),
    min_size=1,
    max_size=3,
)


feed_rows = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=30),  # update id
        st.sampled_from(["a", "b", "c", "d"]),
        st.integers(min_value=0, max_value=96),  # event hour offset
        st.integers(min_value=0, max_value=80),  # arrival delay in hours
    ),
    min_size=1,
    max_size=30,
)


@settings(max_examples=5, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(raw=feed_rows, seed=st.integers(0, 1000), phases=st.integers(1, 3))
def test_feed_streams_match_brute_force_in_any_order(spark, tmp_path_factory, raw, seed, phases):
    import random

    from marquee.schema import RATING_UPDATES_SCHEMA
    from marquee.streaming import rating_feed

    by_id = {}
    for uid, k, h, late in raw:
        ev = base_time + dt.timedelta(hours=h)
        by_id.setdefault(uid, (uid, k, float(uid % 9) + 1.0, uid, ev, ev + dt.timedelta(hours=late)))
    rows = [by_id[uid] for uid, _, _, _ in raw]  # copies of an id are identical
    random.Random(seed).shuffle(rows)
    root = tmp_path_factory.mktemp("feed")
    watched = str(root / "in")
    size = (len(rows) + phases - 1) // phases
    for p in range(phases):
        part = rows[p * size:(p + 1) * size]
        if part:
            spark.createDataFrame(part, RATING_UPDATES_SCHEMA).coalesce(1).write.mode("append").parquet(watched)
        s = rating_feed.updates_stream(spark, watched, 1)
        rating_feed.start_dedup(s, str(root / "dedup"), str(root / "ck1")).awaitTermination()
    got = sorted(tuple(r) for r in rating_feed.read_dedup(spark, str(root / "dedup")).collect())
    assert got == sorted(set(rows))
    counted = [r for r in set(rows) if r[5] - r[4] <= dt.timedelta(hours=48)]
    expected = {}
    for r in counted:
        expected.setdefault(r[4].date(), []).append(r)
    daily = {r.day: (r.n_updates, r.n_titles, r.avg_rating) for r in rating_feed.read_per_day(spark, str(root / "dedup")).collect()}
    assert set(daily) == set(expected)
    for day, rs in expected.items():
        n, titles, avg = daily[day]
        assert (n, titles) == (len(rs), len({r[1] for r in rs}))
        assert abs(avg - sum(r[2] for r in rs) / len(rs)) < 1e-9


@SETTINGS
@given(rows=rows_kvn, broadcast=st.booleans())
def test_top_value_per_group_equals_window_winner(spark, rows, broadcast):
    from marquee.operators.topk import top_value_per_group

    df = spark.createDataFrame(rows, "k string, v int, n string")
    ties = [F.col("n").asc_nulls_first()]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    if not broadcast:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = sorted((tuple(r) for r in top_value_per_group(df, ["k"], "v", ties).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    order = [F.col("v").desc_nulls_last(), *ties]
    expected = sorted((tuple(r) for r in first_per_group(df, ["k"], order).collect()), key=repr)
    assert got == expected


raw_lines = st.lists(
    st.one_of(
        st.just(""),
        st.lists(st.sampled_from(["", "\\N", "7", "-12", "92.5", " 3", "no", "x\"y", "2147483648"]), min_size=1, max_size=11).map("\t".join),
    ),
    min_size=1,
    max_size=30,
)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), small_ints, names), max_size=25))
def test_duplicate_keys_match_brute_force(spark, rows):
    from marquee.operators.aggregate import duplicate_keys

    df = spark.createDataFrame(rows, "k string, v int, n string")
    got = {r.k: (r.n_rows, r.n_distinct) for r in duplicate_keys(df, "k").collect()}
    expected = {}
    for k in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == k]
        if len(mine) >= 2:
            expected[k] = (len(mine), len(set(mine)))
    assert got == expected
