"""Streaming jobs: final results equal the batch answers across stops and restarts.

Inputs are made up for the test and delivered to the watched folder in phases;
each phase runs the stream to completion and stops it.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from marquee.plans import catalog as cq
from marquee.plans import ratings as rq
from marquee.schema import RATING_UPDATES_SCHEMA, RATINGS_SCHEMA, TITLE_HEADER, TITLE_SCHEMA
from marquee.streaming import rating_feed
from marquee.streaming import titles as ts
from tests.helpers import assert_same_rows

TITLES = [
    (f"t{i}", "movie", f"T{i}", f"T{i}", i % 3 if i % 7 else None, 1990 + i % 5, None,
     None if i % 4 == 0 else i % 50, [None, "Drama", "drama", "Drama ", "\\N", "Comedy,Drama"][i % 6])
    for i in range(120)
] + [("t1", "movie", "T1", "T1", 1, 1991, None, 1, "drama")] * 3


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _phased(spark, rows, schema, folder, phases):
    """Append the rows to ``folder`` in ``phases`` consecutive slices, one per step."""
    size = (len(rows) + phases - 1) // phases
    for p in range(phases):
        part = spark.createDataFrame(rows[p * size:(p + 1) * size], schema)
        part.coalesce(1).write.mode("append").parquet(folder)
        yield p


def test_group_counts_survive_restarts(spark, tmp_path):
    watched, ckpt, log = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "log")
    for _ in _phased(spark, TITLES, TITLE_SCHEMA, watched, 3):
        q = ts.start_group_counts(ts.count_by_stream(ts.titles_stream(spark, watched, 1), "genres"), log, ckpt)
        q.awaitTermination()
    # a restart with nothing new must not change anything
    ts.start_group_counts(ts.count_by_stream(ts.titles_stream(spark, watched, 1), "genres"), log, ckpt).awaitTermination()
    got = ts.read_group_table(spark, log, "genres", ["count"])
    batch = cq.count_by(spark.createDataFrame(TITLES, TITLE_SCHEMA), "genres")
    assert_same_rows(_rows(got), _rows(batch))


def test_runtime_means_stream(spark, tmp_path):
    watched, ckpt, log = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "log")
    for _ in _phased(spark, TITLES, TITLE_SCHEMA, watched, 2):
        s = ts.avg_runtime_by_genres_stream(ts.titles_stream(spark, watched, 1))
        ts.start_group_counts(s, log, ckpt).awaitTermination()
    got = ts.read_group_table(spark, log, "genres", ["n_runtime", "avg_length"])
    titles = spark.createDataFrame(TITLES, TITLE_SCHEMA)
    batch = titles.groupBy("genres").agg(F.count("runtimeMinutes"), F.avg("runtimeMinutes"))
    assert_same_rows(_rows(got), _rows(batch))


def _ts(s):
    return dt.datetime.fromisoformat(s)


# update_id, tconst, rating, votes, updated_at, received_at -- in arrival order
UPDATES = [
    (1, "a", 5.0, 10, _ts("2026-01-01 10:00:00"), _ts("2026-01-01 10:00:10")),
    (2, "b", 6.0, 20, _ts("2026-01-01 11:00:00"), _ts("2026-01-01 11:00:05")),
    (3, "a", 7.0, 30, _ts("2026-01-02 09:00:00"), _ts("2026-01-02 09:00:01")),
    (1, "a", 5.0, 10, _ts("2026-01-01 10:00:00"), _ts("2026-01-01 10:00:10")),  # redelivered
    (4, "a", 4.0, 31, _ts("2026-01-01 12:00:00"), _ts("2026-01-02 12:00:00")),  # late, older event
    (5, "c", 8.0, 40, _ts("2025-12-29 08:00:00"), _ts("2026-01-02 13:00:00")),  # over 48 h late
    (6, "b", 6.5, 21, _ts("2026-01-02 14:00:00"), _ts("2026-01-02 14:00:00")),
    (7, "b", 6.6, 22, _ts("2026-01-02 14:00:00"), _ts("2026-01-02 14:00:02")),  # same time, larger id
    (6, "b", 6.5, 21, _ts("2026-01-02 14:00:00"), _ts("2026-01-02 14:00:00")),  # redelivered
    (8, "d", 3.0, 50, _ts("2026-01-03 00:00:00"), _ts("2026-01-03 00:00:01")),
]


def test_dedup_keeps_each_update_once(spark, tmp_path):
    watched, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for _ in _phased(spark, UPDATES, RATING_UPDATES_SCHEMA, watched, 3):
        rating_feed.start_dedup(rating_feed.updates_stream(spark, watched, 1), out, ckpt).awaitTermination()
    got = rating_feed.read_dedup(spark, out)
    assert_same_rows(_rows(got), sorted(set(UPDATES)))


def test_daily_counts_drop_too_late_updates(spark, tmp_path):
    watched, log, ckpt = str(tmp_path / "in"), str(tmp_path / "log"), str(tmp_path / "ckpt")
    for _ in _phased(spark, UPDATES, RATING_UPDATES_SCHEMA, watched, 4):
        rating_feed.start_dedup(rating_feed.updates_stream(spark, watched, 1), log, ckpt).awaitTermination()
    got = _rows(rating_feed.read_per_day(spark, log))
    expected = [
        (dt.date(2026, 1, 1), 3, 2, (5.0 + 6.0 + 4.0) / 3),
        (dt.date(2026, 1, 2), 3, 2, (7.0 + 6.5 + 6.6) / 3),
        (dt.date(2026, 1, 3), 1, 1, 3.0),
    ]
    assert_same_rows(got, expected)


def test_upsert_stream_equals_batch_merge(spark, tmp_path):
    watched, log, ckpt = str(tmp_path / "in"), str(tmp_path / "log"), str(tmp_path / "ckpt")
    ratings = spark.createDataFrame(
        [("a", 1.0, 1), ("a", 1.0, 1), ("z", 2.0, 2), (None, 3.0, 3)], RATINGS_SCHEMA
    )
    for _ in _phased(spark, UPDATES, RATING_UPDATES_SCHEMA, watched, 3):
        rating_feed.start_upsert(rating_feed.updates_stream(spark, watched, 1), log, ckpt).awaitTermination()
    got = rating_feed.read_upserted_ratings(spark, ratings, log)
    batch = rq.ratings_merge(ratings, spark.createDataFrame(UPDATES, RATING_UPDATES_SCHEMA))
    assert_same_rows(_rows(got), _rows(batch))
    assert ("a", 7.0, 30) in _rows(got)


def test_feed_results_do_not_depend_on_arrival_order(spark, tmp_path):
    watched, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for _ in _phased(spark, list(reversed(UPDATES)), RATING_UPDATES_SCHEMA, watched, 3):
        rating_feed.start_dedup(rating_feed.updates_stream(spark, watched, 1), out, ckpt).awaitTermination()
    assert_same_rows(_rows(rating_feed.read_dedup(spark, out)), sorted(set(UPDATES)))
    assert [r.n_updates for r in rating_feed.read_per_day(spark, out).orderBy("day").collect()] == [3, 3, 1]


def test_old_files_are_taken_after_a_stop(spark, tmp_path):
    watched, table, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.makedirs(watched)
    for k, age_days in enumerate((0, 8)):
        name = os.path.join(watched, f"f{k}.tsv")
        with open(name, "w") as f:
            f.write(f"{TITLE_HEADER}\ntt{k}\tmovie\tT\tT\t0\t2000\t\\N\t9\tDrama")
        then = os.path.getmtime(name) - age_days * 86400
        os.utime(name, (then, then))
        ts.start_title_ingest(ts.title_files_stream(spark, watched), table, ckpt).awaitTermination()
    assert sorted(r.tconst for r in ts.read_ingested_titles(spark, table).collect()) == ["tt0", "tt1"]


def test_snapshot_lets_reads_skip_covered_batches(spark, tmp_path):
    from marquee.streaming.changelog import read_latest, snapshot_changelog

    watched, ckpt, log = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "log")
    phases = _phased(spark, TITLES, TITLE_SCHEMA, watched, 3)
    next(phases)
    ts.start_group_counts(ts.count_by_stream(ts.titles_stream(spark, watched, 1), "genres"), log, ckpt).awaitTermination()
    snap = snapshot_changelog(spark, log, ["genres"], ["count"], str(tmp_path / "snap1"))
    assert snap.count() > 0
    for _ in phases:
        ts.start_group_counts(ts.count_by_stream(ts.titles_stream(spark, watched, 1), "genres"), log, ckpt).awaitTermination()
    batch = cq.count_by(spark.createDataFrame(TITLES, TITLE_SCHEMA), "genres")
    full = read_latest(spark, log, ["genres"], ["count"])
    from_snap = read_latest(spark, log, ["genres"], ["count"], snapshot=str(tmp_path / "snap1"))
    assert_same_rows(_rows(full), _rows(batch))
    assert_same_rows(_rows(from_snap), _rows(batch))
    snap2 = snapshot_changelog(spark, log, ["genres"], ["count"], str(tmp_path / "snap2"), snapshot=str(tmp_path / "snap1"))
    assert_same_rows(_rows(snap2.drop("batch_id")), _rows(batch))


def test_upsert_snapshot_equals_full_log(spark, tmp_path):
    watched, log, ckpt = str(tmp_path / "in"), str(tmp_path / "log"), str(tmp_path / "ckpt")
    ratings = spark.createDataFrame([("a", 1.0, 1), ("z", 2.0, 2), (None, 3.0, 3)], RATINGS_SCHEMA)
    phases = _phased(spark, UPDATES, RATING_UPDATES_SCHEMA, watched, 3)
    next(phases)
    rating_feed.start_upsert(rating_feed.updates_stream(spark, watched, 1), log, ckpt).awaitTermination()
    snap = str(tmp_path / "snap")
    rating_feed.snapshot_upserts(spark, log, snap)
    for _ in phases:
        rating_feed.start_upsert(rating_feed.updates_stream(spark, watched, 1), log, ckpt).awaitTermination()
    full = rating_feed.read_upserted_ratings(spark, ratings, log)
    from_snap = rating_feed.read_upserted_ratings(spark, ratings, log, snapshot=snap)
    batch = rq.ratings_merge(ratings, spark.createDataFrame(UPDATES, RATING_UPDATES_SCHEMA))
    assert_same_rows(_rows(full), _rows(batch))
    assert_same_rows(_rows(from_snap), _rows(batch))


def test_daily_counts_stream_equals_batch_on_the_feed(spark, sf001, tmp_path):
    from marquee.sources import catalog

    feed = catalog.rating_updates(spark, sf001)
    watched, log, ckpt = str(tmp_path / "in"), str(tmp_path / "log"), str(tmp_path / "ckpt")
    parts = feed.randomSplit([1.0, 1.0, 1.0], seed=3)  # three deliveries, every row in one of them
    for part in parts:
        part.write.mode("append").parquet(watched)
        rating_feed.start_dedup(rating_feed.updates_stream(spark, watched), log, ckpt).awaitTermination()
    assert sum(p.count() for p in parts) == feed.count()
    assert_same_rows(_rows(rating_feed.read_per_day(spark, log)), _rows(rq.daily_update_counts(feed)))
