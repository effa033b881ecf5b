"""The streamed ratings table against the batch merge, on made-up updates."""

from __future__ import annotations

import os
import random

from marquee.plans import ratings as rq
from marquee.schema import RATING_UPDATES_SCHEMA, RATINGS_SCHEMA
from marquee.streaming import ratings_table as rt
from marquee.streaming.rating_feed import updates_stream
from tests.helpers import assert_same_rows
from tests.test_streaming import UPDATES


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_table_follows_the_feed(spark, tmp_path):
    ratings = spark.createDataFrame([("a", 1.0, 1), ("a", 1.0, 1), ("z", 2.0, 2), (None, 3.0, 3)], RATINGS_SCHEMA)
    feed = [*UPDATES, (9, None, 1.0, 1, *UPDATES[0][4:])]
    random.Random(3).shuffle(feed)
    watched, out, ckpt = (str(tmp_path / part) for part in ("in", "out", "ckpt"))
    os.makedirs(watched)
    assert_same_rows(_rows(rt.read_ratings_table(spark, ratings, out)), _rows(ratings))
    for end in range(3, len(feed) + 3, 3):
        for row in feed[end - 3:end]:  # a batch for each row
            spark.createDataFrame([row], RATING_UPDATES_SCHEMA).coalesce(1).write.mode("append").parquet(watched)
        rt.start_ratings_table(updates_stream(spark, watched, 1), ratings, out, ckpt).awaitTermination()
        merged = rq.ratings_merge(ratings, spark.createDataFrame(feed[:end], RATING_UPDATES_SCHEMA))
        assert_same_rows(_rows(rt.read_ratings_table(spark, ratings, out)), _rows(merged))
    newest = max(int(name.split("=")[1]) for name in os.listdir(out))
    assert newest == len(feed) - 1


def test_replayed_batch_changes_nothing(spark, tmp_path):
    ratings = spark.createDataFrame([("a", 1.0, 1)], RATINGS_SCHEMA)
    watched, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.createDataFrame(UPDATES, RATING_UPDATES_SCHEMA).repartition(2).write.parquet(watched)
    for ckpt in ("first", "lost"):  # without its checkpoint the feed runs again from its start
        rt.start_ratings_table(updates_stream(spark, watched, 1), ratings, out, str(tmp_path / ckpt)).awaitTermination()
        merged = rq.ratings_merge(ratings, spark.createDataFrame(UPDATES, RATING_UPDATES_SCHEMA))
        assert_same_rows(_rows(rt.read_ratings_table(spark, ratings, out)), _rows(merged))
