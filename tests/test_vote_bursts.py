"""Vote-burst alerts against a plain walk through each title's updates, on made-up updates."""

from __future__ import annotations

import datetime as dt
import random

from marquee.schema import RATING_UPDATES_SCHEMA
from marquee.streaming import vote_bursts as vb
from marquee.streaming.rating_feed import updates_stream

START = dt.datetime(2026, 1, 1)
DAY = dt.timedelta(days=1)


def _updates(seed: int, n: int) -> list[tuple]:
    r = random.Random(seed)
    rows = []
    for i in range(n):
        at = START + dt.timedelta(hours=r.randrange(24 * 20))  # many equal times
        late = dt.timedelta(hours=r.choice([0, 1, 30, 48, 49]))
        rows.append((i, r.choice(["a", "a", "a", "A", "b", "b "]), 5.0, r.randrange(60), at, at + late))
    rows += r.sample(rows, n // 20)  # redelivered
    r.shuffle(rows)
    return rows


def _expected(rows: list[tuple]) -> list[tuple]:
    titles: dict[str, list] = {}
    for update_id, tconst, _, votes, at, received in set(rows):
        if received - at <= 2 * DAY:
            titles.setdefault(tconst, []).append((at, update_id, votes))
    alerts = []
    for tconst, updates in titles.items():
        updates.sort()
        open_alert = None
        for (before, _, old), (at, _, votes) in zip(updates, updates[1:]):
            if votes <= 2 * old or at - before > DAY:
                continue
            if open_alert and at - open_alert[1] <= DAY:
                open_alert[2:] = [open_alert[2] + 1, max(open_alert[3], votes)]
            else:
                open_alert = [tconst, at, 1, votes]
                alerts.append(open_alert)
    return sorted(map(tuple, alerts))


def _found(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_alerts_of_a_table(spark):
    rows = _updates(1, 900)
    found = vb.burst_alerts(vb.vote_jumps(spark.createDataFrame(rows, RATING_UPDATES_SCHEMA)))
    assert _found(found) == _expected(rows)
    assert len(_expected(rows)) > 20


def test_alerts_stay_right_while_updates_arrive(spark, tmp_path):
    rows = _updates(2, 500)
    in_order = sorted(rows, key=lambda r: r[5])
    for name, feed in (("mixed", rows), ("in-order", in_order)):
        watched, out, ckpt = (str(tmp_path / name / part) for part in ("in", "out", "ckpt"))
        for end in range(150, len(feed) + 150, 150):
            part = spark.createDataFrame(feed[end - 150:end], RATING_UPDATES_SCHEMA)
            part.coalesce(1).write.mode("append").parquet(watched)
            vb.start_burst_alerts(updates_stream(spark, watched, 1), out, ckpt).awaitTermination()
            assert _found(vb.read_burst_alerts(spark, out)) == _expected(feed[:end])


def test_no_updates(spark):
    assert vb.burst_alerts(vb.vote_jumps(spark.createDataFrame([], RATING_UPDATES_SCHEMA))).collect() == []
