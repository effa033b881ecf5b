"""Rating periods across months; all updates are made up."""

from __future__ import annotations

import datetime as dt
import re

from marquee.plans.ratings import rating_history
from marquee.schema import RATING_UPDATES_SCHEMA


def test_periods_continue_across_months_without_a_window_over_a_whole_title(spark):
    times = [None, *(dt.datetime(2026, m, d, tzinfo=dt.timezone.utc) for m, d in ((1, 3), (1, 31), (2, 1), (5, 9), (5, 10)))]
    rows = [(i, t, 5.0, i, at, times[1]) for t in ("a", None) for i, at in enumerate(times)]
    names = ["update_id", "tconst", "averageRating", "numVotes", "updated_at", "received_at"]
    history = rating_history(spark.createDataFrame([dict(zip(names, r)) for r in rows], RATING_UPDATES_SCHEMA))
    place = {at: i for i, at in enumerate(times)}
    found = {(r.tconst, r.numVotes): place[r.valid_to and r.valid_to.astimezone(dt.timezone.utc)] for r in history.collect()}
    assert found == {(t, i): (i + 1) % len(times) for t in ("a", None) for i in range(len(times))}
    plan = history._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"lead\(updated_at.*\[tconst#\d+, _month#\d+\]", plan)
