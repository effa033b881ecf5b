"""Monthly folds of rating updates, and titles replaced by delivered files; all rows are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from marquee.plans.models import save_models, score_with_saved
from marquee.plans.ratings import ratings_merge
from marquee.schema import RATING_UPDATES_SCHEMA, TITLE_HEADER, TITLE_SCHEMA
from marquee.streaming import titles as streams
from marquee.streaming.compaction import fold_months, read_snapshot


def _update(i, tconst, rating, updated, received):
    at = [dt.datetime(2026, month, day, tzinfo=dt.timezone.utc) for month, day in (updated, received)]
    return dict(zip(("update_id", "tconst", "averageRating", "numVotes", "updated_at", "received_at"), (i, tconst, rating, 10, *at)))


def test_folds_continue_where_they_stopped(spark, tmp_path):
    ratings = spark.createDataFrame([("a", 5.0, 10), ("a", 6.0, 10), (None, 1.0, 10)], "tconst string, averageRating double, numVotes long")
    january = [_update(1, "a", 6.0, (1, 5), (1, 5)), _update(2, "b", 7.0, (1, 9), (1, 9)), _update(2, "b", 7.0, (1, 9), (1, 9))]
    february = [_update(3, "b", 2.0, (1, 2), (2, 1)), _update(4, "a", 8.0, (2, 2), (2, 2)), _update(5, None, 9.0, (2, 3), (2, 3))]

    def folds(rows):
        updates = spark.createDataFrame(rows, RATING_UPDATES_SCHEMA)
        return sorted(map(tuple, fold_months(spark, ratings, updates, str(tmp_path)).collect()))

    first = folds(january)
    assert [r[:5] for r in first] == [(dt.date(2026, 1, 1), 2, 1, 1, 4)]
    both = folds(january + february)  # the update of b came late and is older than its rating
    assert both[0] == first[0] and both[1][:5] == (dt.date(2026, 2, 1), 3, 0, 2, 4)
    assert folds(january + february) == both
    last = read_snapshot(spark, both[1][5]).collect()
    assert sorted((r.tconst or "", r.averageRating) for r in last) == [("", 1.0), ("a", 8.0), ("a", 8.0), ("b", 7.0)]


def test_months_that_were_still_arriving_are_folded_again(spark, tmp_path):
    ratings = spark.createDataFrame([("a", 5.0, 10)], "tconst string, averageRating double, numVotes long")
    rows = [_update(1, "a", 6.0, (1, 5), (1, 5)), _update(2, "b", 7.0, (2, 9), (2, 9)), _update(3, "c", 4.0, (1, 20), (1, 20)), _update(4, "a", 8.0, (2, 20), (2, 20))]

    def folds(n, folder):
        updates = spark.createDataFrame(rows[:n], RATING_UPDATES_SCHEMA)
        return sorted(map(tuple, fold_months(spark, ratings, updates, str(tmp_path / folder)).collect()))

    for n in (1, 2, 3, 4):
        again = folds(n, "often")
        assert [r[:5] for r in again] == [r[:5] for r in folds(n, f"once-{n}")]
    assert folds(4, "often") == again
    assert sorted((r.tconst, r.averageRating) for r in read_snapshot(spark, again[-1][5]).collect()) == [("a", 8.0), ("b", 7.0), ("c", 4.0)]


def test_months_share_one_table_that_grows_by_what_they_change(spark, tmp_path):
    titles = [(f"t{i}", 5.0, 10) for i in range(40)] + [("t0", 6.0, 10), (None, 1.0, 10)]
    ratings = spark.createDataFrame(titles, "tconst string, averageRating double, numVotes long")
    rows = [_update(1, "t0", 6.0, (1, 5), (1, 5)), _update(2, "t1", 7.0, (2, 9), (2, 9)), _update(3, "new", 4.0, (2, 8), (2, 8))]
    rows += [_update(4, "t0", 3.0, (1, 2), (3, 1)), _update(5, "t1", 8.0, (2, 9), (3, 1)), _update(6, "new", 4.0, (3, 1), (3, 1))]
    updates = spark.createDataFrame(rows, RATING_UPDATES_SCHEMA)
    folds = sorted(fold_months(spark, ratings, updates, str(tmp_path)).collect())
    (table,) = {r.snapshot.rsplit("/", 1)[0] for r in folds}
    assert spark.read.parquet(table).count() == 42 + 2 + 2 + 2  # both rows of t0, then t1 and new twice; one update came too late
    for fold, n in zip(folds, (1, 3, 6), strict=True):
        merged = ratings_merge(ratings, spark.createDataFrame(rows[:n], RATING_UPDATES_SCHEMA))
        assert Counter(read_snapshot(spark, fold.snapshot).select(*merged.columns).collect()) == Counter(merged.collect())


def _line(tconst, title, runtime="90"):
    return "\t".join([tconst, "movie", title, title, "0", "2001", "\\N", runtime, "Drama"])


def test_delivered_titles_replace_their_rows(spark, tmp_path):
    old = [("t1", "movie", "x", "x", 0, 2000, None, 80 + i, "Drama") for i in range(2)] + [("t2", "movie", "y", "y", 1, 2000, None, 70, None)] * 2
    titles, folder = spark.createDataFrame(old, TITLE_SCHEMA), tmp_path / "in"
    folder.mkdir()
    files = {"b.tsv": [TITLE_HEADER, _line("t1", "late"), "", _line("t3", "new"), _line("\\N", "no id")], "a.tsv": ["", _line("t1", "early"), _line("t4", "bad", "9x")]}
    for version, (name, lines) in enumerate(files.items()):
        (folder / name).write_text("\n".join(lines))
        stream = streams.title_files_stream(spark, str(folder))
        streams.start_title_deliveries(stream, str(tmp_path / "log"), str(tmp_path / "ckpt")).awaitTermination()
        titles = streams.refresh_titles(titles, str(tmp_path / "log"), str(tmp_path / f"v{version}"))
    assert sorted((r.tconst, r.primaryTitle) for r in titles.collect()) == [("t1", "late"), ("t2", "y"), ("t2", "y"), ("t3", "new")]
    bad = streams.read_bad_lines(spark, str(tmp_path / "log")).collect()
    assert sorted((r.source_file, r.line_no) for r in bad) == [("a.tsv", 3), ("b.tsv", 5)]


def test_saved_models_score_titles_without_labels(spark, tmp_path):
    known = [(f"t{i}", "movie", "x", "x", i % 2, 2000 + i % 2, None, 90 + i % 2, None) for i in range(40)]
    save_models(spark.createDataFrame(known, TITLE_SCHEMA), str(tmp_path / "models"))
    new = spark.createDataFrame([(None, None, None, None, None, y, None, None, None) for y in (2001, None)], TITLE_SCHEMA)
    (row,) = score_with_saved(new, str(tmp_path / "models")).collect()
    assert (row.tconst, row.startYear, round(row.predicted_runtime, 6), row.predicted_adult) == (None, 2001, 91.0, 1.0)
