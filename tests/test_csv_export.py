"""CSV export round trip; the rows are made up for the test."""

from __future__ import annotations

import os

from marquee.schema import TITLE_SCHEMA
from marquee.sources.csv_export import read_titles_csv, write_csv

ROWS = [
    ("tt1", "movie", "Plain", "Plain", 0, 2000, None, 90, "Drama"),
    ("tt2", "movie", "  Spaced  ", "Comma, inside", 1, None, None, None, "\\N"),
    ("tt3", "short", 'Quote "inside"', '"Wrapped"', None, 1999, 2001, 0, None),
    ("tt4", "movie", "Tab\tinside", "Ελληνικά 日本語", 5, 2027, None, 60000, "Comedy,Drama"),
    ("tt5", "movie", "", "   ", 0, 1874, None, -1, ""),
    ("tt5", "movie", "", "   ", 0, 1874, None, -1, ""),
]


def _expected(row):
    return tuple((v.strip() or None) if isinstance(v, str) else v for v in row)


def test_round_trip_single_file_and_replacement(spark, tmp_path):
    target = str(tmp_path / "export")
    os.makedirs(target)
    with open(os.path.join(target, "unrelated.txt"), "w") as f:
        f.write("left over")
    df = spark.createDataFrame(ROWS, TITLE_SCHEMA).repartition(3)
    write_csv(df, target, single_file=True)
    data_files = [n for n in os.listdir(target) if n.endswith(".csv")]
    assert len(data_files) == 1
    assert "unrelated.txt" not in os.listdir(target)
    with open(os.path.join(target, data_files[0]), encoding="utf-8") as f:
        assert f.readline().strip() == ",".join(TITLE_SCHEMA.fieldNames())
    back = sorted((tuple(r) for r in read_titles_csv(spark, target).collect()), key=repr)
    assert back == sorted((_expected(r) for r in ROWS), key=repr)


def test_parallel_write_keeps_every_row(spark, tmp_path):
    target = str(tmp_path / "parallel")
    df = spark.createDataFrame(ROWS * 50, TITLE_SCHEMA).repartition(4)
    write_csv(df, target)
    assert len([n for n in os.listdir(target) if n.endswith(".csv")]) > 1
    assert read_titles_csv(spark, target).count() == len(ROWS) * 50


def test_export_needs_a_target(spark):
    import pytest

    with pytest.raises(ValueError):
        write_csv(spark.createDataFrame(ROWS, TITLE_SCHEMA), "")
