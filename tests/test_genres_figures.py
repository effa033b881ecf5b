"""Figures per genres string while made-up title files replace records, against figures of the refreshed table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from marquee.schema import TITLE_HEADER, TITLE_SCHEMA
from marquee.streaming import genres_figures as gf
from marquee.streaming import titles as ts
from tests.helpers import assert_same_rows


def _title(tconst, runtime, genres):
    return (tconst, "movie", "T", "T", 0, 2000, None, runtime, genres)


TITLES = [
    _title("t1", 300, "Drama"),
    _title("t1", 300, "Drama"),  # a repeated row: both go when t1 is delivered
    _title("t2", 90, "Drama"),
    _title("t3", None, None),
    _title("t4", 60, "Gone"),
    _title("t5", None, "drama "),
]

#: Files in order of arrival; b.tsv comes late, so a title that c.tsv holds as well keeps the record of c.tsv.
FILES = [
    ("a.tsv", [("t1", "100", "Drama"), ("t4", "61", "War"), ("t9", "\\N", "\\N")]),
    ("c.tsv", [("t2", "\\N", "Drama"), ("t9", "45", "War"), ("t9", "44", "War"), ("\\N", "999", "Drama")]),
    ("b.tsv", [("t2", "500", "War"), ("t1", "110", "Drama"), ("t5", "x", "War")]),
    ("d.tsv", [("t1", "110", "Drama")]),  # delivers the same record again
]


def _refreshed(rows):
    """The titles table after the given files, by its rule: the last line by file name and number counts."""
    last = {}
    for name, lines in sorted(rows):
        for tconst, runtime, genres in lines:
            if tconst != "\\N" and runtime != "x":
                last[tconst] = _title(tconst, None if runtime == "\\N" else int(runtime), None if genres == "\\N" else genres)
    return [t for t in TITLES if t[0] not in last] + list(last.values())


def _figures(titles):
    groups = {}
    for t in titles:
        groups.setdefault(t[8], []).append(t[7])
    out = []
    for genres, runtimes in groups.items():
        known = [r for r in runtimes if r is not None]
        out.append((genres, len(runtimes), len(known), sum(known) / len(known) if known else None, max(known, default=None)))
    return out


def test_figures_follow_replaced_records(spark, tmp_path):
    watched, out, ckpt = (str(tmp_path / part) for part in ("in", "out", "ckpt"))
    os.makedirs(watched)
    titles = spark.createDataFrame(TITLES, TITLE_SCHEMA)
    for n, (name, lines) in enumerate(FILES, 1):
        text = [TITLE_HEADER, *("\t".join([t, "movie", "T", "T", "0", "2000", "\\N", r, g]) for t, r, g in lines)]
        with open(os.path.join(watched, name), "w") as f:
            f.write("\n".join(text))
        for _ in range(2):  # the second start finds nothing new
            gf.start_genres_figures(ts.title_files_stream(spark, watched), titles, out, ckpt).awaitTermination()
        found = gf.read_genres_figures(spark, out)
        assert_same_rows([tuple(r) for r in found.collect()], _figures(_refreshed(FILES[:n])))
    assert "Gone" not in [r.genres for r in found.collect()]


def test_counts_of_a_table_and_of_none(spark):
    titles = spark.createDataFrame(TITLES, TITLE_SCHEMA)
    found = gf.figures_by_genres(gf.runtime_counts(titles))
    assert_same_rows([tuple(r) for r in found.collect()], _figures(TITLES))
    assert gf.figures_by_genres(gf.runtime_counts(titles.where(F.lit(False)))).collect() == []
