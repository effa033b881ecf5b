"""The report command writes the export and one table per result; the files are made up."""

from __future__ import annotations

import os
import subprocess
import sys

from marquee import cli
from marquee.schema import RATINGS_SCHEMA, TITLE_HEADER


def test_report_command(spark, tmp_path, capsys):
    src = tmp_path / "in"
    src.mkdir()
    (src / "a.tsv").write_text(
        "\n".join([TITLE_HEADER, "tt1\tmovie\tOne\tOne\t0\t2000\t\\N\t90\tDrama", "tt2\tshort\tTwo\tTwo\t1\t2001\t\\N\t5\t\\N"])
    )
    ratings = str(tmp_path / "ratings")
    spark.createDataFrame([("tt1", 7.0, 10), ("tt2", 5.0, 3)], RATINGS_SCHEMA).write.parquet(ratings)
    results = str(tmp_path / "results")
    code = cli.main(
        ["report", "--input", str(src), "--ratings", ratings, "--export", str(tmp_path / "csv"),
         "--work", str(tmp_path / "work"), "--results", results, "--single-file", "--show", "2"]
    )
    assert code == 0
    assert sorted(os.listdir(results))[:3] == ["adult_titles", "avg_runtime_by_genres", "count_by_genres"]
    assert spark.read.parquet(f"{results}/short_title_count").first().short_count == 1
    assert [r.primaryTitle for r in spark.read.parquet(f"{results}/high_rated_titles").collect()] == ["One"]
    assert len([n for n in os.listdir(tmp_path / "csv") if n.endswith(".csv")]) == 1
    assert "== count_by_genres" in capsys.readouterr().out


def test_command_runs_as_a_script(tmp_path):
    done = subprocess.run([sys.executable, cli.__file__, "report", "--help"], cwd=tmp_path, capture_output=True, text=True)
    assert done.returncode == 0 and "--ratings" in done.stdout
