"""Title TSV ingest, quarantine and validation against a brute-force statement of the rules.

The files are made up for the test, with the kinds of damage real files carry.
"""

from __future__ import annotations

import collections
import os

import pytest

from marquee.schema import TITLE_HEADER
from marquee.sources.tsv import read_title_tsv
from tests import tsv_rules

GOOD = "tt01\tmovie\tA Title\tA Title\t0\t1999\t\\N\t90\tDrama"
ODD_LINES = [
    GOOD,
    GOOD,  # exact repeat
    "",
    'tt02\tmovie\t"Open quote\tOpen\t0\t2001\t\\N\t80\tComedy',
    'tt03\tshort\t"Wrapped"\tWrapped\t0\t2002\t\\N\t5\tShort',
    'tt04\tmovie\tEnds in "a phrase"\tX\t0\t2003\t\\N\t100\tDrama',
    "tt05\tmovie\t  Spaced  \tSpaced\t0\t2004\t\\N\t\\N\t\\N",
    "tt06\tmovie\tShort line\tS",
    "tt07\tmovie\tTen fields\tT\t0\t2005\t\\N\t95\tDrama\textra",
    "tt08\tmovie\tTrailing tab\tT\t0\t2005\t\\N\t95\tDrama\t",
    "tt09\tmovie\tDecimal\tD\t0\t2006\t\\N\t92.5\tDrama",
    "tt10\tmovie\tHuge\tH\t0\t2006\t\\N\t99999999999\tDrama",
    "tt11\tmovie\tSpace year\tS\t0\t 2007\t\\N\t90\tDrama",
    "tt12\tmovie\tAdult no\tA\tno\t2008\t\\N\t90\tDrama",
    "tt13\tmovie\tНазва фільму\t題名\t1\t2009\t\\N\t-5\tDrama,Romance",
    "tt14\tmovie\t\t\t0\t2010\t\\N\t0\t",
]


def _write(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("\n".join(lines))


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tsv"))
    content = {
        "a.tsv": [TITLE_HEADER, *ODD_LINES],
        "b.tsv": [TITLE_HEADER, GOOD, "", GOOD.replace("tt01", "tt99")],
        "c.tsv": ["tconst\ttitletype", GOOD],
    }
    _write(folder, content)
    return folder, content


def _bag(rows):
    return collections.Counter(tuple(r) for r in rows)


def test_default_reading_matches_rules(spark, files):
    folder, content = files
    got = _bag(read_title_tsv(spark, folder).collect())
    expected = _bag(tsv_rules.parse_default(line) for _, _, line in tsv_rules.data_lines(content))
    assert got == expected


def test_clean_reading_matches_rules(spark, files):
    folder, content = files
    got = _bag(read_title_tsv(spark, folder, clean=True).collect())
    expected = _bag(tsv_rules.parse_clean(line) for _, _, line in tsv_rules.data_lines(content))
    assert got == expected


def test_validate_counts_per_file(spark, files):
    from marquee.plans.ingest import validate_title_files

    folder, content = files
    got = {r.source_file: tuple(r)[1:] for r in validate_title_files(spark, folder).collect()}
    for name, lines in content.items():
        data = [line for n, _, line in tsv_rules.data_lines({name: lines})]
        expected = (
            len(lines),
            sum(1 for line in lines if line == ""),
            len(data),
            sum(1 for line in data if tsv_rules.malformed(line)),
            lines[0] == TITLE_HEADER,
        )
        assert got[name] == expected


def test_quarantine_job_writes_both_tables(spark, files, tmp_path):
    from marquee.plans.ingest import ingest_title_files, quarantine_title_files_to

    folder, content = files
    titles, bad = quarantine_title_files_to(spark, folder, str(tmp_path / "titles"), str(tmp_path / "bad"))
    data = list(tsv_rules.data_lines(content))
    assert titles.count() + bad.count() == len(data)
    assert _bag(bad.collect()) == _bag((n, no, line) for n, no, line in data if tsv_rules.malformed(line))
    loaded = ingest_title_files(spark, folder, str(tmp_path / "loaded"))
    assert _bag(loaded.collect()) == _bag(tsv_rules.parse_default(line) for _, _, line in data)


def test_parse_modes_drop_or_reject_bad_rows(spark, tmp_path):
    # made-up file: one good row and one with a decimal runtime
    _write(str(tmp_path), {"m.tsv": [TITLE_HEADER, GOOD, "tt2\tmovie\tT\tT\t0\t2000\t\\N\t92.5\tDrama"]})
    assert read_title_tsv(spark, str(tmp_path)).count() == 2
    # with the default reading a \N in an integer column is itself unparsable,
    # so the stricter modes go with the clean reading
    kept = read_title_tsv(spark, str(tmp_path), clean=True, mode="DROPMALFORMED").collect()
    assert [r.tconst for r in kept] == ["tt01"]
    with pytest.raises(Exception):
        read_title_tsv(spark, str(tmp_path), clean=True, mode="FAILFAST").collect()
