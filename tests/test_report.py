"""The report's results equal the stand-alone queries on the same table."""

from __future__ import annotations

from marquee.plans import catalog as cq
from marquee.plans import ratings as rq
from marquee.plans.report import report_queries
from marquee.sources import catalog
from tests.helpers import assert_same_rows


def test_report_results_equal_single_queries(spark, sf001):
    titles = catalog.titles(spark, sf001)
    ratings = catalog.ratings(spark, sf001)
    results = report_queries(titles, ratings)
    single = {
        "dataset_info": cq.dataset_info(titles),
        "numeric_stats": cq.numeric_stats(titles),
        "count_by_genres": cq.count_by_genres(titles),
        "count_by_year": cq.count_by_year(titles),
        "longest_titles": cq.longest_titles(titles),
        "adult_titles": cq.adult_titles(titles),
        "short_title_count": cq.short_title_count(titles),
        "avg_runtime_by_genres": cq.avg_runtime_by_genres(titles),
        "join_ratings": rq.join_ratings(titles, ratings),
        "high_rated_titles": rq.high_rated_titles(titles, ratings),
        "longest_per_genres": cq.longest_per_genres(titles),
        "genres_avg_window": cq.genres_avg_window(titles),
    }
    assert set(results) == set(single)
    for name, df in single.items():
        assert results[name].schema == df.schema, name
        assert_same_rows([tuple(r) for r in results[name].collect()], [tuple(r) for r in df.collect()])


def test_summary_groupings_come_from_one_scan(spark, sf001):
    from marquee.plans.report import report_summary

    titles = catalog.titles(spark, sf001)
    summary = report_summary(titles)
    kinds = {r.grouping: r["count"] for r in summary.groupBy("grouping").count().collect()}
    assert kinds[0] == 1
    assert kinds[1] == titles.select("genres").distinct().count()
    assert kinds[2] == titles.select("startYear").distinct().count()


def test_results_as_json_rows(spark):
    """Made-up results with nulls, doubles to round and characters to escape."""
    from marquee.plans.report import results_as_json

    texts = spark.createDataFrame([('a "b" \\ \t/é\u2028', None, 3), (None, 2.0000005, None)], "s string, d double, n int")
    numbers = spark.createDataFrame([(45.5,), (1e-9,), (1.25e12,), (-0.1234565,)], "m double")
    found = [tuple(r) for r in results_as_json({"texts": texts, "numbers": numbers}).collect()]
    assert sorted(found) == sorted([
        ("texts", '{"s":"a \\"b\\" \\\\ \\t/é\u2028","d":null,"n":3}'),
        ("texts", '{"s":null,"d":2.000001,"n":null}'),
        ("numbers", '{"m":45.500000}'),
        ("numbers", '{"m":0.000000}'),
        ("numbers", '{"m":1250000000000.000000}'),
        ("numbers", '{"m":-0.123457}'),
    ])
