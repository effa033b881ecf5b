"""Physical plans have the intended shape: top-k, group limits, pushdown, no Python."""

from __future__ import annotations

from marquee.plans import catalog as cq
from marquee.plans import ratings as rq
from marquee.sources import catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_take_ordered(spark, sf0001):
    assert "TakeOrderedAndProject" in _plan(cq.longest_titles_job(spark, sf0001))
    assert "TakeOrderedAndProject" in _plan(cq.count_by_genres_job(spark, sf0001))


def test_one_winner_per_group_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(cq.longest_per_genres_job(spark, sf0001))
    # hash-first: only rows holding their group's longest runtime reach the window
    assert "LeftSemi" in plan
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan
    titles = catalog.titles(spark, sf0001)
    ratings = catalog.ratings(spark, sf0001)
    assert "WindowGroupLimit" in _plan(rq.top_rated_per_genres(titles, ratings))


def test_filters_reach_the_scan_and_columns_are_pruned(spark, sf0001):
    plan = _plan(cq.adult_titles_job(spark, sf0001))
    assert "PushedFilters: [IsNotNull(isAdult), EqualTo(isAdult,1)]" in plan
    assert "ReadSchema: struct<primaryTitle:string,isAdult:int,startYear:int>" in plan
    plan = _plan(rq.high_rated_titles_job(spark, sf0001))
    assert "GreaterThan(averageRating,6.0)" in plan


def test_group_means_join_back_by_broadcast(spark, sf0001):
    plan = _plan(cq.genres_avg_window_job(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "Window" not in plan.replace("WindowGroupLimit", "")


def test_no_python_in_catalog_plans(spark, sf0001):
    titles = catalog.titles(spark, sf0001)
    ratings = catalog.ratings(spark, sf0001)
    for df in (
        cq.count_by_genres(titles),
        cq.genres_avg_window(titles),
        cq.runtime_quantiles_by_genres(titles),
        rq.top_rated_per_genres(titles, ratings),
        rq.avg_rating_by_genres(titles, ratings),
    ):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
