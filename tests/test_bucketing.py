"""Tables bucketed on the title id join without moving either side."""

from __future__ import annotations

from marquee.plans import ratings as rq
from marquee.sources import catalog
from tests.helpers import assert_same_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_tables_join_without_exchange(spark, sf001, tmp_path):
    titles = catalog.titles(spark, sf001)
    ratings = catalog.ratings(spark, sf001)
    bt = catalog.save_bucketed(titles, "bucketed_titles_test", str(tmp_path / "t"), buckets=8)
    br = catalog.save_bucketed(ratings, "bucketed_ratings_test", str(tmp_path / "r"), buckets=8)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = rq.join_ratings(bt, br)
        assert "Exchange" not in _plan(joined)
        by_year = rq.avg_rating_by_year(bt, br)
        plan = _plan(by_year)
        assert "SortMergeJoin" in plan
        # the bucketed titles are not moved: one exchange brings the small,
        # checkpointed per-title ratings to the buckets, one is the final group-by
        assert plan.count("Exchange") == 2
        assert plan.count("Exchange hashpartitioning(tconst") == 1
        assert_same_rows([tuple(r) for r in joined.collect()], [tuple(r) for r in rq.join_ratings(titles, ratings).collect()])
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.sql("DROP TABLE IF EXISTS bucketed_titles_test")
        spark.sql("DROP TABLE IF EXISTS bucketed_ratings_test")
