"""Each query with a SQL statement of its result equals that SQL run by DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from marquee.plans import catalog as cq
from marquee.plans import ingest as iq
from marquee.plans import models as mq
from marquee.plans import rating_timeline as tq
from marquee.plans import ratings as rq
from marquee.plans import series as eq
from tests.helpers import assert_matches_sql, duck

CASES = {
    "dataset_info": (cq.dataset_info_job, cq.DATASET_INFO_SQL),
    "numeric_stats": (cq.numeric_stats_job, cq.NUMERIC_STATS_SQL),
    "count_by_genres": (cq.count_by_genres_job, cq.COUNT_BY_GENRES_SQL),
    "count_by_year": (cq.count_by_year_job, cq.COUNT_BY_YEAR_SQL),
    "count_by_title_type": (cq.count_by_title_type_job, cq.COUNT_BY_TITLE_TYPE_SQL),
    "avg_runtime_by_genres": (cq.avg_runtime_by_genres_job, cq.AVG_RUNTIME_BY_GENRES_SQL),
    "avg_runtime_by_year": (cq.avg_runtime_by_year_job, cq.AVG_RUNTIME_BY_YEAR_SQL),
    "runtime_stats_by_genres": (cq.runtime_stats_by_genres_job, cq.RUNTIME_STATS_BY_GENRES_SQL),
    "adult_share_by_year": (cq.adult_share_by_year_job, cq.ADULT_SHARE_BY_YEAR_SQL),
    "duplicate_title_ids": (cq.duplicate_title_ids_job, cq.DUPLICATE_TITLE_IDS_SQL),
    "longest_titles": (cq.longest_titles_job, cq.LONGEST_TITLES_SQL),
    "adult_titles": (cq.adult_titles_job, cq.ADULT_TITLES_SQL),
    "short_title_count": (cq.short_title_count_job, cq.SHORT_TITLE_COUNT_SQL),
    "short_titles_by_genres": (cq.short_titles_by_genres_job, cq.SHORT_TITLES_BY_GENRES_SQL),
    "drop_incomplete": (cq.drop_incomplete_job, cq.DROP_INCOMPLETE_SQL),
    "longest_per_genres": (cq.longest_per_genres_job, cq.LONGEST_PER_GENRES_SQL),
    "longest_per_title_type": (cq.longest_per_title_type_job, cq.LONGEST_PER_TITLE_TYPE_SQL),
    "genres_avg_window": (cq.genres_avg_window_job, cq.GENRES_AVG_WINDOW_SQL),
    "runtime_vs_genre_mean": (cq.runtime_vs_genre_mean_job, cq.RUNTIME_VS_GENRE_MEAN_SQL),
    "join_ratings": (rq.join_ratings_job, rq.JOIN_RATINGS_SQL),
    "high_rated_titles": (rq.high_rated_titles_job, rq.HIGH_RATED_TITLES_SQL),
    "enrich_titles_with_ratings": (rq.enrich_titles_with_ratings_job, rq.ENRICH_TITLES_WITH_RATINGS_SQL),
    "avg_rating_by_genres": (rq.avg_rating_by_genres_job, rq.AVG_RATING_BY_GENRES_SQL),
    "avg_rating_by_year": (rq.avg_rating_by_year_job, rq.AVG_RATING_BY_YEAR_SQL),
    "top_rated_per_genres": (rq.top_rated_per_genres_job, rq.TOP_RATED_PER_GENRES_SQL),
    "rating_updates_latest": (rq.rating_updates_latest_job, rq.RATING_UPDATES_LATEST_SQL),
    "ratings_merge": (rq.ratings_merge_job, rq.RATINGS_MERGE_SQL),
    "orphan_ratings": (rq.orphan_ratings_job, rq.ORPHAN_RATINGS_SQL),
    "duplicate_rating_ids": (rq.duplicate_rating_ids_job, rq.DUPLICATE_RATING_IDS_SQL),
    "daily_update_counts": (rq.daily_update_counts_job, rq.DAILY_UPDATE_COUNTS_SQL),
    "rating_as_known": (tq.rating_as_known_job, tq.RATING_AS_KNOWN_SQL),
    "rating_turning_points": (tq.rating_turning_points_job, tq.RATING_TURNING_POINTS_SQL),
    "series_running": (eq.series_running_job, eq.SERIES_RUNNING_SQL),
    "assemble_features": (mq.assemble_features_job, mq.ASSEMBLE_FEATURES_SQL),
    "linreg_fit": (mq.linreg_fit_job, mq.LINREG_FIT_SQL),
    "linreg_predict": (mq.linreg_predict_job, mq.LINREG_PREDICT_SQL),
    "regression_metrics": (mq.regression_metrics_job, mq.REGRESSION_METRICS_SQL),
    "title_tsv_validate": (iq.title_tsv_validate_job, iq.TITLE_TSV_VALIDATE_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request, data_dir):
    root = os.path.join(data_dir, request.param)
    if not os.path.isdir(root):
        root = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} tables")
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_its_sql(spark, scale, name):
    root, con = scale
    job, sql = CASES[name]
    assert_matches_sql(job(spark, root), con, sql)
