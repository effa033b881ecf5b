"""Models: least squares against closed-form SQL aggregates, forest against its bound.

The small title tables built here are made up for the test.
"""

from __future__ import annotations

import pytest

from marquee.plans import models as mq
from marquee.schema import TITLE_SCHEMA
from marquee.sources import catalog
from tests.helpers import duck, sql_rows


def _titles(spark, rows):
    return spark.createDataFrame(
        [(f"t{i}", "movie", "x", "x", a, y, None, m, "Drama") for i, (a, y, m) in enumerate(rows)], TITLE_SCHEMA
    )


def test_line_matches_closed_form_on_tables(spark, sf001):
    con = duck(sf001)
    (slope, intercept), = sql_rows(con, mq.LINE_FIT_SQL)[1]
    got = mq.linreg_fit_job(spark, sf001).first()
    assert got.slope == pytest.approx(slope, rel=1e-9)
    assert got.intercept == pytest.approx(intercept, rel=1e-9)


def test_constant_feature_gives_flat_line_and_constant_label_gives_null_r2(spark):
    flat = _titles(spark, [(0, 2000, 10), (0, 2000, 20), (1, 2000, 60)])
    got = mq.linreg_fit(flat).first()
    assert got.slope == pytest.approx(0.0, abs=1e-12)
    assert got.intercept == pytest.approx(30.0)
    const = _titles(spark, [(0, 1990, 50), (0, 2000, 50), (1, 2010, 50)])
    m = mq.regression_metrics(const).first()
    assert m.rmse == pytest.approx(0.0, abs=1e-9)
    assert m.r2 is None


def test_no_training_rows_is_an_error(spark):
    empty = _titles(spark, [(None, 2000, 10), (0, None, 5)])
    with pytest.raises(Exception):
        mq.linreg_fit(empty)
    with pytest.raises(Exception):
        mq.title_models(empty)


def test_forest_learns_a_step_and_keeps_stray_labels_as_classes(spark):
    # made-up rows: the flag steps at 1995, plus a few stray 5s
    rows = [(1 if y >= 1995 else 0, y, 90) for y in range(1950, 2020) for _ in range(5)]
    rows += [(5, 1960, 90), (5, 1961, 90)]
    titles = _titles(spark, rows)
    pred = mq.forest_predict(titles)
    assert pred.count() == len(rows)
    by_year = {}
    for r in pred.join(titles.select("tconst", "startYear"), "tconst").collect():
        by_year.setdefault(r.startYear, set()).add(r.prediction)
    assert all(len(v) == 1 for v in by_year.values())
    assert by_year[1980] == {0.0} and by_year[2010] == {1.0}
    acc = mq.classification_accuracy(titles).first().accuracy
    assert acc >= 0.97
    classes = mq.forest_fit(titles).first().classes
    assert sorted(classes) == [0.0, 1.0, 5.0]


def test_accuracy_meets_majority_bound_on_tables(spark, sf001):
    con = duck(sf001)
    (share,), = sql_rows(
        con,
        f"SELECT max(c) / sum(c) FROM (SELECT isAdult, count(*) AS c FROM ({mq.TRAINING_ROWS_SQL}) GROUP BY isAdult)",
    )[1]
    report = mq.title_models_job(spark, sf001).first()
    assert 0.0 <= report.accuracy <= 1.0
    assert report.accuracy >= share - 0.005
    (n,), = sql_rows(con, f"SELECT count(*) FROM ({mq.TRAINING_ROWS_SQL})")[1]
    assert report.n_train == n
    assert mq.classification_accuracy_job(spark, sf001).first().accuracy >= share - 0.005


def test_held_out_accuracy_of_forest(spark, sf001):
    """Fit on 80% of the training rows and score the held-out 20%."""
    from marquee.operators import ml

    train_all = mq.training_rows(catalog.titles(spark, sf001))
    fit_part, held = train_all.randomSplit([0.8, 0.2], seed=7)
    model = ml.fit_forest(fit_part)
    acc = ml.accuracy(ml.predict_forest(model, held)).first().accuracy
    majority = held.groupBy("isAdult").count().orderBy("count", ascending=False).first()["count"] / held.count()
    assert acc >= majority - 0.02


def test_lazy_metrics_equal_mllib_evaluators(spark, sf001):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator

    from marquee.operators import ml

    train = mq.training_rows(catalog.titles(spark, sf001))
    scored = ml.fit_line(train).transform(train)
    mine = ml.regression_metrics(scored).first()
    ev = RegressionEvaluator(labelCol="runtimeMinutes", predictionCol="prediction")
    assert mine.rmse == pytest.approx(ev.evaluate(scored, {ev.metricName: "rmse"}), rel=1e-9)
    assert mine.r2 == pytest.approx(ev.evaluate(scored, {ev.metricName: "r2"}), rel=1e-9)
    predicted = ml.predict_forest(ml.fit_forest(train), train)
    acc = ml.accuracy(predicted).first().accuracy
    cev = MulticlassClassificationEvaluator(labelCol="isAdult", predictionCol="prediction", metricName="accuracy")
    assert acc == pytest.approx(cev.evaluate(predicted.withColumn("isAdult", predicted["isAdult"].cast("double"))), rel=1e-12)


def test_single_class_training_rows(spark):
    titles = _titles(spark, [(0, 1990 + i % 20, 90 + i) for i in range(60)])
    report = mq.title_models(titles).first()
    assert report.n_train == 60
    assert report.accuracy == 1.0
