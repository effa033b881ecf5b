"""Training jobs on titles: runtime ~ start year, and the adult flag by forest.

Training rows are the titles whose start year, runtime and adult flag are all
present; repeated rows count each time and ``tconst`` is carried along so
predictions join back to titles. Both models are scored on their own training
rows, as training metrics.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import ml
from marquee.plans.catalog import drop_incomplete
from marquee.sources import catalog


def training_rows(titles: DataFrame) -> DataFrame:
    """Assembled training rows: tconst, features, runtimeMinutes, isAdult."""
    return ml.assemble_features(drop_incomplete(titles))


def assemble_features(titles: DataFrame) -> DataFrame:
    """Training rows with the start year unpacked as the double ``feature_0``."""
    return ml.features_as_columns(training_rows(titles), 1, ["tconst", "runtimeMinutes", "isAdult"])


def assemble_features_job(spark: SparkSession, root: str) -> DataFrame:
    return assemble_features(catalog.titles(spark, root))


TRAINING_ROWS_SQL = """
SELECT * FROM title_basics
WHERE startYear IS NOT NULL AND runtimeMinutes IS NOT NULL AND isAdult IS NOT NULL
"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT tconst, CAST(startYear AS DOUBLE) AS feature_0, runtimeMinutes, isAdult
FROM ({TRAINING_ROWS_SQL})
"""

# Least-squares line over the training rows; a constant start year gives a
# flat line at the mean runtime.
LINE_FIT_SQL = f"""
SELECT coalesce(regr_slope(runtimeMinutes, startYear), 0) AS slope,
       CASE WHEN regr_slope(runtimeMinutes, startYear) IS NULL THEN avg(runtimeMinutes)
            ELSE regr_intercept(runtimeMinutes, startYear) END AS intercept
FROM ({TRAINING_ROWS_SQL})
"""


def linreg_fit(titles: DataFrame) -> DataFrame:
    """One row: slope and intercept of the least-squares runtime line."""
    model = ml.fit_line(training_rows(titles))
    slope, intercept = ml.line_coefficients(model)
    spark = titles.sparkSession
    return spark.createDataFrame([(slope, intercept)], "slope double, intercept double")


def linreg_fit_job(spark: SparkSession, root: str) -> DataFrame:
    return linreg_fit(catalog.titles(spark, root))


LINREG_FIT_SQL = LINE_FIT_SQL


def linreg_predict(titles: DataFrame) -> DataFrame:
    """tconst and predicted runtime of every training row."""
    train = training_rows(titles)
    model = ml.fit_line(train)
    return model.transform(train).select("tconst", "prediction")


def linreg_predict_job(spark: SparkSession, root: str) -> DataFrame:
    return linreg_predict(catalog.titles(spark, root))


LINREG_PREDICT_SQL = f"""
SELECT t.tconst, f.intercept + f.slope * t.startYear AS prediction
FROM ({TRAINING_ROWS_SQL}) t, ({LINE_FIT_SQL}) f
"""


def regression_metrics(titles: DataFrame) -> DataFrame:
    """One row: rmse and r2 of the runtime line on its training rows."""
    train = training_rows(titles)
    model = ml.fit_line(train)
    return ml.regression_metrics(model.transform(train))


def regression_metrics_job(spark: SparkSession, root: str) -> DataFrame:
    return regression_metrics(catalog.titles(spark, root))


REGRESSION_METRICS_SQL = f"""
SELECT sqrt(avg(pow(t.runtimeMinutes - (f.intercept + f.slope * t.startYear), 2))) AS rmse,
       CASE WHEN var_pop(t.runtimeMinutes) > 0
            THEN 1 - sum(pow(t.runtimeMinutes - (f.intercept + f.slope * t.startYear), 2))
                     / (var_pop(t.runtimeMinutes) * count(*)) END AS r2
FROM ({TRAINING_ROWS_SQL}) t, ({LINE_FIT_SQL}) f
"""


def forest_fit(titles: DataFrame, params: ml.ForestParams = ml.ForestParams()) -> DataFrame:
    """Train the adult-flag forest and describe it: one row per tree.

    Columns: tree (0-based), weight, depth, num_nodes, and the class labels
    the forest predicts among.
    """
    model = ml.fit_forest(training_rows(titles), params=params)
    labels = [float(v) for v in model.stages[0].labels]
    forest = model.stages[1]
    rows = [
        (i, float(w), int(t.depth), int(t.numNodes), labels)
        for i, (t, w) in enumerate(zip(forest.trees, forest.treeWeights))
    ]
    schema = "tree int, weight double, depth int, num_nodes int, classes array<double>"
    return titles.sparkSession.createDataFrame(rows, schema)


def forest_fit_job(spark: SparkSession, root: str) -> DataFrame:
    return forest_fit(catalog.titles(spark, root))


def forest_predict(titles: DataFrame, params: ml.ForestParams = ml.ForestParams()) -> DataFrame:
    """tconst and the forest's predicted adult flag of every training row."""
    train = training_rows(titles)
    model = ml.fit_forest(train, params=params)
    return ml.predict_forest(model, train).select("tconst", "prediction")


def forest_predict_job(spark: SparkSession, root: str) -> DataFrame:
    return forest_predict(catalog.titles(spark, root))


def classification_accuracy(titles: DataFrame, params: ml.ForestParams = ml.ForestParams()) -> DataFrame:
    """One row: share of training rows whose forest prediction equals the flag."""
    train = training_rows(titles)
    model = ml.fit_forest(train, params=params)
    return ml.accuracy(ml.predict_forest(model, train))


def classification_accuracy_job(spark: SparkSession, root: str) -> DataFrame:
    return classification_accuracy(catalog.titles(spark, root))


def title_models(titles: DataFrame, params: ml.ForestParams = ml.ForestParams()) -> DataFrame:
    """The training job: fit both models and report one row of training metrics.

    Columns: n_train, slope, intercept, rmse, r2, accuracy. The training rows,
    narrowed to the feature vector and the two labels (the title id is not
    needed here), are persisted (memory and disk, recomputable from lineage)
    for the passes of both fits and their scoring, then released.
    """
    train = training_rows(titles).drop("tconst").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n_train = train.count()
        if n_train == 0:
            raise ValueError("no training rows: every title lacks start year, runtime or adult flag")
        line = ml.fit_line(train)
        slope, intercept = ml.line_coefficients(line)
        reg = ml.regression_metrics(line.transform(train)).first()
        forest = ml.fit_forest(train, params=params)
        acc = ml.accuracy(ml.predict_forest(forest, train)).first()["accuracy"]
    finally:
        train.unpersist()
    row = (n_train, slope, intercept, reg["rmse"], reg["r2"], acc)
    schema = "n_train bigint, slope double, intercept double, rmse double, r2 double, accuracy double"
    return titles.sparkSession.createDataFrame([row], schema)


def title_models_job(spark: SparkSession, root: str) -> DataFrame:
    return title_models(catalog.titles(spark, root))


def save_models(titles: DataFrame, folder: str, params: ml.ForestParams = ml.ForestParams()) -> None:
    """Fit the runtime line and the adult-flag forest and save them as ``line`` and ``forest`` in ``folder``."""
    train = training_rows(titles).drop("tconst").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if train.isEmpty():
            raise ValueError("no training rows: every title lacks start year, runtime or adult flag")
        ml.fit_line(train).save(f"{folder}/line")
        ml.fit_forest(train, params=params).save(f"{folder}/forest")
    finally:
        train.unpersist()


def score_with_saved(titles: DataFrame, folder: str) -> DataFrame:
    """tconst, startYear, predicted_runtime and predicted_adult of each title with a start year, by saved models."""
    slope, intercept = ml.line_coefficients(LinearRegressionModel.load(f"{folder}/line"))
    known = ml.assemble_features(titles.where("startYear is not null"), keep=("tconst", "startYear"))
    return ml.predict_forest(PipelineModel.load(f"{folder}/forest"), known).select(
        "tconst",
        "startYear",
        (F.lit(intercept) + F.lit(slope) * F.col("startYear")).alias("predicted_runtime"),
        F.col("prediction").alias("predicted_adult"),
    )
