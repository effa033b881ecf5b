"""Models on titles: a least-squares runtime line and an adult-flag forest.

Fitting uses MLlib (normal-equation least squares; random forest on binned
features), which aggregates across tasks and solves on the driver from
summaries only. Scoring is a lazy projection and the metrics are one lazy
aggregate each, so nothing but model parameters passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_COLUMNS = ("startYear",)
REGRESSION_LABEL = "runtimeMinutes"
CLASS_LABEL = "isAdult"


def assemble_features(
    train: DataFrame,
    features: Sequence[str] = FEATURE_COLUMNS,
    keep: Sequence[str] = ("tconst", REGRESSION_LABEL, CLASS_LABEL),
) -> DataFrame:
    """Training rows with a ``features`` vector next to the kept columns."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(train).select(*keep, "features")


def features_as_columns(assembled: DataFrame, n_features: int, keep: Sequence[str]) -> DataFrame:
    """Unpack the vector into ``feature_0 .. feature_{n-1}`` double columns."""
    from pyspark.ml.functions import vector_to_array

    arr = vector_to_array(F.col("features"))
    return assembled.select(*keep[:1], *[arr[i].alias(f"feature_{i}") for i in range(n_features)], *keep[1:])


def fit_line(assembled: DataFrame, label: str = REGRESSION_LABEL) -> LinearRegressionModel:
    """Ordinary least squares with an intercept, no weights, no regularization."""
    lr = LinearRegression(featuresCol="features", labelCol=label, regParam=0.0, solver="normal")
    return lr.fit(assembled)


def line_coefficients(model: LinearRegressionModel) -> tuple[float, float]:
    """(slope, intercept) of a one-feature line."""
    return float(model.coefficients[0]), float(model.intercept)


def regression_metrics(scored: DataFrame, label: str = REGRESSION_LABEL, prediction: str = "prediction") -> DataFrame:
    """One row: rmse (divisor n) and r2 = 1 - SSE/SST, NULL when SST is 0.

    One aggregate computes both from sums, so it is a single pass with a
    map-side phase.
    """
    y = F.col(label).cast("double")
    resid2 = F.pow(y - F.col(prediction), 2)
    agg = scored.agg(
        F.avg(resid2).alias("mse"),
        F.sum(resid2).alias("sse"),
        (F.var_pop(y) * F.count(y)).alias("sst"),
    )
    return agg.select(
        F.sqrt("mse").alias("rmse"),
        F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r2"),
    )


@dataclass(frozen=True)
class ForestParams:
    num_trees: int = 20
    max_depth: int = 5
    max_bins: int = 32
    impurity: str = "gini"
    bootstrap: bool = True
    seed: int = 42


def fit_forest(assembled: DataFrame, label: str = CLASS_LABEL, params: ForestParams = ForestParams()) -> PipelineModel:
    """Random forest classifier where every distinct label value is a class.

    Labels are indexed as strings, so any integer value (a stray 5 included)
    becomes its own class, and predictions are mapped back to label values.
    """
    indexer = StringIndexer(inputCol="_label_text", outputCol="_label_index", stringOrderType="alphabetAsc")
    forest = RandomForestClassifier(
        featuresCol="features",
        labelCol="_label_index",
        predictionCol="_prediction_index",
        numTrees=params.num_trees,
        maxDepth=params.max_depth,
        maxBins=params.max_bins,
        impurity=params.impurity,
        bootstrap=params.bootstrap,
        seed=params.seed,
    )
    pipeline = Pipeline(stages=[indexer, forest])
    return pipeline.fit(assembled.withColumn("_label_text", F.col(label).cast("string")))


def predict_forest(model: PipelineModel, assembled: DataFrame) -> DataFrame:
    """Rows of ``assembled`` with ``prediction`` as a label value (double)."""
    indexer = model.stages[0]
    forest = model.stages[1]
    back = IndexToString(inputCol="_prediction_index", outputCol="_prediction_text", labels=indexer.labels)
    scored = back.transform(forest.transform(assembled))
    return scored.withColumn("prediction", F.col("_prediction_text").cast("double")).drop(
        "_prediction_index", "_prediction_text", "rawPrediction", "probability"
    )


def accuracy(scored: DataFrame, label: str = CLASS_LABEL, prediction: str = "prediction") -> DataFrame:
    """One row: the share of rows whose prediction equals the label."""
    hit = (F.col(prediction) == F.col(label).cast("double")).cast("double")
    return scored.agg(F.avg(hit).alias("accuracy"))
