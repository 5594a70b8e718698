"""Linear regression on readings: training table, fit, coefficients, scoring, error.

The label is synthetic -- an exact linear function of travel time and speed --
so a correct least-squares fit recovers its weights; that makes the fitted
model its own check. The fit is Spark ML's ``LinearRegression`` with every
tuning parameter at its default (an intercept, no regularisation); its normal-
equation solver aggregates the small Gram matrix across tasks and solves it on
the driver, so training cost grows with rows only through a distributed sum.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.session import new_work_dir
from roadlens.sources.tables import read_readings

# The synthetic training label: 3.55 * travel time + 6.22 * speed.
LABEL_WEIGHTS: Mapping[str, float] = {"avg_measured_time": 3.55, "avg_speed": 6.22}


def with_linear_label(readings: DataFrame, weights: Mapping[str, float] = LABEL_WEIGHTS) -> DataFrame:
    """Rows with every feature present, with ``label = sum(weight * feature)``.

    Other columns may be NULL or odd; repeated rows stay repeated.
    """
    features = list(weights)
    present = readings
    for f in features:
        present = present.where(F.col(f).isNotNull())
    label = None
    for f, w in weights.items():
        term = F.lit(w) * F.col(f)
        label = term if label is None else label + term
    return present.withColumn("label", label)


def training_table(readings: DataFrame, weights: Mapping[str, float] = LABEL_WEIGHTS) -> DataFrame:
    """``reading_id``, the features and the synthetic label."""
    return with_linear_label(readings, weights).select("reading_id", *weights, "label")


def fit_linear(training: DataFrame, features: Sequence[str], label: str = "label") -> PipelineModel:
    """Fit assembler + least squares (intercept, no regularisation) as one pipeline model."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction")
    return Pipeline(stages=[assembler, regression]).fit(training)


def coefficients(spark: SparkSession, model: PipelineModel, features: Sequence[str]) -> DataFrame:
    """One row: ``weight_<feature>`` per feature and ``intercept``."""
    fitted = model.stages[-1]
    values = [float(w) for w in fitted.coefficients] + [float(fitted.intercept)]
    names = [f"weight_{f}" for f in features] + ["intercept"]
    return spark.createDataFrame([tuple(values)], names)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``prediction`` added; works on batch and streaming DataFrames."""
    return model.transform(rows).drop("features")


def training_error(model: PipelineModel, training: DataFrame, label: str = "label") -> DataFrame:
    """One row: ``n``, ``rmse`` and ``r2`` of the model over its training rows."""
    scored = score(model, training)
    residual = F.col("prediction") - F.col(label)
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(residual * residual).alias("_ss_res"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("_ss_tot"),
    )
    return agg.select(
        "n",
        F.sqrt(F.col("_ss_res") / F.col("n")).alias("rmse"),
        (F.lit(1.0) - F.col("_ss_res") / F.col("_ss_tot")).alias("r2"),
    )


def train(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> PipelineModel:
    """Fit the model on the stored readings and keep it in ``model_dir`` (a new folder by default)."""
    training = with_linear_label(read_readings(spark, data_dir))
    model = fit_linear(training, list(LABEL_WEIGHTS))
    model.write().overwrite().save(model_dir or new_work_dir(spark, "regression-model"))
    return model


# --- jobs ------------------------------------------------------------------


def regression_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table built from the stored readings."""
    return training_table(read_readings(spark, data_dir))


def regression_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the stored readings, keep the model and report its weights and intercept."""
    return coefficients(spark, train(spark, data_dir), list(LABEL_WEIGHTS))


def batch_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training row scored by the fitted model."""
    model = train(spark, data_dir)
    rows = with_linear_label(read_readings(spark, data_dir))
    return score(model, rows).select("reading_id", *LABEL_WEIGHTS, "prediction")


def regression_training_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the fitted model reproduces its training labels."""
    model = train(spark, data_dir)
    return training_error(model, with_linear_label(read_readings(spark, data_dir)))
