"""The regression recovers the synthetic label's weights and scores with them."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from roadlens.plans import regression
from tests.oracle import assert_matches_sql

SQL_DIR = Path(regression.__file__).parent


@pytest.mark.parametrize(
    "name", ["regression_training_table", "regression_coefficients", "batch_predictions", "regression_training_error"]
)
def test_regression_job_matches_sql(spark, sf_mid, name):
    df = getattr(regression, name)(spark, sf_mid)
    assert_matches_sql(df, (SQL_DIR / f"{name}.sql").read_text(), sf_mid, rel=1e-6)


@pytest.mark.parametrize("name", ["regression_coefficients", "batch_predictions"])
def test_regression_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(regression, name)(spark, odd_dir)
    assert_matches_sql(df, (SQL_DIR / f"{name}.sql").read_text(), odd_dir, rel=1e-6)


def test_fit_recovers_weights_on_hand_rows(spark):
    # Eight made-up readings: time, speed.
    rows = [(1, 60.0, 50.0), (2, 80.0, 40.0), (3, 100.0, 30.0), (4, 40.0, 80.0),
            (5, 120.0, 20.0), (6, 600.0, 10.0), (7, 700.0, 4.0), (8, 50.0, 60.0)]
    df = spark.createDataFrame(rows, ["reading_id", "avg_measured_time", "avg_speed"])
    training = regression.with_linear_label(df)
    model = regression.fit_linear(training, ["avg_measured_time", "avg_speed"])
    coef = regression.coefficients(spark, model, ["avg_measured_time", "avg_speed"]).first()
    assert coef.weight_avg_measured_time == pytest.approx(3.55, rel=1e-6)
    assert coef.weight_avg_speed == pytest.approx(6.22, rel=1e-6)
    assert abs(coef.intercept) < 1e-6
    preds = [r.prediction for r in regression.score(model, training).orderBy("reading_id").collect()]
    assert preds == pytest.approx([524.0, 532.8, 541.6, 639.6, 550.4, 2192.2, 2509.88, 550.7], rel=1e-6)


def test_rows_with_missing_features_are_left_out(spark):
    df = spark.createDataFrame(
        [(1, 10.0, None), (2, None, 5.0), (3, 1.0, 2.0), (3, 1.0, 2.0)],
        "reading_id long, avg_measured_time double, avg_speed double",
    )
    out = regression.training_table(df).collect()
    assert [r.reading_id for r in out] == [3, 3]
    assert out[0].label == pytest.approx(3.55 + 12.44)
    assert regression.training_table(df).where(F.col("label").isNull()).count() == 0
