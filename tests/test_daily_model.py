"""Models of each day against a fit on all earlier readings."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.plans import daily_model as M
from roadlens.sources.tables import read_readings


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_models_equal_a_fit_on_everything_before(spark, request, folder):
    data = request.getfixturevalue(folder)
    rows = M.usable(read_readings(spark, data)).toPandas()
    found = M.daily_model_refresh(spark, data).toPandas().sort_values("day")
    assert list(found["day"]) == sorted(rows["day"].unique())
    for r in found.itertuples():
        past, own = rows[rows.day < r.day], rows[rows.day == r.day]
        assert (r.n, r.n_trained) == (len(own), len(past))
        if len(past) < M.LEAST_ROWS:
            assert np.isnan([r.weight_avg_speed, r.weight_vehicle_count, r.intercept, r.rmse]).all()
            continue
        design = lambda x: np.column_stack([x.avg_speed, x.vehicle_count, np.ones(len(x))])
        fit = np.linalg.lstsq(design(past), past.avg_measured_time, rcond=None)[0]
        assert np.allclose([r.weight_avg_speed, r.weight_vehicle_count, r.intercept], fit, rtol=1e-6)
        assert r.rmse == pytest.approx(np.sqrt(np.mean((design(own) @ fit - own.avg_measured_time) ** 2)), rel=1e-6)


def test_a_new_day_changes_no_earlier_one_and_the_newest_model_knows_all(spark, sf_small, scratch):
    rows = M.usable(read_readings(spark, sf_small)).where("day > '2026-01-01'")
    last = rows.agg(F.max("day")).first()[0]
    M.learn_days(rows.where(F.col("day") < F.lit(last)), f"{scratch}/m")
    before = {r.day: r for r in M.daily_models(spark, f"{scratch}/m").collect()}
    for _ in range(2):  # the second time as after a failed job
        M.learn_days(rows.where(F.col("day") == F.lit(last)), f"{scratch}/m")
    after = {r.day: r for r in M.daily_models(spark, f"{scratch}/m").collect()}
    assert before.items() <= after.items() and set(after) - set(before) == {last}
    x = rows.toPandas()
    fit = np.linalg.lstsq(np.column_stack([x.avg_speed, x.vehicle_count, np.ones(len(x))]), x.avg_measured_time, rcond=None)[0]
    assert np.allclose(list(M.newest_model(spark, f"{scratch}/m").first())[1:], fit, rtol=1e-6)
