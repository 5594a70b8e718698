"""A travel-time regression that learns each day and is tested on the next.

A least-squares fit needs only sums over its rows, and sums of days add up. Every load
stores those of its own days, one row per day; the model of any day follows from the
rows of the days before it, and no reading is read twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.functions.timebuckets import utc_day
from roadlens.operators.copies import once
from roadlens.session import new_work_dir
from roadlens.sources.tables import read_readings

LABEL = "avg_measured_time"
FEATURES = ("avg_speed", "vehicle_count")
LEAST_ROWS = 100
_FIRST, _SECOND = FEATURES
_PAIRS = ((_FIRST, _FIRST), (_FIRST, _SECOND), (_SECOND, _SECOND), (_FIRST, LABEL), (_SECOND, LABEL), (LABEL, LABEL))
SUMS = ["n", *(f"sum_{c}" for c in (*FEATURES, LABEL)), *(f"sum_{a}_{b}" for a, b in _PAIRS)]
SUMS_SCHEMA = "n long, " + ", ".join(f"{c} double" for c in SUMS[1:]) + ", day date"


def usable(readings: DataFrame) -> DataFrame:
    """Readings with a time stamp, both features and a travel time, copies once, with their UTC ``day``."""
    known = F.col("observed_at").isNotNull() & F.col(_FIRST).isNotNull() & F.col(_SECOND).isNotNull() & (F.col(LABEL) > 0)
    return once(readings, known, utc_day(F.col("observed_at")).alias("day"), *FEATURES, LABEL)


def learn_days(rows: DataFrame, model_dir: str) -> None:
    """Store the sums of the days in ``rows``; a day given again replaces its own."""
    sums = [F.count("*").alias("n"), *(F.sum(c).alias(f"sum_{c}") for c in (*FEATURES, LABEL))]
    sums += [F.sum(F.col(a) * F.col(b)).alias(f"sum_{a}_{b}") for a, b in _PAIRS]
    days = rows.groupBy("day").agg(*sums).coalesce(1)
    days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(model_dir)


def _fitted(total) -> tuple[Column, Column, Column]:
    """Both weights and the intercept from summed-up sums; NULL where no single fit is best."""

    def spread(a: str, b: str) -> Column:
        return total(f"sum_{a}_{b}") - total(f"sum_{a}") * total(f"sum_{b}") / total("n")

    xx, xz, zz, xy, zy = (spread(*pair) for pair in _PAIRS[:5])
    area = xx * zz - xz * xz
    known = (total("n") >= LEAST_ROWS) & (area > 1e-12 * xx * zz)
    first = F.when(known, (zz * xy - xz * zy) / area)
    second = F.when(known, (xx * zy - xz * xy) / area)
    return first, second, (total(f"sum_{LABEL}") - first * total(f"sum_{_FIRST}") - second * total(f"sum_{_SECOND}")) / total("n")


def daily_models(spark: SparkSession, model_dir: str) -> DataFrame:
    """Per day: its readings, those of all earlier days, the model fitted on these, and its error on the day."""
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row per day of the calendar
    days = spark.read.schema(SUMS_SCHEMA).parquet(model_dir)
    days = days.select("*", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"before_{c}") for c in SUMS])
    first, second, intercept = _fitted(lambda c: F.nullif(F.col(f"before_{c}"), F.lit(0)) if c == "n" else F.col(f"before_{c}"))
    fitted = days.select("*", first.alias("weight_avg_speed"), second.alias("weight_vehicle_count"), intercept.alias("intercept"))
    weights = {_FIRST: F.col("weight_avg_speed"), _SECOND: F.col("weight_vehicle_count"), LABEL: F.lit(-1.0)}
    bias = sum((w * F.col(f"sum_{c}") for c, w in weights.items()), F.lit(0.0)) / F.col("n") + F.col("intercept")
    spread = lambda a, b: F.col(f"sum_{a}_{b}") - F.col(f"sum_{a}") * F.col(f"sum_{b}") / F.col("n")
    around = sum((weights[a] * weights[b] * spread(a, b) * (1 if a == b else 2) for a, b in _PAIRS), F.lit(0.0)) / F.col("n")
    return fitted.select(
        "day", "n", F.col("before_n").alias("n_trained"), "weight_avg_speed", "weight_vehicle_count", "intercept",
        F.sqrt(F.greatest(around, F.lit(0.0)) + bias * bias).alias("rmse"),
    )


def newest_model(spark: SparkSession, model_dir: str) -> DataFrame:
    """The weights fitted on all days so far, one row, for scoring what comes next."""
    total = spark.read.schema(SUMS_SCHEMA).parquet(model_dir).agg(*[F.sum(c).alias(c) for c in SUMS])
    first, second, intercept = _fitted(F.col)
    return total.select(F.col("n").alias("n_trained"), first.alias("weight_avg_speed"), second.alias("weight_vehicle_count"), intercept.alias("intercept"))


def daily_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn all stored days but the newest, then the newest as it would arrive; report every day's model and its error."""
    rows, model_dir = usable(read_readings(spark, data_dir)), new_work_dir(spark, "daily-model")
    newest = rows.agg(F.max("day")).first()[0]
    learn_days(rows.where(F.col("day") < F.lit(newest)), model_dir)
    learn_days(rows.where(F.col("day") == F.lit(newest)), model_dir)
    return daily_models(spark, model_dir)
