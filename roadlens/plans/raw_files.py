"""The traffic report and the regression straight from raw text files.

Raw files hold comma-separated lines without quoting; only a line feed ends a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators.report import traffic_report
from roadlens.plans import regression
from roadlens.plans.batch import read_traffic_report
from roadlens.plans.ingest import LOADED_SCHEMA, OUTCOME, load_reading_lines
from roadlens.session import new_work_dir
from roadlens.sources.lines import read_readings_csv, read_segments_csv, read_text_lines
from roadlens.sources.tables import read_reading_lines, read_segments


def export_readings(lines: DataFrame, output_dir: str) -> None:
    """Write reading lines as text files, each line as it is."""
    lines.select("line").write.text(output_dir, lineSep="\n")


def export_segments(segments: DataFrame, output_dir: str) -> None:
    """Write segments as text files of comma-joined fields, NULL as empty text."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in segments.columns]
    segments.select(F.concat_ws(",", *fields)).write.text(output_dir, lineSep="\n")


def report_from_files(spark: SparkSession, readings_path: str, segments_path: str, output_dir: str) -> DataFrame:
    """Write the report over raw files to ``<output_dir>/report`` and return it.

    The typed readings and the quarantine of invalid lines are kept in
    ``<output_dir>/readings``. Segments without coordinates lie outside every box but
    count for their street and city.
    """
    lines = read_text_lines(spark, readings_path).withColumn("line_no", F.lit(None).cast("long"))
    load_reading_lines(lines, f"{output_dir}/readings")
    loaded = spark.read.schema(LOADED_SCHEMA).parquet(f"{output_dir}/readings").where(F.col(OUTCOME) == "typed")
    segments = read_segments_csv(spark, segments_path, on_error="null")
    traffic_report(loaded, segments).write.partitionBy("level").parquet(f"{output_dir}/report")
    return read_traffic_report(spark, f"{output_dir}/report")


def regression_from_files(spark: SparkSession, readings_path: str, model_dir: str) -> DataFrame:
    """Fit the regression on the valid lines of raw files, keep it in ``model_dir`` and report its weights."""
    training = regression.with_linear_label(read_readings_csv(spark, readings_path, on_error="drop"))
    model = regression.fit_linear(training, list(regression.LABEL_WEIGHTS))
    model.write().save(model_dir)
    weights = regression.coefficients(spark, model, list(regression.LABEL_WEIGHTS))
    return weights.select(F.lit(training.count()).cast("long").alias("n"), "*")


def report_from_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored lines and segments as raw files and report on these alone."""
    raw = new_work_dir(spark, "raw-files")
    export_readings(read_reading_lines(spark, data_dir), f"{raw}/readings")
    export_segments(read_segments(spark, data_dir), f"{raw}/segments")
    return report_from_files(spark, f"{raw}/readings", f"{raw}/segments", f"{raw}/out")


def regression_from_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored lines as raw files and fit the regression on these alone."""
    raw = new_work_dir(spark, "raw-files")
    export_readings(read_reading_lines(spark, data_dir), f"{raw}/readings")
    return regression_from_files(spark, f"{raw}/readings", f"{raw}/model")
