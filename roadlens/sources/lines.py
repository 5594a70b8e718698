"""Readers for raw comma-separated reading and segment files.

``spark.read.text`` keeps every line exactly as stored: quotes stay literal,
empty fields stay ``''`` (the CSV reader would turn them into NULL and lose
empty street names), and nothing is skipped. Splitting happens in column
expressions, so the scan stays parallel over file splits and inside generated
code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.parsing import DECIMAL_PATTERN, field, split_fields, strip_one_cr
from roadlens.operators.decode import parse_lines
from roadlens.schemas import MEASURES, SEGMENTS_SCHEMA


def _check(ok, message: str, line):
    """``ok`` when true; otherwise fail the task with the offending line."""
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(F.concat(F.lit(message), line)))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every text file under ``path``, with the file it came from."""
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def read_readings_csv(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Typed readings (report_id and the three measures) from headerless reading files.

    ``on_error='fail'`` stops the job on the first line that does not parse
    (a header, a short line, a non-numeric measure); ``on_error='drop'`` skips it.
    """
    lines = read_text_lines(spark, path).select(
        "file_name", F.lit(None).cast("long").alias("line_no"), "line"
    )
    parsed = parse_lines(lines)
    if on_error == "fail":
        parsed = parsed.withColumn("valid", _check(F.col("valid"), "bad reading line: ", F.col("line")))
    return parsed.where(F.col("valid")).select("report_id", *MEASURES)


def read_segments_csv(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Segment metadata from headerless files of nine comma-separated fields.

    Field 0 is the segment id; fields 1 to 8 are street, latitude, longitude and
    city of the first end point, then of the second.

    ``on_error='fail'`` stops the job on a short line or a coordinate that is no
    number, ``'drop'`` skips such lines, and ``'null'`` skips only short lines and
    reads the coordinate as NULL.
    """
    line = strip_one_cr(F.col("value"))
    parts = split_fields(line)
    ok = F.size(parts) >= len(SEGMENTS_SCHEMA.fields)
    cols = []
    for i, f in enumerate(SEGMENTS_SCHEMA.fields):
        text = field(parts, i)
        if f.dataType.typeName() == "double":
            number_ok = F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))
            ok = ok & number_ok
            cols.append(F.when(number_ok, text.cast("double")).alias(f.name))
        else:
            cols.append(text.alias(f.name))
    raw = spark.read.text(path, lineSep="\n")
    if on_error == "null":
        checked = raw.where(F.size(parts) >= len(SEGMENTS_SCHEMA.fields))
    elif on_error == "fail":
        checked = raw.where(_check(ok, "bad segment line: ", F.col("value")))
    else:
        checked = raw.where(ok)
    return checked.select(*cols)
