"""Loading jobs: raw reading lines and feed messages into typed tables.

Each load parses once and writes the typed rows and the quarantined rows in the
same pass: the outcome is a partition column, so the typed table and its
quarantine are two folders of one write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.operators import decode
from roadlens.schemas import MEASURES
from roadlens.session import new_work_dir
from roadlens.sources.tables import read_feed, read_reading_lines

OUTCOME = "outcome"
LOADED_SCHEMA = "file_name string, line_no long, line string, report_id string, " + ", ".join(f"{m} double" for m in MEASURES) + f", {OUTCOME} string"


def load_reading_lines(lines: DataFrame, output_dir: str) -> tuple[str, str]:
    """Parse lines and write ``<output_dir>/outcome=typed`` and ``outcome=quarantine``.

    Returns the two folder paths. Typed rows keep file name, line number, the
    segment id as written and the three measures; quarantined rows keep the raw
    line with its file name and line number.
    """
    parsed = decode.parse_lines(lines)
    out = parsed.select(
        "file_name",
        "line_no",
        F.when(~F.col("valid"), F.col("line")).alias("line"),
        "report_id",
        *MEASURES,
        F.when(F.col("valid"), F.lit("typed")).otherwise(F.lit("quarantine")).alias(OUTCOME),
    )
    out.write.mode("overwrite").partitionBy(OUTCOME).parquet(output_dir)
    return f"{output_dir}/{OUTCOME}=typed", f"{output_dir}/{OUTCOME}=quarantine"


def reading_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw reading lines that do not parse: headers, empty, short and non-numeric lines."""
    parsed = decode.parse_lines(read_reading_lines(spark, data_dir))
    return parsed.where(~F.col("valid")).select("file_name", "line_no", "line")


def ingest_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored reading lines into a typed table plus quarantine; return the typed table."""
    out = new_work_dir(spark, "ingest-lines")
    load_reading_lines(read_reading_lines(spark, data_dir), out)
    stored = spark.read.schema(LOADED_SCHEMA).parquet(out).where(F.col(OUTCOME) == "typed")
    return stored.select("file_name", "line_no", "report_id", *MEASURES)


def feed_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages that cannot be decoded into a reading."""
    return decode.rejected_messages(read_feed(spark, data_dir))


def decode_feed_messages_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed messages decoded in the legacy raw way (see ``decode_messages_compat``), with vehicles only."""
    return decode.decode_messages_compat(read_feed(spark, data_dir))


def late_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded feed readings that arrived more than an hour after their time stamp."""
    return decode.late_messages(read_feed(spark, data_dir))
