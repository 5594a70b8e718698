"""One clean history of readings from stored tables, raw files and the live feed.

Every source is brought to the same columns together with ``origin``, the place a
reading came from. Origins are ordered: tables before files before the feed, and the
earlier line or message first. Whatever the order of loading, the smallest origin of a
reading is the copy that counts.

The history only grows: a load appends the rows whose reading and origin it does not hold
yet, so loading the same input twice adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.functions.parsing import READING_ID_FIELD, field, is_integer, payload_text, reading_struct
from roadlens.operators.copies import dealt
from roadlens.operators.decode import parse_once
from roadlens.schemas import MEASURES
from roadlens.session import new_work_dir
from roadlens.sources.tables import read_feed, read_reading_lines, read_readings

SOURCES = ("table", "file", "feed")
ORIGIN = "origin struct<rank: int, file_name: string, place: bigint, line: bigint>"
READING = "report_id string, avg_measured_time double, avg_speed double, vehicle_count double, observed_at timestamp"
HISTORY_SCHEMA = f"reading_id bigint, {ORIGIN}, {READING}"
QUARANTINE_SCHEMA = f"{ORIGIN}, text string"


def _origin(source: str, file_name: Column | None = None, place: Column | None = None, line: Column | None = None) -> Column:
    def known(value: Column | None, default: Column) -> Column:
        return default if value is None else F.coalesce(value, default)

    return F.struct(
        F.lit(SOURCES.index(source)).alias("rank"),
        known(file_name, F.lit("")).alias("file_name"),
        known(place, F.lit(0)).cast("long").alias("place"),
        known(line, F.lit(0)).cast("long").alias("line"),
    ).alias("origin")


def _parsed(parts: Column) -> Column:
    number = field(parts, READING_ID_FIELD)
    reading_id = F.when(is_integer(number), number.try_cast("long"))
    return F.struct(reading_id.alias("reading_id"), reading_struct(parts, with_event_time=True).alias("found"))


def parsed_lines(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """All lines of files and feed payloads with ``origin``, ``text``, ``valid`` and the reading's columns."""
    text = F.regexp_replace(payload_text(F.col("value")), r"\n\z", "")
    pieces = feed.select("message_id", F.posexplode(F.split(text, "\n", -1)).alias("line", "text"))
    both = lines.select(_origin("file", F.col("file_name"), F.col("line_no")), F.col("line").alias("text")).unionByName(
        pieces.select(_origin("feed", None, F.col("message_id"), F.col("line")), "text")
    )
    found = parse_once(both, ["origin", "text"], F.regexp_replace("text", r"\r+\z", ""), _parsed)
    valid = F.col("found.valid") & F.col("reading_id").isNotNull()
    return found.select(
        "origin", "text", F.coalesce(valid, F.lit(False)).alias("valid"), "reading_id",
        "found.report_id", *[f"found.{m}" for m in MEASURES], F.col("found.event_time").alias("observed_at"),
    )


def first_copies(rows: DataFrame) -> DataFrame:
    """One row per reading: the copy with the smallest origin."""
    columns = ["origin", "report_id", *MEASURES, "observed_at"]
    return dealt(rows, "reading_id").groupBy("reading_id").agg(F.min(F.struct(*columns)).alias("_first")).select("reading_id", "_first.*")


def _append_new(rows: DataFrame, path: str, schema: str, key: list[str]) -> None:
    """Append the rows whose ``key`` the table at ``path`` does not hold yet."""
    spark = rows.sparkSession
    spark.createDataFrame([], schema).write.mode("append").parquet(path)  # the first load finds an empty table
    held = spark.read.schema(schema).parquet(path).select(*key)
    rows.join(held, key, "left_anti").write.mode("append").parquet(path)


def load_history(readings: DataFrame, lines: DataFrame, feed: DataFrame, output_dir: str) -> None:
    """Add all readings to ``<output_dir>/readings`` and all invalid lines to ``<output_dir>/quarantine``."""
    spark = readings.sparkSession
    staged = new_work_dir(spark, "parsed-lines")
    parsed = parsed_lines(lines, feed)
    parsed.write.parquet(staged)  # parsed once for both tables
    parsed = spark.read.schema(parsed.schema).parquet(staged)
    columns = ["reading_id", "origin", "report_id", *MEASURES, "observed_at"]
    stored = readings.withColumn("origin", _origin("table")).select(*columns)
    found = first_copies(stored.unionByName(parsed.where("valid").select(*columns)))
    _append_new(found, f"{output_dir}/readings", HISTORY_SCHEMA, ["reading_id", "origin"])
    rejected = parsed.where("NOT valid").select("origin", "text")
    _append_new(rejected, f"{output_dir}/quarantine", QUARANTINE_SCHEMA, ["origin"])


def read_history(spark: SparkSession, output_dir: str) -> DataFrame:
    """The history with one row per reading and the name of its source."""
    rows = first_copies(spark.read.schema(HISTORY_SCHEMA).parquet(f"{output_dir}/readings"))
    source = F.element_at(F.array(*map(F.lit, SOURCES)), F.col("origin.rank") + 1)
    return rows.select("reading_id", source.alias("source"), "report_id", *MEASURES, "observed_at")


def consolidated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored readings, reading lines and feed messages as one history with one row per reading."""
    out = new_work_dir(spark, "history")
    load_history(read_readings(spark, data_dir), read_reading_lines(spark, data_dir), read_feed(spark, data_dir), out)
    return read_history(spark, out)
