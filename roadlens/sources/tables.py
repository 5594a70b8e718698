"""Readers for the stored tables, each with its declared schema.

Tables are Parquet files or folders named ``<data_dir>/<table>.parquet``.
Reading with an explicit schema keeps the scan prunable: Catalyst pushes column
selections and filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlens.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traffic_readings")


def read_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "road_segments")


def read_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_lines")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_messages")


def read_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "areas")


def save_bucketed(rows: DataFrame, table: str, key: str, buckets: int) -> DataFrame:
    """Save ``rows`` as the catalog table ``table``, dealt by ``key`` into ``buckets`` files, and return it.

    Rows that are dealt the same way join it without moving it. The table must not exist yet.
    """
    dealt = rows.repartition(buckets, key)
    dealt.write.bucketBy(buckets, key).saveAsTable(table)
    return rows.sparkSession.table(table)
