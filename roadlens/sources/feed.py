"""Streaming sources for the message feed.

Two interchangeable sources give the same columns as the stored
``feed_messages`` table (message_id, topic, kafka_partition, msg_offset, value,
arrived_at):

* ``feed_stream`` -- a landing folder of Parquet files, read as they appear;
* ``kafka_feed_stream`` -- a Kafka topic (needs the Spark Kafka connector).

``arrived_at`` is the time the message reached the topic; micro-batch windows
and lateness are measured on it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.schemas import FEED_SCHEMA

# Offsets below 2**40 per partition keep Kafka-derived message ids unique.
_OFFSET_BITS = 40


def _is_local_file(path: str) -> bool:
    local = path.removeprefix("file:")
    return "://" not in local and os.path.isfile(local)


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a feed folder (or a single Parquet file) in arrival order.

    Each micro-batch takes the files that appeared since the previous one, at
    most ``max_files_per_trigger`` of them, oldest first.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_local_file(path):
        folder, name = os.path.split(path.removeprefix("file:"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def kafka_feed_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to one topic; keep the value as text and drop the key."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    message_id = F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col("offset")
    return raw.select(
        message_id.alias("message_id"),
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("arrived_at"),
    )
