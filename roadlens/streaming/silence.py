"""Segments that stop reporting: silences of more than an hour in the live feed.

Every trigger stores when each segment was first and last heard within each hour of
arrival. No silence of over an hour fits between two messages of one hour, so these rows
are all that is needed, in whatever order the feed is read. A replayed trigger replaces
its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.functions.timebuckets import hour_start, seconds_between
from roadlens.operators.decode import decoded_readings
from roadlens.streaming import store
from roadlens.streaming.monitor import BATCH_INTERVAL

HEARD_SCHEMA = "report_id string, hour timestamp, first_heard timestamp, last_heard timestamp"
NEWEST_SCHEMA = "arrived_at timestamp"
SILENCE_SECONDS = 3_600  # not less than the hour that the stored rows span


def start_listening(feed: DataFrame, output_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Store when segments were heard, and the newest arrival of any message."""

    def write(rows: DataFrame, epoch: int) -> None:
        heard = decoded_readings(rows).groupBy("report_id", hour_start(F.col("arrived_at")).alias("hour"))
        times = heard.agg(F.min("arrived_at").alias("first_heard"), F.max("arrived_at").alias("last_heard"))
        store.write_batch(times, f"{output_dir}/heard", epoch)
        store.write_batch(rows.agg(F.max("arrived_at").alias("arrived_at")), f"{output_dir}/newest", epoch)

    writer = feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"processingTime": BATCH_INTERVAL})).start()


def silences(spark: SparkSession, segments: DataFrame, output_dir: str) -> DataFrame:
    """Every silence of a known segment so far; ``silent_until`` is NULL while it lasts.

    The time before a segment is first heard is no silence.
    """
    newest = store.read_batches(spark, f"{output_dir}/newest", NEWEST_SCHEMA).agg(F.max("arrived_at").alias("_newest"))
    now = F.lit(newest.first()[0]).cast("timestamp")
    heard = store.read_batches(spark, f"{output_dir}/heard", HEARD_SCHEMA).join(segments, "report_id", "left_semi")
    hours = heard.groupBy("report_id", "hour").agg(F.min("first_heard").alias("_first"), F.max("last_heard").alias("silent_from"))
    again = F.lead("_first").over(Window.partitionBy("report_id").orderBy("hour"))
    gaps = hours.select("report_id", "silent_from", again.alias("silent_until"))
    return gaps.where(seconds_between(F.coalesce("silent_until", now), F.col("silent_from")) > SILENCE_SECONDS)
