"""Drop redelivered feed messages: a payload repeated within ten minutes of an earlier copy.

A message is a redelivery when an earlier message (by arrival time, then
message id) has exactly the same payload and arrived at most ten minutes before
it -- whether or not that earlier copy was itself kept.

Both forms below cut arrival time into ten-minute buckets. Inside one bucket
every copy after the first is a redelivery, since it trails the first by less
than ten minutes. The first copy of a bucket is a redelivery only when the
previous bucket's last copy arrived at most ten minutes before it; older
buckets are further away. So the rule needs, per payload and bucket, only the
first copy and the last arrival -- two mergeable aggregates -- and no group
ever holds more than one payload's copies of one bucket.

``drop_redeliveries`` applies the rule to a stored feed. ``start_dedup`` applies it
to a live one: every trigger stores the two aggregates of its payloads and buckets,
and ``kept_messages`` merges what is stored and decides. A partition of the feed that
is read hours after the others still counts in its buckets, whichever of its copies
came first, and nothing has to be kept in memory between triggers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.streaming import store

REDELIVERY_SECONDS = 600
_WIDTH_US = REDELIVERY_SECONDS * 1_000_000
BUCKET_SCHEMA = "value string, bucket long, first struct<arrived_at: timestamp, message_id: bigint>, last_us long"


def _bucket_firsts(feed: DataFrame) -> DataFrame:
    us = F.unix_micros("arrived_at")
    return feed.groupBy("value", (us - F.pmod(us, F.lit(_WIDTH_US))).alias("bucket")).agg(
        F.min(F.struct("arrived_at", "message_id")).alias("first"), F.max(us).alias("last_us")
    )


def _first_copies(per_bucket: DataFrame) -> DataFrame:
    """The messages that are no redeliveries, from one row per payload and bucket. NULL payloads equal each other."""
    previous = per_bucket.select(
        F.col("value").alias("_value"), (F.col("bucket") + F.lit(_WIDTH_US)).alias("_bucket"), F.col("last_us").alias("prev_last_us")
    )
    same = F.col("value").eqNullSafe(F.col("_value")) & (F.col("bucket") == F.col("_bucket"))
    gap = F.unix_micros("first.arrived_at") - F.col("prev_last_us")
    kept = per_bucket.join(previous, same, "left").where(gap.isNull() | (gap > F.lit(_WIDTH_US)))
    return kept.select("first.message_id", "value", "first.arrived_at")


def drop_redeliveries(feed: DataFrame) -> DataFrame:
    """Messages that are not redeliveries, from a stored feed."""
    return _first_copies(_bucket_firsts(feed))


def start_dedup(feed: DataFrame, output_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the table behind :func:`kept_messages` at ``output_dir`` up to date with a live feed."""
    writer = feed.writeStream.foreachBatch(lambda rows, epoch: store.write_batch(_bucket_firsts(rows), output_dir, epoch))
    return writer.option("checkpointLocation", checkpoint_dir).trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def kept_messages(spark: SparkSession, output_dir: str) -> DataFrame:
    """Messages that are not redeliveries among all that :func:`start_dedup` has read so far."""
    parts = store.read_batches(spark, output_dir, BUCKET_SCHEMA)
    return _first_copies(parts.groupBy("value", "bucket").agg(F.min("first").alias("first"), F.max("last_us").alias("last_us")))
