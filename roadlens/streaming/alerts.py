"""Live congestion alerts: a segment slows to under half its normal speed, and recovers.

What must be known of a segment between triggers is its newest time stamp and the
alert that is open. Every trigger reads these rows as the trigger before left them and
stores those that changed under its own number, so a trigger that is processed again,
after a failure or a restart, starts from the same rows and replaces what it had
written. Now and then a trigger stores all of them, and older ones are not read again.
An alert is stored when it is raised, and again whenever it gets worse or is cleared.

Messages of a trigger are taken in order of arrival, and triggers in the order they are
read. A message counts only if its time stamp is later than all before it, so
repeated and overtaken messages neither raise nor clear anything. Of messages with
the same segment and time stamp only the first can count; the others go before anything
is sorted, which leaves one row for each moment at which a segment reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.operators.copies import once
from roadlens.operators.decode import decoded_readings
from roadlens.streaming import store
from roadlens.streaming.monitor import BATCH_INTERVAL

SLOW_SHARE = 0.5  # of the segment's normal speed
ALERT = "message_id long, report_id string, raised_at timestamp, cleared_at timestamp, lowest_speed double"
ALERT_SCHEMA = f"id string, version long, {ALERT}"
FULL_STATE_EVERY = 100  # triggers
STATE_SCHEMA = "report_id string, newest timestamp, message_id long, raised_at timestamp, lowest_speed double"


def normal_speeds(readings: DataFrame) -> DataFrame:
    """The mean speed of every segment over its stored readings with vehicles, copies once."""
    moving = (F.col("vehicle_count") > 0) & F.col("avg_speed").isNotNull()
    return once(readings, moving, "report_id", "avg_speed").groupBy("report_id").agg(F.avg("avg_speed").alias("normal_speed"))


def judged_messages(messages: DataFrame, normal: DataFrame, state: DataFrame) -> DataFrame:
    """The messages that count, each with the alert it belongs to, if any.

    An alert's messages are the slow ones (``slow``) and the one that clears it.
    """
    moving = decoded_readings(messages, with_event_time=True).where((F.col("vehicle_count") > 0) & F.col("event_time").isNotNull())
    arrival = F.struct("arrived_at", "message_id")
    first = moving.groupBy("report_id", "event_time").agg(F.min(arrival).alias("arrival"), F.min_by("avg_speed", arrival).alias("speed"))
    before = state.select("report_id", "newest", F.when(F.col("message_id").isNotNull(), F.struct("message_id", "raised_at", "lowest_speed")).alias("open"))
    known = first.join(normal, "report_id").join(before, "report_id", "left")

    in_order = Window.partitionBy("report_id").orderBy("arrival")
    newest = F.greatest("newest", F.max("event_time").over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
    counted = known.withColumn("_newest", newest).where(F.col("_newest").isNull() | (F.col("event_time") > F.col("_newest")))
    slow = counted.withColumn("slow", F.col("speed") < F.col("normal_speed") * SLOW_SHARE)
    was_slow = F.coalesce(F.lag("slow").over(in_order), F.col("open").isNotNull())
    marked = slow.withColumn("_was_slow", was_slow)
    raised = F.struct(F.col("arrival.message_id").alias("message_id"), F.col("arrival.arrived_at").alias("raised_at"), F.lit(None).cast("double").alias("lowest_speed"))
    latest = F.last(F.when(F.col("slow") & ~F.col("_was_slow"), raised), ignorenulls=True).over(in_order)
    alert = F.when(F.col("slow") | F.col("_was_slow"), F.coalesce(latest, F.col("open")))
    return marked.select("report_id", "event_time", "arrival.arrived_at", "speed", "slow", alert.alias("alert"))


def changed_alerts(judged: DataFrame) -> DataFrame:
    """The alerts that the messages raised, went on with or cleared, as they stand now."""
    alerts = judged.where(F.col("alert").isNotNull()).groupBy("alert.message_id", "report_id", "alert.raised_at")
    return alerts.agg(
        F.max(F.when(~F.col("slow"), F.col("arrived_at"))).alias("cleared_at"),
        F.least(F.min("alert.lowest_speed"), F.min(F.when(F.col("slow"), F.col("speed")))).alias("lowest_speed"),
    )


def state_before(spark: SparkSession, path: str, epoch: int) -> DataFrame:
    """One row per segment heard so far, as trigger ``epoch`` finds it."""
    rows = store.read_batches(spark, path, STATE_SCHEMA, [max(epoch - 1, 0) // FULL_STATE_EVERY]).where(F.col(store.EPOCH) < epoch)
    newest = F.max_by(F.struct("newest", "message_id", "raised_at", "lowest_speed"), store.EPOCH)
    return rows.groupBy("report_id").agg(newest.alias("_row")).select("report_id", "_row.*")


def start_alerts(feed: DataFrame, normal: DataFrame, output_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Raise and clear alerts on a streaming feed; ``normal`` holds the ``normal_speeds``."""

    def write(messages: DataFrame, epoch: int) -> None:
        path = f"{output_dir}/state"
        state = state_before(messages.sparkSession, path, epoch)
        judged = judged_messages(messages, normal, state).persist()
        try:
            alerts = changed_alerts(judged)
            rows = alerts.withColumns({"id": F.col("message_id").cast("string"), "version": F.lit(epoch).cast("long")})
            store.write_batch(rows, f"{output_dir}/alerts", epoch, store.hour_number(F.col("raised_at")))
            heard = judged.groupBy("report_id").agg(F.max("event_time").alias("newest"))
            now = heard.join(alerts.where("cleared_at IS NULL").drop("cleared_at"), "report_id", "left")
            if epoch % FULL_STATE_EVERY == 0:
                now = now.unionByName(state.join(heard, "report_id", "left_anti"))
            store.write_batch(now, path, epoch, F.lit(epoch // FULL_STATE_EVERY).cast("long"))
        finally:
            judged.unpersist()

    writer = feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"processingTime": BATCH_INTERVAL})).start()


def alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Every alert so far; ``cleared_at`` is NULL while it lasts."""
    return store.read_latest(spark, f"{output_dir}/alerts", ALERT_SCHEMA).drop("id")
