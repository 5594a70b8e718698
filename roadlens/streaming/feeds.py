"""Streaming jobs over the message feed other than the monitor.

* ``start_enriched``  -- active decoded readings joined to segment metadata;
* ``start_ingest``    -- decoded readings and the quarantine of bad messages;
* ``start_current_state`` -- newest reading per segment, upserted as messages arrive;
* ``start_street_windows`` -- per street and 15-minute event-time window, written once, when final;
* ``start_scoring``   -- every decoded reading scored by a fitted regression model.

File outputs use Spark's file sink, which commits each micro-batch through a
metadata log: a restarted query neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.operators.decode import decode_messages, decoded_readings
from roadlens.operators.joins import enrich
from roadlens.operators.filters import same_street
from roadlens.plans.regression import score
from roadlens.schemas import MEASURES, SEGMENT_ATTRIBUTES
from roadlens.streaming import store
from roadlens.streaming.monitor import BATCH_INTERVAL, active_messages

WINDOW = "15 minutes"
MAX_LATENESS_SECONDS = 3_600
CLOSING_MICROS = (15 * 60 + MAX_LATENESS_SECONDS) * 1_000_000  # from a window's start until no reading can join it


def _file_sink(df: DataFrame, path: str, checkpoint_dir: str, trigger: dict | None, partition_by=()):
    df.sparkSession.createDataFrame([], df.schema).write.mode("append").partitionBy(*partition_by).parquet(path)
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**(trigger or {"processingTime": BATCH_INTERVAL})).start(path)


# --- enriched readings --------------------------------------------------------


def enriched_stream(feed: DataFrame, segments: DataFrame) -> DataFrame:
    """Active decoded readings paired with every segment row of the same id."""
    active = active_messages(feed).select("message_id", "batch_start", "report_id", *MEASURES)
    joined = enrich(active, segments)
    return joined.select("message_id", "batch_start", "report_id", *MEASURES, *SEGMENT_ATTRIBUTES)


def start_enriched(feed, segments, output_dir, checkpoint_dir, trigger=None) -> StreamingQuery:
    return _file_sink(enriched_stream(feed, segments), output_dir, checkpoint_dir, trigger)


# --- ingest -------------------------------------------------------------------


def ingest_rows(feed: DataFrame) -> DataFrame:
    """Decoded readings and quarantined messages in one frame, told apart by ``outcome``."""
    d = decode_messages(feed)
    return d.select(
        "message_id",
        "arrived_at",
        "report_id",
        *MEASURES,
        F.when(~F.col("valid"), F.col("value")).alias("value"),
        F.when(F.col("valid"), F.lit("typed")).otherwise(F.lit("quarantine")).alias("outcome"),
    )


def start_ingest(feed, output_dir, checkpoint_dir, trigger=None) -> StreamingQuery:
    """Append typed readings to ``outcome=typed`` and bad messages to ``outcome=quarantine``."""
    return _file_sink(ingest_rows(feed), output_dir, checkpoint_dir, trigger, partition_by=("outcome",))


# --- current state ------------------------------------------------------------

STATE_SCHEMA = "id string, report_id string, event_time timestamp, " + ", ".join(f"{m} double" for m in MEASURES) + (
    ", message_id long, arrived_at timestamp, version struct<event_time: timestamp, arrived_at: timestamp, message_id: bigint>"
)


def newest_per_segment(messages: DataFrame) -> DataFrame:
    """Per segment id, the valid reading with the latest time stamp, as a row of the current-state table.

    Ties go to the later arrival, then the larger message id. The three are the row's ``version``.
    """
    d = decoded_readings(messages, with_event_time=True)
    newest = F.max(F.struct("event_time", "arrived_at", "message_id", *MEASURES))
    return d.groupBy("report_id").agg(newest.alias("r")).select(
        F.col("report_id").alias("id"), "report_id", "r.event_time", *[f"r.{m}" for m in MEASURES], "r.message_id", "r.arrived_at",
        F.struct("r.event_time", "r.arrived_at", "r.message_id").alias("version"),
    )


def start_current_state(feed, output_dir, checkpoint_dir, trigger=None) -> StreamingQuery:
    """Upsert the newest reading of every trigger's segments into the table at ``output_dir``."""
    return _each_batch(feed, lambda rows, epoch: store.write_batch(newest_per_segment(rows), output_dir, epoch), checkpoint_dir, trigger)


def _each_batch(feed, write, checkpoint_dir, trigger) -> StreamingQuery:
    writer = feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"processingTime": BATCH_INTERVAL})).start()


# --- event-time windows -----------------------------------------------------------

WINDOW_SCHEMA = "window_start timestamp, street string, n long, speed_sum double, speed_count long, vehicle_count_sum double"
PROGRESS_SCHEMA = "kafka_partition int, arrived_at timestamp, partitions int"
PROGRESS_GROUP = 1_000  # batches whose progress is stored side by side


def window_partials(messages: DataFrame, segments: DataFrame, max_lateness_seconds: int = MAX_LATENESS_SECONDS) -> DataFrame:
    """Mergeable figures per 15-minute event-time window and street.

    Of valid readings that arrived within the lateness limit, on segments that
    start and end on one street. Readings are summed up per segment id before they
    meet the segments.
    """
    d = decoded_readings(messages, with_event_time=True)
    lag = F.unix_micros("arrived_at") - F.unix_micros("event_time")
    timely = d.where(lag <= F.lit(max_lateness_seconds * 1_000_000))
    figures = {"speed_sum": F.sum("avg_speed"), "speed_count": F.count("avg_speed"), "vehicle_count_sum": F.sum("vehicle_count")}
    per_segment = timely.groupBy(F.window("event_time", WINDOW).start.alias("window_start"), "report_id").agg(
        F.count(F.lit(1)).alias("n"), *[f.alias(name) for name, f in figures.items()]
    )
    streets = same_street(segments).select("report_id", "street")
    return _merged(per_segment.join(streets, "report_id"))


def _merged(parts: DataFrame) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("n", "speed_sum", "speed_count", "vehicle_count_sum")]
    return parts.groupBy("window_start", "street").agg(*sums)


def start_street_windows(feed, segments, output_dir, checkpoint_dir, trigger=None, partitions: int | None = None) -> StreamingQuery:
    """Store every trigger's share of the windows and, once for each window, its final figures.

    ``partitions`` is the number of partitions of the feed. A window is final when
    each of them has been read to a time at which a reading of the window would be
    too late; a sensor clock running ahead closes nothing. What a batch closes
    follows from how far the feed was read before and after it, which is stored, so
    a batch that runs again writes the same windows in the same place. Without
    ``partitions`` nothing is closed before the feed ends.
    """

    def write(rows: DataFrame, epoch: int) -> None:
        spark = rows.sparkSession
        store.write_batch(window_partials(rows, segments), f"{output_dir}/windows", epoch)
        if partitions is None:
            return
        known = _progress(spark, output_dir, epoch)
        newest = rows.groupBy("kafka_partition").agg(F.max("arrived_at").alias("arrived_at")).withColumn("partitions", F.lit(partitions))
        both = known.unionByName(newest).groupBy("kafka_partition").agg(F.max("arrived_at").alias("arrived_at"), F.max("partitions").alias("partitions"))
        store.write_batch(both, f"{output_dir}/progress", epoch, F.lit(epoch // PROGRESS_GROUP).cast("long"))
        since, until = _read_until(known), _read_until(_progress(spark, output_dir, epoch + 1))
        if until is not None and until != since:
            store.write_batch(_windows_between(spark, output_dir, since, until), f"{output_dir}/closed", epoch)

    return _each_batch(feed, write, checkpoint_dir, trigger)


def _progress(spark: SparkSession, output_dir: str, before: int) -> DataFrame:
    """The newest arrival read from each partition before a batch. Every batch stores it anew for all partitions."""
    group = before // PROGRESS_GROUP
    return store.read_batches(spark, f"{output_dir}/progress", PROGRESS_SCHEMA, [group - 1, group]).where(F.col(store.EPOCH) < before).drop(store.EPOCH)


def _read_until(progress: DataFrame) -> int | None:
    """The time (epoch microseconds) up to which all partitions have been read; None while one is missing."""
    newest = progress.groupBy("kafka_partition").agg(F.max("arrived_at").alias("arrived_at"), F.max("partitions").alias("partitions"))
    seen, expected, until = newest.agg(F.count("*"), F.max("partitions"), F.min(F.unix_micros("arrived_at"))).first()
    return until if seen and seen >= expected else None


def _windows_between(spark: SparkSession, output_dir: str, since: int | None, until: int | None) -> DataFrame:
    """Figures of the windows that become final after ``since`` and not after ``until``; only their hours are read."""
    hour = lambda micros: (micros - CLOSING_MICROS) // 3_600_000_000
    hours = None if since is None or until is None else range(hour(since), hour(until) + 1)
    final = F.unix_micros("window_start") + F.lit(CLOSING_MICROS)
    merged = _merged(store.read_batches(spark, f"{output_dir}/windows", WINDOW_SCHEMA, hours))
    if since is not None:
        merged = merged.where(final > since)
    if until is not None:
        merged = merged.where(final <= until)
    speed = F.when(F.col("speed_count") > 0, F.col("speed_sum") / F.col("speed_count"))
    return merged.select("window_start", "street", "n", speed.alias("avg_speed_avg"), "vehicle_count_sum")


def closed_street_windows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per 15-minute event-time window and street: readings, mean speed, vehicles. Only windows that can no longer change."""
    schema = "window_start timestamp, street string, n long, avg_speed_avg double, vehicle_count_sum double"
    return store.read_batches(spark, f"{output_dir}/closed", schema).drop(store.EPOCH)


def street_windows(spark: SparkSession, output_dir: str) -> DataFrame:
    """The closed windows and those still open, with what has been read of them: all there is once the feed has ended."""
    groups = sorted(store.live_folders(spark, f"{output_dir}/progress")[1].items())
    until = _read_until(_progress(spark, output_dir, max(groups[-1][1]) + 1)) if groups else None
    return closed_street_windows(spark, output_dir).unionByName(_windows_between(spark, output_dir, until, None))


# --- scoring ---------------------------------------------------------------------


def scored_stream(feed: DataFrame, model: PipelineModel) -> DataFrame:
    """Every decoded reading (no vehicle filter, no join) with the model's prediction."""
    rows = decoded_readings(feed).select("message_id", "avg_measured_time", "avg_speed")
    return score(model, rows).select("message_id", "avg_measured_time", "avg_speed", "prediction")


def start_scoring(feed, model, output_dir, checkpoint_dir, trigger=None) -> StreamingQuery:
    return _file_sink(scored_stream(feed, model), output_dir, checkpoint_dir, trigger)
