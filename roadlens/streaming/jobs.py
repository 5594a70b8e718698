"""Streaming jobs run to completion over a stored feed, returning what they stored.

Each function treats ``<data_dir>/feed_messages.parquet`` as the landing folder
of a live feed, runs the streaming query with an ``availableNow`` trigger (drain
everything, then stop), and reads back the committed output. Outputs and
checkpoints go to a fresh folder under the session's checkpoint root, so runs
never share state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadlens.operators.ranking import materialize
from roadlens.plans.regression import LABEL_WEIGHTS, coefficients, train
from roadlens.schemas import MEASURES
from roadlens.session import new_work_dir, stream_partitions
from roadlens.sources.feed import feed_stream
from roadlens.sources.tables import read_areas, read_feed, read_readings, read_segments, table_path
from roadlens.streaming import alerts, dedup, feeds, monitor, silence, store

DRAIN = {"availableNow": True}


def feed_of(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored feed of ``data_dir`` as a streaming source."""
    return feed_stream(spark, table_path(data_dir, "feed_messages"), max_files_per_trigger)


def _drain(spark: SparkSession, start: Callable[[], StreamingQuery]) -> StreamingQuery:
    """Start a stream with state partitions sized to the cluster and wait until it has drained its input."""
    with stream_partitions(spark):
        query = start()
    query.awaitTermination()
    return query


# --- the monitor ------------------------------------------------------------


def run_monitor(spark: SparkSession, data_dir: str, *tables: str, areas: DataFrame | None = None) -> str:
    """Run the monitor over the stored feed for the result ``tables`` named; return the folder that holds them."""
    work = new_work_dir(spark, "monitor")
    _drain(spark, lambda: monitor.start_monitor(
        feed_of(spark, data_dir), read_segments(spark, data_dir), f"{work}/results", f"{work}/checkpoint",
        trigger=DRAIN, tables=tables, areas=areas,
    ))
    return f"{work}/results"


def _stored(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return monitor.read_result(spark, run_monitor(spark, data_dir, table), table)


def stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined active readings per 10-second batch, as stored in the count table."""
    return _stored(spark, data_dir, "count").select("batch_start", "n")


def stream_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each measure per batch, as stored in the averages table."""
    return _stored(spark, data_dir, "averages").drop("id")


def stream_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of each measure per batch, as stored in the extremes table."""
    return _stored(spark, data_dir, "extremes").drop("id")


def stream_summary_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch count and statistics with the legacy constants for empty results.

    The run also writes the count, aggregated and folded tables of the legacy
    layout, whose 32-bit columns other systems read.
    """
    results = run_monitor(spark, data_dir, "groups", "count_int", "aggregated", "folded")
    return monitor.batch_summary(monitor.read_result(spark, results, "groups"), compat=True)


def _level_stats(groups: DataFrame, level: str) -> DataFrame:
    stats = [c for c in groups.columns if c.endswith(("_avg", "_min", "_max"))]
    own = groups.where(F.col("level") == level)
    return own.select("batch_start", F.col("key").alias(level), F.col("n").cast("long").alias("n"), *stats)


def stream_street_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics per street within each batch."""
    return _level_stats(_stored(spark, data_dir, "groups"), "street")


def stream_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics per city within each batch."""
    return _level_stats(_stored(spark, data_dir, "groups"), "city")


def stream_street_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streets of each batch by peak vehicle count, as stored in the street ranking."""
    return _stored(spark, data_dir, "street_ranking").drop("id")


def stream_city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities of each batch by peak vehicle count, as stored in the city ranking."""
    return _stored(spark, data_dir, "city_ranking").drop("id")


def stream_keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every street and city statistic of every batch as its own row."""
    return _stored(spark, data_dir, "keyed").drop("id")


def stream_keyed_table_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed statistics in the legacy layout: id, name, 32-bit value."""
    return _stored(spark, data_dir, "keyed_compat")


def stream_traffic_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole monitor with all its tables; returns the long form: batch, street and city rows."""
    results = run_monitor(spark, data_dir, *monitor.TABLES)
    return monitor.read_result(spark, results, "monitor").drop("id")


def stream_area_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 10-second batch and named area: count and statistics of active joined readings.

    The monitor runs with the areas table as an extra level; an area appears in
    a batch when at least one active reading joined a segment lying inside it.
    """
    areas = read_areas(spark, data_dir)
    results = run_monitor(spark, data_dir, "groups", areas=areas)
    groups = _level_stats(monitor.read_result(spark, results, "groups"), "area").withColumnRenamed("area", "_area")
    named = groups.join(areas.select("area_id", "area_name"), F.col("_area") == F.col("area_id").cast("string")).drop("_area")
    return named.select("batch_start", "area_id", "area_name", *[c for c in groups.columns if c not in ("batch_start", "_area")])


def monitor_sink_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed store after a run in which one batch is delivered twice.

    The monitor runs once; then the rows of its first batch are written again,
    once under the same batch id (a retried trigger) and once under a new one
    (an upstream redelivery). Reading the store resolves every copy to one row
    per id.
    """
    results = run_monitor(spark, data_dir, "monitor")
    path = f"{results}/monitor"
    written = store.read_batches(spark, path, monitor.result_schema(spark, "monitor"))
    bounds = written.agg(F.min(store.EPOCH), F.max(store.EPOCH)).first()
    if bounds[0] is not None:
        replay = materialize(written.where(F.col(store.EPOCH) == bounds[0]).drop(store.EPOCH))
        store.write_batch(replay, path, bounds[0])
        store.write_batch(replay, path, bounds[1] + 1)
    return monitor.read_result(spark, results, "monitor")


def monitor_restart_recovery(spark: SparkSession, data_dir: str, files: int = 4) -> DataFrame:
    """Stop the monitor between two triggers, restart it from its checkpoint, and return the stored result.

    The feed is laid out in ``files`` files by arrival, one for each trigger.
    """
    work = new_work_dir(spark, "monitor-restart")
    read_feed(spark, data_dir).repartitionByRange(files, "arrived_at").write.parquet(f"{work}/feed")
    segments = read_segments(spark, data_dir)

    def start() -> StreamingQuery:
        return monitor.start_monitor(
            feed_stream(spark, f"{work}/feed", 1), segments, f"{work}/results", f"{work}/checkpoint",
            trigger=DRAIN, tables=["monitor"],
        )

    first = start()
    while first.isActive and not any(p["numInputRows"] for p in first.recentProgress):
        first.awaitTermination(0.2)
    first.stop()
    _drain(spark, start)
    return monitor.read_result(spark, f"{work}/results", "monitor").drop("id")


# --- other streams ------------------------------------------------------------------


def stream_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active decoded readings joined to their segments, per batch."""
    work = new_work_dir(spark, "enriched")
    _drain(spark, lambda: feeds.start_enriched(feed_of(spark, data_dir), read_segments(spark, data_dir), f"{work}/out", f"{work}/checkpoint", DRAIN))
    return spark.read.parquet(f"{work}/out")


def ingest_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the feed into a typed readings table plus quarantine; return the typed rows."""
    work = new_work_dir(spark, "ingest-feed")
    _drain(spark, lambda: feeds.start_ingest(feed_of(spark, data_dir), f"{work}/out", f"{work}/checkpoint", DRAIN))
    schema = feeds.ingest_rows(read_feed(spark, data_dir)).schema
    typed = spark.read.schema(schema).parquet(f"{work}/out").where(F.col("outcome") == "typed")
    return typed.select("message_id", "arrived_at", "report_id", *MEASURES)


def latest_reading_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-state table: newest reading of every segment seen in the feed."""
    work = new_work_dir(spark, "current-state")
    _drain(spark, lambda: feeds.start_current_state(feed_of(spark, data_dir), f"{work}/state", f"{work}/checkpoint", DRAIN))
    return store.read_latest(spark, f"{work}/state", feeds.STATE_SCHEMA).drop("id")


def stream_event_time_street_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per street and 15-minute event-time window: rows, mean speed, vehicles."""
    work = new_work_dir(spark, "street-windows")
    segments, partitions = read_segments(spark, data_dir), read_feed(spark, data_dir).select("kafka_partition").distinct().count()
    _drain(spark, lambda: feeds.start_street_windows(feed_of(spark, data_dir), segments, f"{work}/out", f"{work}/checkpoint", DRAIN, partitions))
    return feeds.street_windows(spark, f"{work}/out")


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed without redelivered messages, deduplicated as a stream."""
    work = new_work_dir(spark, "dedup")
    _drain(spark, lambda: dedup.start_dedup(feed_of(spark, data_dir), f"{work}/out", f"{work}/checkpoint", DRAIN))
    return dedup.kept_messages(spark, f"{work}/out")


def stream_silent_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silences of more than an hour of known segments, those that still last included."""
    work = new_work_dir(spark, "silences")
    _drain(spark, lambda: silence.start_listening(feed_of(spark, data_dir), f"{work}/out", f"{work}/checkpoint", DRAIN))
    return silence.silences(spark, read_segments(spark, data_dir), f"{work}/out")


def stream_congestion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts on segments that slowed to under half their normal speed, those that still last included."""
    work = new_work_dir(spark, "alerts")
    alerts.normal_speeds(read_readings(spark, data_dir)).write.parquet(f"{work}/normal-speeds")
    normal = spark.read.parquet(f"{work}/normal-speeds")
    _drain(spark, lambda: alerts.start_alerts(feed_of(spark, data_dir), normal, f"{work}/out", f"{work}/checkpoint", DRAIN))
    return alerts.alerts(spark, f"{work}/out")


def train_and_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the stored readings, report the fit, then score every decoded feed message."""
    work = new_work_dir(spark, "train-score")
    model = train(spark, data_dir, f"{work}/model")
    coefficients(spark, model, list(LABEL_WEIGHTS)).write.mode("overwrite").parquet(f"{work}/coefficients")
    _drain(spark, lambda: feeds.start_scoring(feed_of(spark, data_dir), model, f"{work}/scored", f"{work}/checkpoint", DRAIN))
    return spark.read.parquet(f"{work}/scored")

