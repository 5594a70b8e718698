"""The stream monitor: statistics of every 10-second micro-batch of the feed.

A micro-batch is the set of messages whose arrival time falls in one
epoch-aligned 10-second window (``batch_start``). Keying batches by arrival
time, rather than by whatever the trigger happened to pick up, makes the
results reproducible: a replay, a restart or a slower cluster gives the same
batches.

Every trigger reduces its messages to mergeable partial rows (counts, sums,
minima, maxima) per window and segment id, joins those to the segments, tags
them with their groups -- the batch itself, its street when the segment starts
and ends on one street, its city likewise -- and stores one partial row per
group. The final figures of the windows it touched are then merged from all
partial rows stored so far. A partition of the feed that is read minutes or
hours after the others therefore adds to its windows; there is no watermark that
could drop it, and no state but the stored rows.

Rows are stored by hour, and a trigger reads only the hours of its own windows. Now
and then the batches of an hour are merged into one snapshot. So the work of a
trigger depends on what arrived, not on how long the monitor has been running.

The join is planned anew for every trigger, from the segment table as it is then. A
segment table too large to broadcast can be stored in buckets (``tables.save_bucketed``):
then a trigger's partial rows move to the segments, and the segments stay where they are.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from roadlens.functions.text import stable_id
from roadlens.operators import partials as P
from roadlens.operators.decode import decoded_readings, rejected_messages
from roadlens.operators.grid import areas_of_segments
from roadlens.operators.ranking import positions_within
from roadlens.operators.stats import clamp_max, clamp_min, stat_names
from roadlens.schemas import MEASURES
from roadlens.streaming import store

log = logging.getLogger(__name__)

BATCH_INTERVAL = "10 seconds"
PARTIALS = "partials"
QUARANTINE = "quarantine"
PARTIAL_SCHEMA = "batch_start timestamp, level string, key string, seen long, _n long, " + ", ".join(
    f"_sum_{m} double, _cnt_{m} long, _min_{m} double, _max_{m} double" for m in MEASURES
)
# The result tables of a full monitor; a caller may ask for fewer.
TABLES = ("monitor", "count", "averages", "extremes", "keyed", "street_ranking", "city_ranking", QUARANTINE)
# The groups that a table needs besides the batch itself.
LEVELS = {
    "monitor": ("street", "city"), "groups": ("street", "city"), "keyed": ("street", "city"), "keyed_compat": ("street", "city"),
    "street_ranking": ("street",), "city_ranking": ("city",),
}


def active_messages(feed: DataFrame) -> DataFrame:
    """Decoded readings with at least one vehicle, with ``batch_start``."""
    return (
        decoded_readings(feed)
        .where(F.col("vehicle_count") > 0)
        .withColumn("batch_start", F.window("arrived_at", BATCH_INTERVAL).start)
    )


def _tag(level: str, key: Column) -> Column:
    return F.struct(F.lit(level).alias("level"), key.cast("string").alias("key"))


def batch_partials(
    messages: DataFrame,
    segments: DataFrame,
    levels: Iterable[str],
    areas: DataFrame | None = None,
    segment_buckets: int | None = None,
) -> DataFrame:
    """One partial row per window and group of the messages given (``PARTIAL_SCHEMA``).

    ``levels`` names the groups wanted besides the batch itself: ``street``,
    ``city``. With ``areas``, every area holding both end points of a segment is a
    group too. ``seen`` counts active readings, matched or not, and only grows
    when partial rows are merged. ``segment_buckets`` is the number of buckets that
    ``segments`` are stored in by ``report_id``, if they are.
    """
    names = ["report_id", "street_1", "street_2", "city_1", "city_2"]
    if areas is None:
        seg = segments.select(*names)
    else:
        ends = ["lat_1", "lon_1", "lat_2", "lon_2"]
        seg = areas_of_segments(segments.select(*names, *ends), areas).drop(*ends)
    per_segment = P.per_segment(active_messages(messages), ["batch_start"])
    if segment_buckets:
        per_segment = per_segment.repartition(segment_buckets, "report_id")
    joined = per_segment.join(seg.withColumn("_matched", F.lit(True)), "report_id", "left")
    matched = F.col("_matched").isNotNull()
    tags = [_tag("batch", F.lit(None))]
    for level in levels:
        first, second = F.col(f"{level}_1"), F.col(f"{level}_2")
        tags.append(F.when(matched & (first == second), _tag(level, first)))
    groups = F.array(*tags)
    if areas is not None:
        own = F.coalesce("area_ids", F.array().cast("array<bigint>"))
        groups = F.concat(groups, F.transform(own, lambda a: _tag("area", a)))
    tagged = joined.withColumn("_group", F.explode(F.filter(groups, lambda t: t.isNotNull())))
    merge = [F.sum("_n").alias("seen"), F.sum(F.when(matched, F.col("_n")).otherwise(0)).alias("_n")]
    for m in MEASURES:
        for part, f in (("sum", F.sum), ("cnt", F.sum), ("min", F.min), ("max", F.max)):
            merge.append(f(F.when(matched, F.col(f"_{part}_{m}"))).alias(f"_{part}_{m}"))
    return tagged.groupBy("batch_start", "_group.level", "_group.key").agg(*merge)


def merged_partials(partials: DataFrame) -> DataFrame:
    """Fewer partial rows that mean the same: one per window and group."""
    parts = {"sum": F.sum, "cnt": F.sum, "min": F.min, "max": F.max}
    merge = [F.sum(c).alias(c) for c in ("seen", "_n")] + [f(f"_{p}_{m}").alias(f"_{p}_{m}") for m in MEASURES for p, f in parts.items()]
    return partials.groupBy("batch_start", "level", "key").agg(*merge)


def merged_groups(partials: DataFrame) -> DataFrame:
    """Final figures per (batch_start, level, key): ``n``, the nine statistics, ``gid`` and ``version``.

    ``gid`` is a stable id of the group. ``version`` is the number of readings seen in
    the whole window so far, so of two results for a window the later one is larger.
    """
    groups = partials.groupBy("batch_start", "level", "key").agg(*P.merged_stats(), F.sum("seen").alias("_seen"))
    version = F.max("_seen").over(Window.partitionBy("batch_start"))
    # Epoch microseconds, not the timestamp's text, so the id ignores the session time zone.
    gid = stable_id(F.unix_micros("batch_start"), F.col("level"), F.col("key"))
    return groups.withColumns({"version": version, "gid": gid}).drop("_seen")


def to_long(groups: DataFrame) -> DataFrame:
    """(id, batch_start, level, key, metric, value, version): ``n`` for batch rows, then non-NULL statistics.

    ``id`` is the group's id and the metric name, so it depends only on
    (batch_start, level, key, metric) and costs no hashing per metric row.
    """
    metrics = [F.struct(F.lit("n").alias("metric"), F.col("n").cast("double").alias("value"))]
    metrics += [F.struct(F.lit(s).alias("metric"), F.col(s).alias("value")) for s in stat_names()]
    long = groups.select("gid", "batch_start", "level", "key", "version", F.inline(F.array(*metrics)))
    keep = F.col("value").isNotNull() & ((F.col("metric") != "n") | (F.col("level") == "batch"))
    ident = F.concat(F.col("gid"), F.lit(":"), F.col("metric"))
    return long.where(keep).select(ident.alias("id"), "batch_start", "level", "key", "metric", "value", "version")


def result_tables(groups: DataFrame) -> dict[str, DataFrame]:
    """The rows of every result table for one set of merged groups, each with ``id`` and ``version``.

    ``count_int``, ``aggregated`` and ``folded`` hold count, means and extremes in
    the legacy layout: 32-bit columns, with the legacy constants where a batch has
    no value. ``keyed_compat`` has an opaque id, a name and one 32-bit value.
    """
    batch = groups.where(F.col("level") == "batch").withColumnRenamed("gid", "id")
    keep = lambda *cols: batch.select("id", "batch_start", *cols, "version")
    avgs, lows, highs = ([f"{m}_{s}" for m in MEASURES] for s in ("avg", "min", "max"))
    keyed = to_long(groups).where(F.col("level").isin("street", "city"))
    return {
        "monitor": to_long(groups),
        "groups": groups.withColumnRenamed("gid", "id"),
        "count": keep(F.col("n").cast("long").alias("n")),
        "averages": keep(*avgs),
        "extremes": keep(*lows, *highs),
        "keyed": keyed,
        "street_ranking": peak_rankings(groups, "street"),
        "city_ranking": peak_rankings(groups, "city"),
        "count_int": keep(F.col("n").cast("int").alias("n")),
        "aggregated": keep(*[F.coalesce(F.col(c), F.lit(0.0)).cast("float").alias(c) for c in avgs]),
        "folded": keep(
            *[clamp_min(F.col(c)).cast("float").alias(c) for c in lows], *[clamp_max(F.col(c)).cast("float").alias(c) for c in highs]
        ),
        "keyed_compat": keyed_compat(keyed),
    }


def peak_rankings(groups: DataFrame, level: str) -> DataFrame:
    """Per batch: every street (or city) by peak vehicle count, busiest first, ties by name."""
    peaks = groups.where((F.col("level") == level) & F.col("vehicle_count_max").isNotNull())
    peaks = peaks.select(F.col("gid").alias("id"), "batch_start", F.col("key").alias(level), "vehicle_count_max", "version")
    ranked = positions_within(peaks, ["batch_start"], [F.desc("vehicle_count_max"), F.asc(level)])
    return ranked.select("id", "batch_start", "position", level, "vehicle_count_max", "version")


def quarantined(messages: DataFrame) -> DataFrame:
    """The messages that do not decode into a reading."""
    bad = rejected_messages(messages)
    return bad.select(F.col("message_id").cast("string").alias("id"), "*", F.lit(1).cast("long").alias("version"))


@dataclass
class MonitorSink:
    """``foreachBatch`` callback: store the trigger's partial rows, then the result tables of the windows it touched."""

    output_dir: str
    segments: DataFrame
    tables: tuple[str, ...] = TABLES
    areas: DataFrame | None = None
    show_rankings: bool = True
    # (rows, table path, batch id) -> None; the Parquet upsert store by default.
    write: Callable[[DataFrame, str, int], None] = field(default=store.write_batch)
    segment_buckets: int | None = None

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        spark, path = messages.sparkSession, f"{self.output_dir}/{PARTIALS}"
        levels = sorted({level for table in self.tables for level in LEVELS.get(table, ())})
        if QUARANTINE in self.tables:
            self.write(quarantined(messages), f"{self.output_dir}/{QUARANTINE}", batch_id)
        own = batch_partials(messages, self.segments, levels, self.areas, self.segment_buckets).persist()
        merged = None
        try:
            store.write_batch(own, path, batch_id)
            hours = [r[0] for r in own.select(store.hour_of(own)).distinct().collect()]
            stored = store.read_batches(spark, path, PARTIAL_SCHEMA, hours)
            merged = merged_groups(stored.join(own.select("batch_start").distinct(), "batch_start", "left_semi")).persist()
            rows = result_tables(merged)
            for name in self.tables:
                if name != QUARANTINE:
                    self.write(rows[name], f"{self.output_dir}/{name}", batch_id)
            if self.show_rankings:
                for level in ("street", "city"):
                    if f"{level}_ranking" in self.tables:
                        latest = rows[f"{level}_ranking"].orderBy(F.desc("batch_start"), "position").take(20)
                        log.info("latest %s ranking: %s", level, [(str(r[1]), *r[2:5]) for r in latest])
        finally:
            own.unpersist()
            if merged is not None:
                merged.unpersist()
        self.compact(spark, hours, batch_id)

    def compact(self, spark: SparkSession, hours: Iterable[int], before: int) -> None:
        """Merge the batches of those ``hours`` that have gathered many."""
        due = store.compact(spark, f"{self.output_dir}/{PARTIALS}", PARTIAL_SCHEMA, merged_partials, before, hours)
        if due and self.write is store.write_batch:
            for name in self.tables:
                store.compact(spark, f"{self.output_dir}/{name}", result_schema(spark, name), store.latest, before, due, least=2)


def start_monitor(
    feed: DataFrame,
    segments: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    *,
    trigger: dict | None = None,
    tables: Iterable[str] = TABLES,
    show_rankings: bool = True,
    write: Callable[[DataFrame, str, int], None] = store.write_batch,
    areas: DataFrame | None = None,
    segment_buckets: int | None = None,
) -> StreamingQuery:
    """Start the monitor on a streaming feed; results go under ``output_dir``.

    ``trigger`` defaults to a 10-second processing-time trigger; pass
    ``{"availableNow": True}`` to drain what is there and stop. Restarting with
    the same ``checkpoint_dir`` resumes where the last run stopped. Only the
    result tables named in ``tables`` are computed. ``write`` stores each of them
    (the Parquet upsert store by default; see ``store.cassandra_writer``). With
    ``areas``, every named area holding a segment becomes a group of level
    ``area`` as well. ``segment_buckets`` says how many buckets a bucketed segment
    table has.
    """
    sink = MonitorSink(output_dir, segments, tuple(tables), areas, show_rankings, write, segment_buckets)
    writer = feed.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    return writer.trigger(**(trigger or {"processingTime": BATCH_INTERVAL})).start()


# --- reading the stored results ---------------------------------------------


def result_schema(spark: SparkSession, table: str) -> T.StructType:
    """The columns a result table is stored with."""
    if table == QUARANTINE:
        return T.StructType.fromDDL("id string, message_id long, value string, arrived_at timestamp, version long")
    return result_tables(merged_groups(spark.createDataFrame([], PARTIAL_SCHEMA)))[table].schema


def read_result(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    """One result table of a monitor run, upserts resolved; empty if the feed was."""
    return store.read_latest(spark, f"{output_dir}/{table}", result_schema(spark, table))


def batch_summary(groups: DataFrame, *, compat: bool = False) -> DataFrame:
    """Per batch: ``n`` and the nine statistics; ``compat`` applies the legacy constants."""
    g = groups.where(F.col("level") == "batch")
    cols = [F.col("batch_start"), F.col("n").cast("long").alias("n")]
    for m in MEASURES:
        avg, lo, hi = F.col(f"{m}_avg"), F.col(f"{m}_min"), F.col(f"{m}_max")
        if compat:
            avg, lo, hi = F.coalesce(avg, F.lit(0.0)), clamp_min(lo), clamp_max(hi)
        cols += [avg.alias(f"{m}_avg"), lo.alias(f"{m}_min"), hi.alias(f"{m}_max")]
    return g.select(*cols)


def keyed_compat(keyed: DataFrame) -> DataFrame:
    """Keyed rows in the legacy layout: opaque stable id, name, 32-bit value with seeded extremes."""
    value = (
        F.when(F.col("metric").endswith("_min"), clamp_min(F.col("value")))
        .when(F.col("metric").endswith("_max"), clamp_max(F.col("value")))
        .otherwise(F.col("value"))
    )
    return keyed.select(F.md5("id").alias("id"), F.col("key").alias("val1"), value.cast("float").alias("val2"), "version")
