"""Traffic jams: congestion episodes of neighbouring segments that belong together.

Two episodes are linked if their segments share a place, a street in a city, at
about the same time. Pairs of episodes are never formed. The episodes of a place
fall into runs without a long break, and all episodes of a run are linked through
one another; so a jam is a set of runs that are held together by episodes standing
in several of them. The graph has a node for each run and an edge for each such
episode at most.

Runs are found within each day first. What is left of a day are a few spans, so a
busy place is not walked through by one task episode by episode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlens.functions.timebuckets import seconds_between, utc_day
from roadlens.operators.congestion import LONGEST_GAP_SECONDS
from roadlens.operators.graph import connected_components
from roadlens.operators.ranking import materialize

PLACE = ["street", "city"]


def places(segments: DataFrame) -> DataFrame:
    """The streets, each in its city, at both ends of every segment id (``report_id``, ``street``, ``city``)."""
    ends = [F.struct(F.col(f"street_{i}").alias("street"), F.col(f"city_{i}").alias("city")) for i in (1, 2)]
    found = segments.select("report_id", F.inline(F.array(*ends)))
    return found.where("street <> '' AND city <> ''").distinct()


def with_runs(spans: DataFrame, group: list[str], name: str, longest_gap: int) -> DataFrame:
    """``spans`` with the start of the run that each lies in.

    A run ends where nothing in the group has gone on for more than ``longest_gap`` seconds.
    """
    in_time = Window.partitionBy(*group).orderBy("started_at")
    before = F.max("ended_at").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    follows = F.coalesce(seconds_between(F.col("started_at"), before) <= longest_gap, F.lit(False))
    begun = spans.withColumn("_begins", F.when(~follows, F.col("started_at")))
    return begun.withColumn(name, F.max("_begins").over(in_time)).drop("_begins")


def jams(episodes: DataFrame, segments: DataFrame, longest_gap: int = LONGEST_GAP_SECONDS) -> DataFrame:
    """One row per jam: where and when it began, when it ended, its segments, episodes and vehicles.

    ``episodes`` are those of ``congestion.episodes``. Two are linked if their
    segments share a place and they overlap or lie at most ``longest_gap`` seconds
    apart. An episode of a segment without a place is a jam of its own.
    """
    episodes = materialize(episodes.select("report_id", "started_at", "ended_at", "vehicle_count_sum"))
    placed = episodes.drop("vehicle_count_sum").join(places(segments), "report_id").withColumn("_day", utc_day(F.col("started_at")))
    of_day = with_runs(placed, [*PLACE, "_day"], "_day_run", longest_gap)
    spans = of_day.groupBy(*PLACE, F.col("_day_run").alias("started_at")).agg(F.max("ended_at").alias("ended_at"))
    runs = with_runs(spans, PLACE, "_run", longest_gap).select(*PLACE, F.col("started_at").alias("_day_run"), "_run")
    run = F.struct(*PLACE, F.col("_run").alias("since"))
    member = of_day.join(runs, [*PLACE, "_day_run"]).groupBy("report_id", "started_at").agg(F.collect_set(run).alias("_runs"))
    member = materialize(member.withColumn("_first", F.array_min("_runs")))

    links = member.select(F.col("_first").alias("src"), F.explode("_runs").alias("dst")).where("src <> dst").distinct()
    nodes = member.select(F.explode("_runs").alias("street")).distinct()
    found = connected_components(nodes, links.union(links.select("dst", "src"))).withColumnRenamed("street", "_first")

    alone = F.struct(F.lit(None).cast("string").alias("street"), F.col("report_id").alias("city"), F.col("started_at").alias("since"))
    known = episodes.join(member.drop("_runs"), ["report_id", "started_at"], "left").join(found, "_first", "left")
    per_segment = known.groupBy(F.coalesce("component", alone).alias("_jam"), "report_id").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.count(F.lit(1)).alias("episodes"),
        F.sum("vehicle_count_sum").alias("vehicle_count_sum"),
    )
    jam = per_segment.groupBy("_jam").agg(
        F.min(F.struct("started_at", "report_id")).alias("_began"),
        F.max("ended_at").alias("ended_at"),
        F.count(F.lit(1)).alias("segments"),
        F.sum("episodes").alias("episodes"),
        F.sum("vehicle_count_sum").alias("vehicle_count_sum"),
    )
    return jam.select("_began.report_id", "_began.started_at", "ended_at", "segments", "episodes", "vehicle_count_sum")
