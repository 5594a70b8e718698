"""Aggregate readings per segment id before joining them to segment metadata.

Every statistic in the reports is decomposable -- counts and sums add, minima
and maxima combine -- and every street, city or rectangle key depends only on
the segment row. So the reports aggregate readings per ``report_id`` (plus any
reading-side key such as the hour) first, then join those partial rows to the
segments and merge them per street, city or area.

At scale this turns "join every reading, then aggregate" into "aggregate in
every task, shuffle one partial row per id and task, join partials": the join
sees one row per segment id instead of one per reading, a hot segment is
combined map-side like any other, and the segment table no longer needs to be
broadcast to keep the readings from shuffling. Joining partials to every segment
row of the same id is exactly the same as joining every reading to every
segment row: a segment id listed twice contributes its partial twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.operators.stats import clamp_max, clamp_min
from roadlens.schemas import MEASURES, SEGMENT_ATTRIBUTES

N = "_n"


def _s(m: str) -> str:
    return f"_sum_{m}"


def _c(m: str) -> str:
    return f"_cnt_{m}"


def _lo(m: str) -> str:
    return f"_min_{m}"


def _hi(m: str) -> str:
    return f"_max_{m}"


def per_segment(readings: DataFrame, keys: Sequence[Column | str] = (), measures: Sequence[str] = MEASURES) -> DataFrame:
    """One partial row per (report_id, keys): row count and sum/count/min/max per measure."""
    aggs = [F.count(F.lit(1)).alias(N)]
    for m in measures:
        aggs += [F.sum(m).alias(_s(m)), F.count(m).alias(_c(m)), F.min(m).alias(_lo(m)), F.max(m).alias(_hi(m))]
    return readings.groupBy("report_id", *keys).agg(*aggs)


def with_segments(
    partials: DataFrame,
    segments: DataFrame,
    attributes: Sequence[str] = SEGMENT_ATTRIBUTES,
) -> DataFrame:
    """Pair every partial row with every segment row of exactly the same id."""
    seg = segments.select("report_id", *attributes)
    return partials.join(seg, "report_id")


def row_count() -> Column:
    """Merged row count; 0 (not NULL) over no rows."""
    return F.coalesce(F.sum(N), F.lit(0)).cast("long")


def merged_avg(m: str) -> Column:
    total = F.sum(_c(m))
    return F.when(total > 0, F.sum(_s(m)) / total)


def merged_sum(m: str) -> Column:
    return F.sum(_s(m))


def merged_min(m: str) -> Column:
    return F.min(_lo(m))


def merged_max(m: str) -> Column:
    return F.max(_hi(m))


def merged_stats(measures: Sequence[str] = MEASURES, *, compat: bool = False) -> list[Column]:
    """``n`` and avg/min/max per measure from partial rows (same columns as ``stats.measure_aggs``)."""
    aggs = [row_count().alias("n")]
    for m in measures:
        lo, hi = merged_min(m), merged_max(m)
        if compat:
            lo, hi = clamp_min(lo), clamp_max(hi)
        aggs += [merged_avg(m).alias(f"{m}_avg"), lo.alias(f"{m}_min"), hi.alias(f"{m}_max")]
    return aggs
