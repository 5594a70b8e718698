"""Count, average, minimum and maximum of the three measures, fused into one aggregate.

All nine statistics (plus the row count) are computed in a single ``agg`` so a
report is one scan, one partial aggregation per task and one final merge,
instead of one pass per statistic.

Default mode gives ordinary SQL answers: NULLs are skipped, a group with no
values gets NULL, and extremes are the true ones. ``compat=True`` reproduces
the legacy folds, whose minima started at 500 and maxima at 0: a minimum is
the smaller of 500 and the true minimum (500 when there is none) and a maximum
the larger of 0 and the true maximum (0 when there is none).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.schemas import COMPAT_MAX_SEED, COMPAT_MIN_SEED, MEASURES


def stat_names(measures: Sequence[str] = MEASURES) -> list[str]:
    """Output names in report order: ``m_avg, m_min, m_max`` per measure."""
    return [f"{m}_{s}" for m in measures for s in ("avg", "min", "max")]


def clamp_min(value: Column) -> Column:
    return F.least(value, F.lit(COMPAT_MIN_SEED))


def clamp_max(value: Column) -> Column:
    return F.greatest(value, F.lit(COMPAT_MAX_SEED))


def measure_aggs(
    measures: Sequence[str] = MEASURES,
    *,
    compat: bool = False,
    zero_avg: bool = False,
    count: Column | None = None,
) -> list[Column]:
    """``n`` and avg/min/max per measure, as aggregate expressions.

    ``zero_avg`` reports 0 instead of NULL for an average over no values, as the
    legacy stream monitor stored. ``count`` overrides the row count expression.
    """
    aggs = [(count if count is not None else F.count(F.lit(1))).alias("n")]
    for m in measures:
        avg = F.avg(m)
        lo, hi = F.min(m), F.max(m)
        if zero_avg:
            avg = F.coalesce(avg, F.lit(0.0))
        if compat:
            lo, hi = clamp_min(lo), clamp_max(hi)
        aggs += [avg.alias(f"{m}_avg"), lo.alias(f"{m}_min"), hi.alias(f"{m}_max")]
    return aggs


def summary(df: DataFrame, *, compat: bool = False, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Exactly one row of ``n`` and the nine statistics, even for empty input."""
    return df.agg(*measure_aggs(measures, compat=compat))


def grouped_stats(
    df: DataFrame,
    keys: Sequence[str],
    *,
    compat: bool = False,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """One row per key with ``n`` and the nine statistics."""
    return df.groupBy(*keys).agg(*measure_aggs(measures, compat=compat))
