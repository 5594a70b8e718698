"""Presenting results: print report frames and preview a few rows.

These are for people reading a report at a console. They print at most ``n``
rows of each frame; nothing else in the package collects results.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows, for a look at the data (no order is implied)."""
    return df.limit(n)


def show_report(frames: Mapping[str, DataFrame], n: int = 20) -> None:
    """Print each named frame's first ``n`` rows under its name."""
    for name, df in frames.items():
        print(f"== {name}")
        df.show(n, truncate=False)
