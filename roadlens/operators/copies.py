"""Taking every reading once, however often it was delivered.

Grouping by reading keeps a row in memory for each. Spark starts that in the tasks that
read the table, and a compressed file of a hundred megabytes holds many millions of
readings. Here the rows are first dealt over as many tasks as their number asks for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

ROWS = 500_000  # that one task groups, about


def dealt(rows: DataFrame, *keys: Column | str, count: int | None = None) -> DataFrame:
    """``rows`` with those of equal ``keys`` in one task, about ``ROWS`` rows in each.

    ``count`` is how many rows there are at most, if that is known.
    """
    count = rows.count() if count is None else count
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // ROWS)), *keys)


def once(readings: DataFrame, condition: Column, *columns: Column | str) -> DataFrame:
    """``reading_id`` and the columns named, of readings that meet the condition, copies once."""
    rows = readings.where(condition).select("reading_id", *columns)
    return dealt(rows, "reading_id", count=readings.count()).dropDuplicates(["reading_id"])
