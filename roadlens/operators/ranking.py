"""Rankings and top-k lists.

A ranking over the whole table must not be a window with no partition key:
that sorts every row in one task. ``positions`` instead sorts with Spark's
range-partitioned sort, stores the sorted rows once (so every later use sees
the same layout, even after a lost executor), counts rows per sorted partition
and adds each partition's offset. Only the per-partition counts, one row per
partition, pass through a single task.

Top-k lists use ``orderBy().limit(k)``, which Spark runs as a per-task top-k
followed by a merge of k rows per task. Per-group top-k uses ``row_number``
filtered to ``<= k``, which Spark cuts to k rows per group inside each task
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.session import checkpoint_root

_ROW = "_roadlens_row"
_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add gapless 1-based positions following ``order``, which must be a total order."""
    cols = df.columns
    ordered = materialize(df.orderBy(*order).withColumn(_ROW, F.monotonically_increasing_id()))
    part = F.shiftright(F.col(_ROW), _PART_BITS)
    local = F.col(_ROW).bitwiseAND(F.lit((1 << _PART_BITS) - 1))
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    # One row per sorted partition: bounded by the partition count, safe to broadcast.
    joined = ordered.join(F.broadcast(offsets), part == F.col("_part"))
    return joined.select((F.col("_offset") + local + F.lit(1)).alias(name), *cols)


def top_k(df: DataFrame, k: int, order: Sequence[Column], name: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` with positions 1..k."""
    head = df.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias(name), *df.columns)


def positions_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    name: str = "position",
    k: int | None = None,
) -> DataFrame:
    """Positions 1, 2, ... within each group; only the first ``k`` when ``k`` is given."""
    pos = F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("long")
    ranked = df.withColumn(name, pos)
    if k is not None:
        ranked = ranked.where(F.col(name) <= k)
    return ranked
