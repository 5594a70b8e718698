"""Reading the corpus tables, storing intermediate ones, and walking Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.session import new_work_dir

BLOCK_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table, stored as ``<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the session's shared folder and read it back.

    This cuts the lineage: what follows reads files that survive the loss of an
    executor, and the work above is done once however often it is used.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def null_as_empty(text: str = "text"):
    """The text column with NULL read as the empty string."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive rows of a string column as ``(first, end, bytes, offsets)``.

    ``bytes`` holds the rows' UTF-8 text back to back, ``offsets`` their starts
    and the final end within it. A block holds at most ``limit`` bytes unless a
    single row is longer. NULL counts as empty.
    """
    if column.null_count:
        column = column.fill_null("")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(starts, starts[first] + limit, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, end, raw[starts[first] : starts[end]], starts[first : end + 1] - starts[first]
        first = end
