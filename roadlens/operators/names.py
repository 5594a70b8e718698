"""Standard names for streets that are spelled in several ways."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.arrow_udf(StringType())
def folded_name(names: pa.Array) -> pa.Array:
    """The name in composed Unicode form, without outer white space and in lower case."""
    return pa.array([unicodedata.normalize("NFC", n).strip().lower() for n in names.to_pylist()], pa.string())


def standard_names(segments: DataFrame) -> DataFrame:
    """``street`` (each spelling as stored), ``uses`` and ``standard_name``.

    Both end points of every segment row count as uses. Spellings that differ only in
    case, outer white space or Unicode form are one street; its standard name is the
    spelling with the most uses, at a tie the smallest by code point. Blank names are
    left out. Uses are counted before names are folded, so each spelling is folded once.
    """
    ends = segments.select(F.explode(F.array("street_1", "street_2")).alias("street")).where(F.col("street").isNotNull())
    spellings = ends.groupBy("street").agg(F.count(F.lit(1)).alias("uses"))
    folded = spellings.withColumn("_folded", folded_name("street")).where(F.col("_folded") != "")
    best_first = Window.partitionBy("_folded").orderBy(F.desc("uses"), "street")
    return folded.select("street", "uses", F.first("street").over(best_first).alias("standard_name"))
