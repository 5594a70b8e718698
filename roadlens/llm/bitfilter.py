"""A bit filter of fixed size over hashed keys, in DataFrame operations only.

Each key has two bits in one of the filter's 64-bit words. The filter is sparse,
one row per word that is not empty, and never holds more than ``FILTER_BITS``
bits, so it stays below some 50 MB and may be broadcast whatever the data. A key
whose bits are not both set is certainly not among those put in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 26


def _word(keys: list[str], bits: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(bits // 64))


def _bits(keys: list[str]) -> list[Column]:
    spread = F.xxhash64(*keys, F.lit(1))
    return [F.pmod(spread, F.lit(64)).cast("int"), F.pmod(F.shiftright(spread, 8), F.lit(64)).cast("int")]


def filter_words(rows: DataFrame, keys: list[str], least: int = 1, bits: int = FILTER_BITS) -> DataFrame:
    """The filter's words with the bits that at least ``least`` rows hit."""
    hits = rows.select(_word(keys, bits).alias("_word"), F.explode(F.array_distinct(F.array(*_bits(keys)))).alias("_bit"))
    often = hits.groupBy("_word", "_bit").count().where(F.col("count") >= least)
    return often.groupBy("_word").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_hit"))


def with_test(rows: DataFrame, keys: list[str], words: DataFrame, name: str, bits: int = FILTER_BITS) -> DataFrame:
    """``rows`` with a column ``name``: whether the filter may hold the row's keys. Nothing is shuffled."""
    first, second = (F.call_function("shiftleft", F.lit(1).cast("long"), bit) for bit in _bits(keys))
    mask = first.bitwiseOR(second)
    joined = rows.withColumn("_word", _word(keys, bits)).join(F.broadcast(words), "_word", "left")
    return joined.withColumn(name, F.coalesce(F.col("_hit").bitwiseAND(mask) == mask, F.lit(False))).drop("_word", "_hit")
