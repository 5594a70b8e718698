"""Exact deduplication in two passes over a Bloom filter, in DataFrame operations only.

The first pass hashes every text to two bits of a fixed-size filter and keeps
the bits that were hit more than once. A text whose two bits are both kept may
have a copy; any other text certainly has none. The second pass groups the
possible copies by their full digest, so only those rows are shuffled, and the
rest pass straight through.

The filter's size is fixed. A corpus that outgrows it sends more rows through the
exact grouping, which decides alone; the result is the same for every filter size.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.bitfilter import FILTER_BITS, filter_words, with_test
from roadlens.llm.tables import null_as_empty, stored


def folded(text: Column) -> Column:
    """``text`` with A-Z, and no other letter, in lower case."""
    letters = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(letters)


def text_digest(text: str = "text") -> Column:
    """SHA-256 (32 bytes) of the text that counts for equality; NULL counts as empty."""
    return F.unhex(F.sha2(folded(null_as_empty(text)).cast("binary"), 256))


def copies(docs: DataFrame, key: str = "doc_id", text: str = "text", filter_bits: int = FILTER_BITS) -> DataFrame:
    """Which documents say the same: ``key``, ``keep_id``, ``group_size``, ``kept``, ``digest``.

    One row per input row, dropped ones too. Of equal texts the row with the
    largest key stays. NULL texts equal empty ones. A row listed twice, with the
    same key and text, is reported twice with the same verdict; NULL keys lose
    against any other key. Other columns are ignored.
    """
    digests = stored(docs.select(F.col(key).alias("id"), text_digest(text).alias("digest")), "text-digests")
    repeated = filter_words(digests, ["digest"], least=2, bits=filter_bits)
    tested = with_test(digests, ["digest"], repeated, "possible", filter_bits)
    single = tested.where(~F.col("possible")).select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("size"), "digest")
    possible = tested.where("possible").drop("possible")
    groups = possible.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("size"))
    decided = possible.join(groups, "digest").select("id", "keep_id", "size", "digest")
    return single.unionByName(decided).select(
        F.col("id").alias(key), "keep_id", F.col("size").alias("group_size"), F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def without_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", filter_bits: int = FILTER_BITS) -> DataFrame:
    """``docs`` with one row of each text: the one with the largest key, whole and with all its columns.

    Only rows that may have a copy are shuffled. Among rows with the same text
    and key one stays.
    """
    digests = stored(docs.select(text_digest(text).alias("digest")), "text-digests")
    rows = docs.select(text_digest(text).alias("digest"), F.struct(F.struct(F.col(key)).alias("order"), F.struct("*").alias("row")).alias("doc"))
    repeated = filter_words(digests, ["digest"], least=2, bits=filter_bits)
    tested = with_test(rows, ["digest"], repeated, "possible", filter_bits)
    single = tested.where(~F.col("possible")).select("doc.row.*")
    best = tested.where("possible").groupBy("digest").agg(F.max_by("doc.row", "doc.order").alias("row"))
    return single.unionByName(best.select("row.*"))
