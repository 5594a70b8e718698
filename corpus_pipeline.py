"""The corpus pipeline: from raw documents to token ids.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, with
the columns of ``documents``; the last returns their token ids and a digest of the
text that these spell. Between stages the documents are written as Parquet and read
again, so a lost executor costs no more than the tasks it held.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import bpe, decontaminate, exact_dedup, quality, simhash
from roadlens.llm.jobs import GOOD, byte_vocabulary, quality_model
from roadlens.llm.tables import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely good than of low quality or toxic."""
    model = quality_model(docs, read_table(spark, data_dir, "labels"))
    return docs.where(F.element_at(quality.grade(docs, model)["tails"], GOOD) >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    groups = simhash.near_duplicates(docs)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return docs.where(F.size(decontaminate.leaked_items(docs, read_table(spark, data_dir, "benchmark"))) == 0)


def to_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers, and the digest of the text they decode to.

    The ids are stored first, so that encoding and decoding do not hold memory side by side.
    """
    encoded = stored(bpe.encode(docs, byte_vocabulary()), "token-ids")
    return bpe.decode(encoded, byte_vocabulary()).withColumn("decoded_sha256", F.sha2(F.col("text").cast("binary"), 256)).drop("text")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after another, over the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
