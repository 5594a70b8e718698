"""Token totals that are kept up to date by signed changes.

Totals by source, language and tokenizer version are sums, so a batch of changes
is all that has to be read to bring them up to date: an insert adds a document's
tokens, a delete takes them away, and a revised count adds the difference. Each
batch is reduced to one row per group and appended to the rollup under its batch
id. A batch that is committed again, after a failure or by mistake, changes
nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUPS = ["source", "lang", "tokenizer"]
SCHEMA = "source string, lang string, tokenizer string, docs long, tokens long, batch string, attempt string"


def signed(changes: DataFrame) -> DataFrame:
    """The change of each group's ``docs`` and ``tokens``.

    ``changes`` has the groups and two counts per document: ``old_tokens``, NULL
    if it is new, and ``new_tokens``, NULL if it is deleted. A document that moves
    to another group is a delete there and an insert here. Groups may be NULL.
    """
    there = lambda c: F.col(c).isNotNull().cast("long")
    return changes.groupBy(*GROUPS).agg(
        F.sum(there("new_tokens") - there("old_tokens")).alias("docs"),
        F.sum(F.coalesce("new_tokens", F.lit(0)) - F.coalesce("old_tokens", F.lit(0))).cast("long").alias("tokens"),
    )


def commit(changes: DataFrame, rollup: str, batch: str) -> None:
    """Append a batch of changes to the rollup in folder ``rollup``.

    One file holds the whole batch, so it is there entirely or not at all. Of
    several commits of a batch one counts.
    """
    rows = signed(changes).withColumns({"batch": F.lit(batch), "attempt": F.lit(uuid.uuid4().hex)})
    rows.coalesce(1).write.mode("append").parquet(rollup)


def totals(spark: SparkSession, rollup: str) -> DataFrame:
    """``docs`` and ``tokens`` by source, language and tokenizer version over all committed batches.

    Groups whose last document was deleted are left out.
    """
    rows = spark.read.schema(SCHEMA).parquet(rollup)
    counted = rows.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    sums = rows.join(counted, ["batch", "attempt"]).groupBy(*GROUPS).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
    return sums.where("docs <> 0 OR tokens <> 0")
