"""Corpus jobs over stored tables: each takes the session and the folder of the tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import bpe, clusters, decontaminate, exact_dedup, langid, license_scan, packing, quality, repeats, simhash, token_rollup
from roadlens.llm.tables import read_table, stored
from roadlens.session import new_work_dir

#: Grades of a document: 0 toxic, 1 low quality, 2 good.
GOOD = 2


def byte_vocabulary() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def many_languages_vocabulary() -> str:
    """A byte-level BPE vocabulary for many languages in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group of near copies it belongs to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of it that stays, the size of its group and the digest of its text."""
    found = exact_dedup.copies(read_table(spark, data_dir, "documents"))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.GradeModel:
    """Fit the grades on labelled documents: toxic ones lowest, then low quality, then good."""
    grades = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, GOOD)
    return quality.fit(docs, labels.select("doc_id", grades.alias("grade")), top=GOOD)


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its expected grade, its chance to be good, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_model(docs, read_table(spark, data_dir, "labels"))
    graded = docs.select("doc_id", quality.grade(docs, model).alias("found"))
    good = F.element_at("found.tails", GOOD)
    return graded.select("doc_id", "found.score", "found.expected_grade", good.alias("p_good"), (good >= 0.5).alias("kept"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds most of a benchmark item, with the item and how much of it."""
    docs = read_table(spark, data_dir, "documents")
    leaks = decontaminate.leaked_items(docs, read_table(spark, data_dir, "benchmark"))
    return docs.select("doc_id", F.explode(leaks).alias("leak")).select("doc_id", "leak.*")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of the ids and of the text they spell.

    The ids are stored in between, so that encoding and decoding do not hold memory side by side.
    """
    encoded = stored(bpe.encode(read_table(spark, data_dir, "documents"), byte_vocabulary()), "token-ids")
    return bpe.decode(encoded, byte_vocabulary()).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those whose language is known.

    The quarter set aside (``held_out``) shows how well the prediction does on new text.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = langid.learn(docs.where(~held_out))
    told = docs.select("doc_id", held_out.alias("held_out"), langid.language(docs, model).alias("told"))
    return told.select("doc_id", "held_out", F.col("told.lang").alias("lang_pred"), F.col("told.score").alias("score"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license notice in a document, with how much of it was found."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", F.explode(license_scan.licenses()).alias("found")).select("doc_id", "found.*")


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version, kept up to date through three changes.

    All documents are inserted under two vocabularies. Those labelled toxic are
    then deleted, and in the others every @ is spelled out, so that mail addresses
    cannot be harvested, which revises the
    counts of the documents that have some. The first batch is committed twice, as
    after a failed job.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "lang", "text")
    toxic = read_table(spark, data_dir, "labels").where("toxic = 1").select("doc_id")
    masked = docs.withColumn("masked", F.replace("text", F.lit("@"), F.lit(" at "))).where(F.contains("text", F.lit("@")))
    none = F.lit(None).cast("long")
    rollup = new_work_dir(spark, "token-rollup")
    for vocabulary in (byte_vocabulary(), many_languages_vocabulary()):
        version = os.path.basename(vocabulary).split(".")[0]
        counts = stored(_token_counts(docs, "text", vocabulary, "old_tokens"), "token-counts")
        revised = _token_counts(_token_counts(masked.join(toxic, "doc_id", "left_anti"), "text", vocabulary, "old_tokens"), "masked", vocabulary, "new_tokens")
        batches = {
            "load": counts.select("*", F.col("old_tokens").alias("new_tokens")).withColumn("old_tokens", none),
            "takedown": counts.join(toxic, "doc_id", "left_semi").withColumn("new_tokens", none),
            "masking": revised,
        }
        for name in (*batches, "load"):
            token_rollup.commit(batches[name].withColumn("tokenizer", F.lit(version)), rollup, f"{name} {version}")
    return token_rollup.totals(spark, rollup)


def _token_counts(docs: DataFrame, text: str, vocabulary: str, name: str) -> DataFrame:
    """``docs`` with the number of tokens of ``text`` in its place."""
    rest = F.struct(*[c for c in docs.columns if c != text])
    return bpe.encode(docs.withColumn("rest", rest), vocabulary, key="rest", text=text).select("rest.*", F.col("n_tokens").alias(name))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with how much of it repeats in long passages, and the digest of what is left without them.

    ``kept_text`` is what is left, as text: a character that a passage cuts in two becomes U+FFFD.
    """
    found = repeats.without_repeats(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its cluster, its squared distance to the centroid, and how tight its cluster and all clusters are."""
    found = clusters.cluster(read_table(spark, data_dir, "embeddings"))
    members = stored(found.members, "cluster-members")
    inertia = dict(members.groupBy("cluster").agg(F.sum("distance")).collect())  # one row per cluster
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids.tolist()]
    of_cluster = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
    return members.withColumns({
        "cluster_inertia": of_cluster([inertia.get(i, 0) for i in range(len(digests))], "bigint"),
        "inertia": F.lit(sum(inertia.values())).cast("long"),
        "centroid_sha256": of_cluster(digests, "string"),
    })


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in the training sequences and a checksum of its ids."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), byte_vocabulary())
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
