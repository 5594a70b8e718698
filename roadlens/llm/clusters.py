"""Clustering of embeddings around centroids, in exact integers.

Every component is scaled and rounded down to an integer, and every vector is then
kept as its Walsh-Hadamard coefficients, sorted from coarse (few sign changes) to
fine. The transform of 64 components multiplies squared distances by exactly 64, so
distances can be summed up coefficient by coefficient. A centroid is given up as
soon as its partial sum is larger than the whole distance of another one; those
that are left get all 64. Rounding plays no part, so the clusters are the same
however the vectors are spread over tasks.

A round of the clustering reads the stored coefficients once and brings back one
sum per centroid and component, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.tables import stored

SIZE = 64
STEP = 8  # coefficients between two looks at which centroids are still in the race
SCALE = 1024
LIMIT = 1 << 24  # of a scaled component: squared distances then fit into 64 bits
CLUSTERS, ROUNDS, SEED = 8, 10, 3


def _transform() -> np.ndarray:
    signs = np.ones((1, 1), np.int64)
    while len(signs) < SIZE:
        signs = np.block([[signs, signs], [signs, -signs]])
    return signs[np.argsort((np.diff(signs) != 0).sum(axis=1))]


SIGNS = _transform()


class Clusters(NamedTuple):
    """``members`` has one row per vector (its key, ``cluster``, squared ``distance``), ``centroids`` one row of components per cluster."""

    members: DataFrame
    centroids: np.ndarray


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector the number of the nearest centroid (of equals the smallest) and the squared distance; both given as coefficients."""

    def apart(rows: np.ndarray, numbers: np.ndarray, start: int, end: int) -> np.ndarray:
        return ((vectors[rows, start:end] - centroids[numbers, start:end]) ** 2).sum(axis=1)

    every = np.arange(len(vectors))
    rows, numbers = np.repeat(every, len(centroids)), np.tile(np.arange(len(centroids)), len(vectors))
    sums = apart(rows, numbers, 0, STEP)
    leader = sums.reshape(len(vectors), -1).argmin(axis=1)
    whole = apart(every, leader, 0, SIZE)
    for start in range(STEP, SIZE, STEP):
        left = sums <= whole[rows]
        rows, numbers = rows[left], numbers[left]
        sums = sums[left] + apart(rows, numbers, start, start + STEP)
    order = np.lexsort((numbers, sums, rows))
    best = order[np.append(True, rows[order][1:] != rows[order][:-1])]
    return numbers[best], sums[best] // SIZE


def _coefficients(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).reshape(-1, SIZE).astype(np.int64)


def usable(vector: str) -> Column:
    """Whether a vector has exactly 64 components, none of them NULL or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) == SIZE) & finite, F.lit(False))


def _transformed(vectors: DataFrame) -> DataFrame:
    """``id`` and packed coefficients of vectors of integers (``id``, ``parts``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(1).flatten().to_numpy().reshape(-1, SIZE)
            packed = [row.tobytes() for row in (parts @ SIGNS.T).astype(np.int32)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], names=["id", "found"])

    return vectors.select("id", "parts").mapInArrow(run, f"id {vectors.schema['id'].dataType.simpleString()}, found binary")


def _next_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of the vectors nearest to each centroid, rounded down; a centroid without vectors stays."""
    own = centroids @ SIGNS.T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(own), SIZE + 1), np.int64)  # the last column counts
        for batch in batches:
            if batch.num_rows:
                found = _coefficients(batch.column(0))
                np.add.at(sums, nearest(found, own)[0], np.insert(found, SIZE, 1, axis=1))
        cluster, place = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (cluster, place, sums[cluster, place])], names=["cluster", "place", "total"])

    totals = vectors.select("found").mapInArrow(run, "cluster long, place long, total long")
    sums = np.zeros((len(own), SIZE + 1), object)
    for cluster, place, total in totals.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        sums[cluster, place] = int(total)
    count = sums[:, SIZE:]
    means = (sums[:, :SIZE] @ SIGNS.astype(object)) // (SIZE * np.maximum(count, 1))
    return np.where(count > 0, means, centroids).astype(np.int64)


def cluster(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS) -> Clusters:
    """Vectors of 64 components in ``clusters`` groups, after ``rounds`` rounds of moving centroids to the mean of their group.

    The first centroids are the vectors whose keys have the smallest seeded SHA-256,
    so they are the same in every run. Vectors that are NULL, have another length or
    a component that is NULL or not finite are left out. Rows that repeat each
    count, and with fewer rows than clusters every row starts one. Components are
    held to 16384 either way. Other columns are ignored.
    """
    whole = lambda x: F.greatest(F.least(F.floor(x.cast("double") * SCALE), F.lit(LIMIT)), F.lit(-LIMIT)).cast("long")
    kept = vectors.where(usable(vector)).select(F.col(key).alias("id"), F.transform(vector, whole).alias("parts"))
    drawn = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    centroids = np.array([r["parts"] for r in kept.orderBy(drawn, "parts").limit(clusters).collect()], np.int64).reshape(-1, SIZE)
    found = stored(_transformed(kept), "coefficients")
    for _ in range(rounds):
        before, centroids = centroids, _next_centroids(found, centroids)
        if (before == centroids).all():
            break
    own = centroids @ SIGNS.T

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                number, distance = nearest(_coefficients(batch.column(1)), own)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(number, pa.int32()), pa.array(distance)], names=["id", "cluster", "distance"])

    kind = found.schema["id"].dataType.simpleString()
    members = found.mapInArrow(assign, f"id {kind}, cluster int, distance long").withColumnRenamed("id", key)
    return Clusters(members, centroids)
