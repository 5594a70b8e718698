"""Near-duplicate documents by SimHash and a self-join of binary tries.

Every text gets a 64-bit fingerprint, the bitwise majority over the hashes of
its word shingles. Two fingerprints link when they differ in few bits.

To find the links, the bits are divided into blocks, two more than may differ.
Linked fingerprints then agree in at least two whole blocks, so each pair of
blocks deals the fingerprints into many small buckets. Within a bucket the
fingerprints form a binary trie that is joined with itself: pairs of nodes are
followed downwards together, differing bits add up, and a pair is dropped as soon
as it has spent more bits than allowed or lies in one component already. A task
returns only the links that hold a component together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.llm.components import components
from roadlens.llm.tables import null_as_empty, stored

SEED = 42
BUCKET_ROWS = 1 << 18
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_LEAF = 64  # node pairs with so few fingerprint pairs are compared directly
_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """The fingerprint of a UTF-8 text; 0 if it has no word."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    spans, hashed = list(zip(starts.tolist(), ends[last:].tolist())), xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, len(spans), _AT_ONCE):
        hashes = np.array([hashed(joined[a:b], SEED) for a, b in spans[i : i + _AT_ONCE]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


def fingerprint(text: str = "text", shingle_words: int = 4) -> Column:
    """A BIGINT column with the bits of each text's fingerprint. NULL counts as empty.

    A-Z are lower-cased, words are separated by ASCII white space, and a text
    with fewer words than a shingle is one shingle.
    """

    @F.arrow_udf(T.LongType())
    def hashed(texts: pa.Array) -> pa.Array:
        found = [simhash(x, shingle_words) for x in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return hashed(null_as_empty(text))


def unite(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give linked positions, and all that share their labels, the smallest label among them."""
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def trie_links(prints: np.ndarray, roots: np.ndarray, most: int) -> np.ndarray:
    """Component labels (positions) of fingerprints that differ in at most ``most`` bits.

    ``prints`` holds distinct fingerprints in groups, sorted within each group,
    whose borders are ``roots``. A trie node is a range of positions.
    """
    labels = np.arange(len(prints))
    lo, hi = roots[:-1], roots[1:]
    lo, hi = lo[hi - lo > 1], hi[hi - lo > 1]
    stack = [(0, np.stack([lo, hi, lo, hi, np.zeros_like(lo)]))]
    while stack:
        depth, nodes = stack.pop()
        if nodes.shape[1] > _AT_ONCE:
            stack.append((depth, nodes[:, _AT_ONCE:]))
            nodes = nodes[:, :_AT_ONCE]
        a0, a1, b0, b1, spent = nodes
        few = (a1 - a0) * (b1 - b0) <= _LEAF
        unite(labels, *_compared(prints, nodes[:, few], most))
        if few.all():
            continue
        changes = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])])
        united = (changes[a0] == changes[a1 - 1]) & (changes[b0] == changes[b1 - 1]) & (labels[a0] == labels[b0])
        a0, a1, b0, b1, spent = nodes[:, ~few & ~united]
        ones = np.concatenate([[0], np.cumsum((prints >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int64)])
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        other = a0 != b0
        same = np.concatenate([[a0, am, b0, bm, spent], [am, a1, bm, b1, spent]], axis=1)
        cross = np.concatenate([[a0, am, bm, b1, spent + 1], np.array([am, a1, b0, bm, spent + 1])[:, other]], axis=1)
        for part in (cross, same):  # the closer pairs come off the stack first
            part = part[:, (part[0] < part[1]) & (part[2] < part[3]) & (part[4] <= most)]
            if part.shape[1]:
                stack.append((depth + 1, part))
    return labels


def _compared(prints: np.ndarray, nodes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The linked positions among all fingerprint pairs of small node pairs."""
    a0, a1, b0, b1, _ = nodes
    wide = b1 - b0
    size = (a1 - a0) * wide
    own = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(own)) - np.repeat(np.cumsum(size) - size, size)
    left, right = a0[own] + place // wide[own], b0[own] + place % wide[own]
    near = (left != right) & (np.bitwise_count(prints[left] ^ prints[right]) <= most)
    return left[near], right[near]


def _buckets(most: int) -> list[Column]:
    """For each pair of blocks, a number made of the pair and the fingerprint's bits in it."""
    borders = np.linspace(0, 64, most + 3).astype(int).tolist()
    blocks = [
        F.shiftrightunsigned("print", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)) for lo, hi in zip(borders, borders[1:])
    ]
    return [
        F.lit(i << 44).bitwiseOR(F.call_function("shiftleft", a, F.lit(22))).bitwiseOR(b)
        for i, (a, b) in enumerate(combinations(blocks, 2))
    ]


def near_links(prints: DataFrame, most: int = 4, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``a``, ``b`` between ids that tie together all fingerprints at most ``most`` bits apart.

    ``prints`` has distinct fingerprints in ``print`` and one ``id`` for each. A
    bucket of more than ``bucket_rows`` fingerprints is cut into chunks, and each
    two of its chunks meet in a part of their own, so no task holds more than two
    chunks of it.
    """
    dealt = prints.select("id", "print", F.explode(F.array(*_buckets(most))).alias("bucket"))
    large = dealt.groupBy("bucket").count().where(F.col("count") > bucket_rows)
    large = large.select("bucket", F.ceil(F.col("count") / bucket_rows).alias("chunks"))
    chunked = dealt.join(large, "bucket", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
    own = F.pmod(F.xxhash64("print"), F.col("chunks"))
    parts = chunked.select(
        "id", "print", "bucket", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("met")
    )
    parts = parts.select(
        "id", "print", F.struct("bucket", F.least("own", "met").alias("i"), F.greatest("own", "met").alias("j")).alias("part")
    )
    sorted_parts = (
        parts.select("id", "print", F.xxhash64("part").alias("part"))
        .repartition("part")
        .sortWithinPartitions("part", F.col("print").bitwiseXOR(F.lit(-(1 << 63))))
    )
    kind = prints.schema["id"].dataType

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in _and_end(batches):
            if batch is not None:
                table = pa.Table.from_batches([batch])
                held = table if held is None else pa.concat_tables([held, table])
            if held is None or not len(held):
                continue
            part = held["part"].to_numpy()
            done = len(part) if batch is None else int(np.flatnonzero(part != part[-1])[-1]) + 1 if part[0] != part[-1] else 0
            if done:
                ready, held = held.slice(0, done), held.slice(done)
                borders = np.flatnonzero(np.diff(part[:done], prepend=~part[0]))
                values = ready["print"].to_numpy().view(np.uint64)
                labels = trie_links(values, np.append(borders, done), most)
                moved = np.flatnonzero(labels != np.arange(done))
                ids = ready["id"].combine_chunks()
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(moved)), ids.take(pa.array(labels[moved]))], names=["a", "b"])

    return sorted_parts.mapInArrow(join, T.StructType([T.StructField("a", kind), T.StructField("b", kind)]))


def _and_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, most: int = 4) -> DataFrame:
    """``key``, ``print`` and ``component_id``, the smallest key reachable over links, itself included.

    One row per input row. Texts without words share fingerprint 0 and link like
    any other. A row without a key keeps its fingerprint and has the component
    of the documents with the same fingerprint, NULL if there are none. Other
    columns are ignored.
    """
    prints = stored(docs.select(F.col(key).alias("id"), fingerprint(text, shingle_words).alias("print")), "fingerprints")
    classes = prints.groupBy("print").agg(F.min("id").alias("id"))
    found = components(near_links(classes.where("id IS NOT NULL"), most))
    rooted = classes.join(found, "id", "left").select("print", F.coalesce("root", "id").alias("component_id"))
    return prints.join(rooted, "print").select(F.col("id").alias(key), "print", "component_id")
