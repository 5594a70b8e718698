"""Packing documents into training sequences of fixed length.

A document's ids, closed by an end id, fill whole sequences as far as they reach.
The rests are dealt at random into groups of bounded size, and each group is packed
by itself: longest first, each into the first sequence with enough room, which a
tournament tree over the room left finds in a logarithmic number of steps. Few rests
are cut: only those of the emptiest sequences, to fill what is still open in the
others. The last sequence of a group is cut into lengths that are powers of two, for
which trainers compile steps anyway, so no sequence needs padding.

A group holds a few thousand rests of less than one sequence each, so a task needs
some megabytes, whatever the number and the length of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.bpe import encode
from roadlens.llm.tables import stored

LENGTH = 1024
GROUP = 4096  # rests packed together, on average
END_ID = 0

Part = tuple[int, int, int]  # item, first id, number of ids


def first_fit_decreasing(sizes: list[int], room: int) -> list[list[int]]:
    """Items by bin: the largest first, each in the first bin with enough room."""
    leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    free = [room] * (2 * leaves)  # free[i] is the most room in any bin below node i
    bins: list[list[int]] = []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        node = 1
        while node < leaves:
            node = 2 * node if free[2 * node] >= sizes[item] else 2 * node + 1
        if node - leaves == len(bins):
            bins.append([])
        bins[node - leaves].append(item)
        free[node] -= sizes[item]
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins


def _cut(parts: list[Part], sizes: list[int]) -> Iterator[list[Part]]:
    """``parts``, in order, cut into lists of the given total sizes."""
    left = parts[::-1]
    for size in sizes:
        own = []
        while size:
            item, start, length = left.pop()
            if length > size:
                left.append((item, start + size, length - size))
                length = size
            own.append((item, start, length))
            size -= length
        yield own


def sequences(sizes: list[int], room: int) -> list[list[Part]]:
    """Parts of the items by sequence. All sequences are full but those of the last few, whose lengths are powers of two."""
    bins = [[(i, 0, sizes[i]) for i in items] for items in first_fit_decreasing(sizes, room)]
    used = lambda parts: sum(length for _, _, length in parts)
    bins.sort(key=used)  # the emptiest are taken apart for the others, the fullest filled first
    full = []
    while len(bins) > 1:
        parts = bins.pop()
        gap = room - used(parts)
        while gap and bins:
            item, start, length = bins[0].pop()
            taken = min(gap, length)
            parts.append((item, start, taken))
            gap -= taken
            if taken < length:
                bins[0].append((item, start + taken, length - taken))
            elif not bins[0]:
                del bins[0]
        (full if not gap else bins).append(parts)
    for parts in bins:
        n = used(parts)
        full += _cut(parts, [n] if n == room else [1 << b for b in range(n.bit_length()) if n >> b & 1])
    return full


def _packed(group: pa.Table, length: int) -> pa.Table:
    """The pieces of one group's rests."""
    number, ids, starts = group["group"][0].as_py(), group["ids"].to_pylist(), group["start"].to_pylist()
    rows, start, pieces, sequence, offset = [], [], [], [], []
    for i, parts in enumerate(sequences([len(x) // 4 for x in ids], length)):
        at = 0
        for row, first, n in parts:
            rows.append(row)
            start.append(starts[row] + first)
            pieces.append(ids[row][4 * first : 4 * (first + n)])
            sequence.append((number << 32 | i) << 1 | 1)
            offset.append(at)
            at += n
    keys = group.select(["id", "doc_tokens"]).take(pa.array(rows, pa.int64())).columns
    return pa.table([*keys, pa.array(start), pa.array(pieces, pa.binary()), pa.array(sequence), pa.array(offset)], names=PIECE)


PIECE = ["id", "doc_tokens", "start", "ids", "sequence_id", "offset"]


def pack(docs: DataFrame, vocabulary_file: str, key: str = "doc_id", text: str = "text", length: int = LENGTH, group: int = GROUP) -> DataFrame:
    """All documents in sequences of ``length`` ids, or of a smaller power of two.

    One row per piece of a document: ``key``, ``doc_tokens`` (the document's ids,
    with the end id), ``start`` (ids before the piece), ``ids`` (packed),
    ``sequence_id`` and ``offset`` in that sequence. Each id lies in exactly one
    piece. NULL counts as empty and gives the end id alone. Rows that repeat are
    packed as often as they occur; other columns are ignored.
    """
    end = F.lit(END_ID.to_bytes(4, "little"))
    encoded = encode(docs, vocabulary_file, key, text).select(F.col(key).alias("id"), F.concat("ids", end).alias("ids"), F.rand(7).alias("draw"))
    ended = stored(encoded.withColumn("doc_tokens", (F.octet_length("ids") / 4).cast("long")), "ids-to-pack")
    rest = F.col("doc_tokens") % length
    groups = -(-ended.count() // group)

    def ids(start, n):
        return F.substring("ids", (4 * start + 1).cast("int"), (4 * n).cast("int"))

    block = lambda i: F.struct((i * length).alias("start"), ids(i * length, F.lit(length)).alias("ids"))
    blocks = F.transform(F.sequence(F.lit(0).cast("long"), F.floor(F.col("doc_tokens") / length) - 1), block)
    whole = ended.where(F.col("doc_tokens") >= length).select("id", "doc_tokens", F.inline(blocks))
    # Even numbers are sequences with one document, odd ones those that a group shares.
    whole = whole.select("*", F.call_function("shiftleft", F.monotonically_increasing_id(), F.lit(1)).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    start = F.col("doc_tokens") - rest
    rests = ended.where(rest > 0).select("id", "doc_tokens", start.alias("start"), ids(start, rest).alias("ids"), F.floor(F.col("draw") * groups).alias("group"))
    kind = f"id {rests.schema['id'].dataType.simpleString()}, doc_tokens long, start long, ids binary, sequence_id long, offset long"
    shared = rests.groupBy("group").applyInArrow(lambda table: _packed(table, length), kind)
    return whole.unionByName(shared).withColumnRenamed("id", key)
