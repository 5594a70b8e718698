"""Cutting out long passages that occur more than once, by prefix-free parsing.

A passage counts as repeated if its ``LENGTH`` bytes also start anywhere else in
the corpus. Instead of sorting all suffixes of the corpus:

1. *Parse.* A rolling hash triggers at the smallest value within reach, which
   depends on the text alone. Every window of ``LENGTH`` bytes belongs to the
   trigger it holds, and the windows of one trigger form a phrase. Neighbouring
   phrases overlap by ``LENGTH - 1`` bytes, so each window lies in exactly one.
2. *Dictionary.* Equal phrases are one entry: their fingerprints agree, and so do
   those of the text around their triggers. All windows of a phrase that occurs
   twice are repeated, however often it occurs.
3. *Order.* A window may also stand in two different phrases. Those then agree
   around their triggers, so only such phrases are compared: their windows are
   brought into order by what follows, and equal neighbours are repeated. The
   order is that of 64-bit fingerprints of the windows; alphabetical order would
   bring the same windows together.

What is compared follows from the parse and the dictionary, and very repetitive
text costs little more than one copy of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.bitfilter import filter_words, with_test
from roadlens.llm.tables import null_as_empty, stored, text_blocks

LENGTH = 400
TRIGGER = 24  # bytes that the rolling hash sees
BLOCK = 1 << 20
WINDOWS = 1 << 21  # compared at once in a task
PARTS = 20_000  # phrases with a common key that one task compares
HOT = 1_000  # a phrase with more than this part of all phrases is hot, so fewer than this many are
SAME = ["phrase", "middle"]  # 128 bits that tell whether two phrases are the same

_BASE = 0x9E3779B97F4A7C15
_BACK = np.uint64(pow(_BASE, -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(32))


_BYTES = _mixed((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(_BASE))


class Fingerprints:
    """64-bit fingerprints of any parts of a block of bytes, by differences of one running sum."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.back = np.cumprod(np.append(np.uint64(1), np.full(n, _BACK)))
        power = np.cumprod(np.append(np.uint64(1), np.full(max(n - 1, 0), np.uint64(_BASE))))[:n]
        self.sums = np.append(np.uint64(0), np.cumsum(_BYTES[data] * power))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.back[start])


def parse(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> dict[str, np.ndarray]:
    """The phrases of texts that lie back to back in ``data``.

    Per phrase: its text (``row``), the ``start`` of its first window, the number
    of ``windows``, how many of these reach further than half a window before the
    trigger (``early``), a fingerprint of the whole ``phrase``, and fingerprints of
    what its early windows (``left``) and its other windows (``right``) all share.
    """
    trigger, half = min(TRIGGER, length), length // 2
    if len(data) < length:
        return dict.fromkeys(("row", "start", "windows", "early", "phrase", "left", "right"), np.zeros(0, np.int64))
    prints = Fingerprints(data)
    at = np.arange(len(data) - trigger + 1)
    least = (prints.of(at, at + trigger) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    reach, span = length - trigger + 1, 1
    while 2 * span <= reach:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[: len(least) - (reach - span)], least[reach - span :])
    trigger_at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(trigger_at)]
    window = np.flatnonzero(np.arange(len(trigger_at)) + length <= offsets[row + 1])
    trigger_at, row = trigger_at[window], row[window]
    new = np.flatnonzero(np.append(True, (trigger_at[1:] != trigger_at[:-1]) | (row[1:] != row[:-1]))) if len(window) else window
    start, trigger_at, row = window[new], trigger_at[new], row[new]
    windows = np.diff(new, append=len(window))
    early = np.clip(trigger_at - half - start, 0, windows)
    left, right = np.zeros((2, len(new)), np.uint64)
    some = early > 0
    left[some] = prints.of(trigger_at[some] - half, trigger_at[some] + trigger)
    some = early < windows
    right[some] = prints.of(trigger_at[some], trigger_at[some] + half)
    whole = prints.of(start, start + windows - 1 + length) + windows.astype(np.uint64)
    return {
        "row": row, "start": start, "windows": windows, "early": early,
        "phrase": whole.view(np.int64), "left": left.view(np.int64), "right": right.view(np.int64),
    }


def _phrases(texts: DataFrame, length: int) -> DataFrame:
    """All phrases of ``texts`` (``id``, ``seal``, ``text``)."""
    names = ["start", "windows", "early", "phrase", "left", "right"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_blocks(batch.column(2), BLOCK):
                for cut in range(0, max(len(data), 1), BLOCK):  # more than one turn only for a single long text
                    part = data[cut : cut + BLOCK + length - 1] if len(offsets) == 2 else data
                    found = parse(part, np.array([0, len(part)]) if len(offsets) == 2 else offsets, length)
                    found["start"] = found["start"] + cut - offsets[found["row"]]
                    keys = batch.select([0, 1]).take(pa.array(found["row"] + first))
                    yield pa.RecordBatch.from_arrays(
                        [*keys.columns, *(pa.array(found[n]) for n in names)], names=["id", "seal", *names]
                    )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "seal", "text").mapInArrow(run, f"id {kind}, seal long, " + ", ".join(f"{n} long" for n in names))


def _repeated_windows(parts: DataFrame, length: int) -> DataFrame:
    """Runs ``first``, ``windows`` of repeated windows in each part (``part`` and its ``bytes``).

    ``parts`` come with a ``key`` that is equal where windows can be; each task
    holds the windows of few keys at a time. A key with very many parts is dealt
    over ``shares`` tasks by the windows' fingerprints.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, owners, places, names = [], [], [], []

        def flush() -> pa.RecordBatch:
            found, owner, place = map(np.concatenate, (prints, owners, places))
            order = np.argsort(found)
            same = found[order][1:] == found[order][:-1]
            again = np.zeros(len(found), bool)
            again[order] = np.append(same, False) | np.append(False, same)
            owner, place = owner[again], place[again]
            order = np.lexsort((place, owner))
            owner, place = owner[order], place[order]
            new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1))) if len(owner) else owner
            out = [pa.concat_arrays(names).take(pa.array(owner[new])), pa.array(place[new]), pa.array(np.diff(new, append=len(owner)))]
            for held in (prints, owners, places, names):
                held.clear()
            return pa.RecordBatch.from_arrays(out, names=["part", "first", "windows"])

        last = None
        for batch in batches:
            key = batch.column(0).to_numpy()
            for lo, hi in _runs(key):
                if last is not None and key[lo] != last and sum(map(len, prints)) > WINDOWS:
                    yield flush()
                last = key[lo]
                for first, end, data, offsets in text_blocks(batch.column(4).slice(lo, hi - lo), BLOCK):
                    sizes = np.diff(offsets) - length + 1
                    owner = np.repeat(np.arange(end - first), sizes)
                    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                    at = offsets[owner] + place
                    found = Fingerprints(data).of(at, at + length)
                    own = found % batch.column(2).to_numpy()[lo:hi][first + owner].astype(np.uint64) == batch.column(1).to_numpy()[lo:hi][first + owner].astype(np.uint64)
                    prints.append(found[own])
                    places.append(place[own])
                    owners.append(owner[own] + sum(map(len, names)))
                    names.append(batch.column(3).slice(lo + first, end - first))
        if prints:
            yield flush()

    dealt = parts.repartition("key", "share").sortWithinPartitions("key", "share")
    return dealt.select(F.xxhash64("key", "share").alias("key"), "share", "shares", "part", "bytes").mapInArrow(
        run, "part long, first long, windows long"
    )


def _runs(key: np.ndarray) -> Iterator[tuple[int, int]]:
    edges = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else key
    yield from zip(edges.tolist(), np.append(edges[1:], len(key)).tolist())


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``id``, ``seal`` and ``spans``, the byte ranges (``start``, ``end``) under repeated windows; ranges may overlap."""
    found = _phrases(texts, length).withColumn("middle", F.xxhash64("left", "right", "windows", "early"))
    phrases = stored(found, "phrases")
    entries = phrases.groupBy(*SAME).agg(
        F.count("*").alias("copies"),
        F.min_by(F.struct("id", "seal", "start", "windows", "early", "left", "right"), F.struct("id", "seal", "start")).alias("one"),
    )
    sides = entries.select(
        *SAME,
        F.explode(F.array(F.struct(F.col("one.left").alias("key"), F.lit(0).alias("side")), F.struct(F.col("one.right").alias("key"), F.lit(1).alias("side")))).alias("s"),
    ).select(*SAME, "s.*").where("key <> 0")
    common = sides.groupBy("key").count().where("count > 1").withColumn("shares", F.ceil(F.col("count") / PARTS)).drop("count")
    unsure = stored(entries.join(sides.join(common, "key"), SAME).select(*SAME, "copies", "one.*", "key", "side", "shares"), "unsure-phrases")

    needed = unsure.groupBy("id", "seal").agg(F.collect_list(F.struct(*SAME, "start", "windows", "early", "key", "side", "shares")).alias("needed"))
    cut = _with_rows(texts, needed, "inner").select(F.col("text").cast("binary").alias("text"), F.explode("needed").alias("n"))
    from_window = F.when(F.col("n.side") == 0, 0).otherwise(F.col("n.early"))
    n_windows = F.when(F.col("n.side") == 0, F.col("n.early")).otherwise(F.col("n.windows") - F.col("n.early"))
    parts = cut.select(
        "n.key", "n.shares", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n.shares") - 1)).alias("share"),
        F.xxhash64("n.phrase", "n.middle", "n.side").alias("part"),
        F.substring("text", (F.col("n.start") + from_window + 1).cast("int"), (n_windows + length - 1).cast("int")).alias("bytes"),
    )
    found = _repeated_windows(parts, length)

    single = unsure.where("copies = 1").select("id", "seal", F.xxhash64(*SAME, "side").alias("part"), (F.col("start") + F.when(F.col("side") == 0, 0).otherwise(F.col("early"))).alias("base"))
    edges = found.join(single, "part").select("id", "seal", (F.col("base") + F.col("first")).alias("start"), "windows")
    again = entries.where("copies > 1").select(*SAME, (F.col("copies") > phrases.count() / HOT).alias("hot"))
    marked = phrases.join(F.broadcast(again.where("hot")), SAME, "left")  # hot phrases stay where they are
    cold = marked.where("hot IS NULL").join(again.where("NOT hot"), SAME, "left_semi")
    whole = marked.where("hot").unionByName(cold).select("id", "seal", "start", "windows")
    span = F.struct("start", (F.col("start") + F.col("windows") - 1 + length).alias("end"))
    return whole.unionByName(edges).groupBy("id", "seal").agg(F.collect_list(span).alias("spans"))


def _with_rows(texts: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """``texts`` joined with ``rows`` on their identity; texts that have none are not shuffled.

    ``how`` is ``inner`` or ``left``.
    """
    tested = with_test(texts, ["id", "seal"], filter_words(rows, ["id", "seal"]), "met")
    other = rows.withColumnsRenamed({"id": "_id", "seal": "_seal"})
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("seal") == F.col("_seal"))
    joined = tested.where("met").join(other, same, how).drop("met", "_id", "_seal")
    return joined if how == "inner" else joined.unionByName(tested.where("NOT met").drop("met"), allowMissingColumns=True)


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Every document without the bytes under repeated passages of ``length`` bytes.

    Returns ``key``, ``n_bytes`` of the text, the ``spans`` removed (ranges of
    bytes that neither touch nor overlap, in order) and the bytes ``kept``, which
    are BINARY as a passage may begin or end within a character. Matches never
    cross documents; the first copy goes like all others. NULL counts as empty.
    One row per input row: rows with the same key and text are copies of each
    other. Other columns are ignored.
    """
    texts = docs.select(F.col(key).alias("id"), null_as_empty(text).alias("text")).withColumn("seal", F.xxhash64("text"))
    spans = stored(repeated_spans(texts, length), "repeated-spans")

    @F.arrow_udf("spans array<struct<start: bigint, end: bigint>>, kept binary")
    def cut(values: pa.Array, ranges: pa.Array) -> pa.Array:
        out = []
        for value, found in zip(values.to_pylist(), ranges.to_pylist()):
            merged: list[dict] = []
            for start, end in sorted((r["start"], r["end"]) for r in found or ()):
                if merged and start <= merged[-1]["end"]:
                    merged[-1]["end"] = max(end, merged[-1]["end"])
                else:
                    merged.append({"start": start, "end": end})
            edges = [0, *(x for r in merged for x in (r["start"], r["end"])), len(value)]
            out.append({"spans": merged, "kept": b"".join(value[a:b] for a, b in zip(edges[::2], edges[1::2]))})
        ranges_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return pa.array(out, pa.struct([("spans", ranges_type), ("kept", pa.binary())]))

    joined = _with_rows(texts, spans, "left").withColumn("cut", cut(F.col("text").cast("binary"), "spans"))
    return joined.select(F.col("id").alias(key), F.octet_length("text").cast("long").alias("n_bytes"), "cut.*")
