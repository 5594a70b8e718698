"""Benchmark decontamination by greedy string tiling.

A document leaks a benchmark item if much of the item's text stands in it, in
whatever order. Documents are searched for runs of words they share with an item
(rolling hashes over both). From these seeds, tiles grow: the longest match that
overlaps no earlier tile is marked, again and again, until none is left. The share
of the item under tiles decides, so an item whose sentences were shuffled is found
as well as a verbatim copy.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.passages import Passages
from roadlens.llm.tables import null_as_empty, text_blocks

TILE_WORDS = 5
COVERAGE = 0.5
BLOCK_CHARS = 20_000_000


def tiled(item: list[int], text: list[int], seeds: list[tuple[int, int]], least: int) -> int:
    """How many words of ``item`` lie under tiles of at least ``least`` words, placed greedily.

    ``seeds`` are the places (in the item, in the text) where ``least`` words agree.
    """
    free_item, free_text = [True] * len(item) + [False], [True] * len(text) + [False]
    covered = 0
    while seeds and covered < len(item):
        found: list[tuple[int, int, int]] = []
        for i, t in seeds:
            n = 0
            while free_item[i + n] and free_text[t + n] and item[i + n] == text[t + n]:
                n += 1
            if n >= least:
                found.append((-n, i, t))
        found.sort()
        for n, i, t in found:  # equally long ones are marked in the same turn
            if n != found[0][0]:
                break
            if all(free_item[i : i - n]) and all(free_text[t : t - n]):
                free_item[i : i - n] = free_text[t : t - n] = [False] * -n
                covered -= n
        seeds = [(i, t) for _, i, t in found if free_item[i] and free_text[t]]
    return covered


def leaked_items(docs: DataFrame, benchmark: DataFrame, item: str = "item_id", text: str = "text", tile_words: int = TILE_WORDS, coverage: float = COVERAGE) -> Column:
    """A column of ``docs``: the benchmark items that each text leaks, as ``item_id`` and ``coverage``.

    An item with fewer words than a tile is found where all of it stands in one
    piece. In scripts without spaces a character counts as a word. Items without a
    word or an id are passed over and repeated ones reported once for each row. The
    benchmark is
    the stated set of queries: it goes to the executors in blocks of at most some
    ``BLOCK_CHARS`` characters, however large it is, and each block meets all
    documents.
    """
    known = benchmark.where(F.col(item).isNotNull()).select(F.col(item).cast("long").alias("id"), null_as_empty(text).alias("text"))
    blocks = 1 + (known.agg(F.sum(F.char_length("text"))).first()[0] or 0) // BLOCK_CHARS
    context = docs.sparkSession.sparkContext

    def search(block: int) -> Column:
        rows = known.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        shared = context.broadcast(([r["id"] for r in rows], [r["text"] for r in rows], {}))

        @F.arrow_udf("array<struct<item_id: bigint, coverage: double>>")
        def found(texts: pa.Array) -> pa.Array:
            ids, items, own = shared.value
            if "items" not in own:  # once in a worker's life
                own["items"] = Passages(items, tile_words)
            out: list[list[dict]] = [[] for _ in range(len(texts))]
            for first, _, data, offsets in text_blocks(texts):
                for row, i, item, words, seeds in own["items"].shared(data, offsets, coverage):
                    share = tiled(item, words, seeds, min(tile_words, len(item))) / len(item)
                    if share >= coverage:
                        out[first + row].append({"item_id": ids[i], "coverage": share})
            return pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64())])))

        return found(null_as_empty(text))

    return reduce(lambda a, b: F.concat(a, b), map(search, range(blocks)))
