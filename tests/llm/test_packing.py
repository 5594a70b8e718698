"""Packed sequences hold every id once, in order and without padding."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from roadlens.llm import packing
from roadlens.llm.jobs import byte_vocabulary, packed_sequences


@pytest.mark.parametrize("n", [0, 1, 2, 3, 50, 257])
def test_first_fit_decreasing_equals_a_plain_search(n):
    rng = random.Random(n)
    sizes = [rng.randrange(1, 101) for _ in range(n)]
    bins: list[list[int]] = []
    for i in sorted(range(n), key=lambda i: -sizes[i]):
        fit = next((b for b in bins if sum(sizes[j] for j in b) + sizes[i] <= 100), None)
        if fit is None:
            bins.append(fit := [])
        fit.append(i)
    assert packing.first_fit_decreasing(sizes, 100) == bins


@pytest.mark.parametrize("n", [0, 1, 2, 40, 1000])
def test_sequences_are_full_or_a_power_of_two(n):
    rng = random.Random(n)
    sizes = [rng.choice([1, 64, rng.randrange(1, 64), rng.randrange(30, 40)]) for _ in range(n)]
    found = packing.sequences(sizes, 64)
    parts = defaultdict(list)
    for sequence in found:
        for item, start, length in sequence:
            parts[item].append((start, start + length))
    for i, size in enumerate(sizes):
        edges = [x for part in sorted(parts[i]) for x in part]
        assert edges[0] == 0 and edges[-1] == size and edges[1:-1:2] == edges[2::2] and sorted(set(edges)) == edges[::2] + edges[-1:]
    lengths = [sum(p[2] for p in sequence) for sequence in found]
    assert all(x <= 64 and x & (x - 1) == 0 for x in lengths) and sum(x < 64 for x in lengths) <= 6
    if n == 1000:
        assert sum(len(p) > 1 for p in parts.values()) < n / 10


def check(docs: list[tuple], pieces: list, length: int) -> None:
    tokenizer = Tokenizer.from_file(byte_vocabulary())
    want = sorted(((i is None, i or 0), [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in docs)
    own, sequences = defaultdict(list), defaultdict(list)
    for r in pieces:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        own[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], len(ids)))
    got = []
    for key, parts in own.items():
        copies = sum(p[0] == 0 for p in parts)  # the test's copies are short: they are never cut
        if copies > 1:
            got += [((key is None, key or 0), p[1]) for p in parts]
            continue
        parts.sort()
        assert [p[0] for p in parts] == np.cumsum([0, *(len(p[1]) for p in parts)])[:-1].tolist()
        got.append(((key is None, key or 0), [x for p in parts for x in p[1]]))
        assert all(p[2] == len(got[-1][1]) for p in parts)
    assert sorted(got) == want
    for parts in sequences.values():
        parts.sort()
        ends = np.cumsum([n for _, n in parts]).tolist()
        assert [p[0] for p in parts] == [0, *ends[:-1]]
        assert ends[-1] == length or ends[-1] & (ends[-1] - 1) == 0 and ends[-1] < length


@pytest.mark.parametrize(("length", "group"), [(64, 10), (100, 4096)])
def test_every_id_lies_in_one_piece(spark, length, group):
    rng = random.Random(2)
    docs = [(i, " ".join(rng.choices(["tree", "of", "Zürich", "\n", "x1"], k=rng.randrange(150)))) for i in range(60)]
    docs += [(90, None), (91, ""), (92, "a b " * 3000), (None, "no id"), (93, "x"), (93, "x")]
    df = spark.createDataFrame([(*d, "s", "i", 0.5) for d in docs], "doc_id long, text string, id string, ids string, draw double").repartition(4)
    check(docs, packing.pack(df, byte_vocabulary(), length=length, group=group).collect(), length)
    assert packing.pack(df.limit(0), byte_vocabulary()).count() == 0


def test_checksums_of_the_stored_documents(spark, sf_small):
    tokenizer = Tokenizer.from_file(byte_vocabulary())
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    for r in packed_sequences(spark, sf_small).collect():
        ids = [*tokenizer.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 0]
        assert r["doc_tokens"] == len(ids)
        assert r["ids_crc32"] == zlib.crc32(np.array(ids[r["start"] : r["start"] + r["length"]], "<u4").tobytes())
