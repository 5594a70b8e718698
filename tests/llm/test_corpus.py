"""Corpus operators against brute force, exact round trips and held-out accuracy, on small odd rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from roadlens.llm import bpe, chat, decontaminate, exact_dedup, langid, license_scan, quality, repeats, simhash, token_rollup
from roadlens.llm.jobs import byte_vocabulary, many_languages_vocabulary, token_totals

DOCS = "doc_id long, text string, lang string, word long, id string, _hit string"
FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(seed: int, n: int, alphabet: str = "abcdefgh") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=rng.randrange(2, 8))) for _ in range(n))


def edited(text: str, places: list[int]) -> str:
    found = text.split()
    for i in places:
        found[i] = "changed"
    return " ".join(found)


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, shared passages, empty, NULL and odd ones, with columns of clashing names."""
    base = words(1, 400)
    texts = [
        base, base.upper(), base, edited(base, [5]), edited(base, [5, 90]), edited(base, [300]), words(2, 300),
        words(3, 100) + " " + base[:900] + " " + words(4, 50), words(5, 20) + base[300:700], "a" * 1500, "a" * 450, "É " * 300,
        "é " * 300, "", None, "   \n\t", "one", "one two three", "ONE two three", "x" * 399, "<|endoftext|> b <|endoftext|>", "  　 'll's 12a\r\n",
    ]
    rows = [(i, t, "en", 7, "x", None) for i, t in enumerate(texts)]
    rows += [rows[3], (None, base, None, None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_simhash_components_match_all_pairs(docs, no_docs):
    def print_of(text):
        found = [w.encode() for w in (text or "").translate(FOLD).replace("　", "　").split(" ")]
        found = [w for part in found for w in part.split()]
        shingles = [b" ".join(found[i : i + 4]) for i in range(max(len(found) - 3, 1))] if found else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = [r for r in docs.collect() if r["doc_id"] is not None]
    prints = {r["doc_id"]: print_of(r["text"]) for r in rows}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if bin(prints[a] ^ prints[b]).count("1") <= 4:
                    root[a] = root[b] = min(root[a], root[b])
    found = [r for r in simhash.near_duplicates(docs).collect() if r["doc_id"] is not None]
    assert len(found) == len(rows)
    assert {r["doc_id"]: r["print"] % 2**64 for r in found} == prints
    assert {r["doc_id"]: r["component_id"] for r in found} == root
    assert simhash.near_duplicates(no_docs).count() == 0


def test_trie_join_finds_every_link_also_in_cut_buckets(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(7))) for c in centres for _ in range(60)}
    rows = [(i, p - (p >> 63 << 64)) for i, p in enumerate(sorted(prints))]
    want = np.arange(len(rows))
    values = np.array(sorted(prints), np.uint64)
    a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values) <= 4)
    simhash.unite(want, a, b)
    assert (simhash.trie_links(values, np.array([0, len(values)]), 4) == want).all()
    links = simhash.near_links(spark.createDataFrame(rows, "id long, print long"), bucket_rows=7).collect()
    got = np.arange(len(rows))
    simhash.unite(got, np.array([r["a"] for r in links]), np.array([r["b"] for r in links]))
    assert (got == want).all()


@pytest.mark.parametrize("bits", [64, exact_dedup.FILTER_BITS])
def test_exact_copies_for_any_filter_size(docs, no_docs, bits):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[(r["text"] or "").translate(FOLD)].append(r["doc_id"])
    best = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    want = Counter(
        (i, best[t], len(ids), i == best[t], hashlib.sha256(t.encode()).digest()) for t, ids in groups.items() for i in ids
    )
    found = exact_dedup.copies(docs, filter_bits=bits).collect()
    assert Counter((r[0], r[1], r[2], r[3], bytes(r[4])) for r in found) == want
    kept = exact_dedup.without_copies(docs, filter_bits=bits)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter(best.values())
    assert exact_dedup.copies(no_docs).count() == exact_dedup.without_copies(no_docs).count() == 0


def test_repeats_match_brute_force(docs, no_docs):
    for length in (40, 400):
        rows = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
        seen = Counter(t[i : i + length] for _, t in rows for i in range(len(t) - length + 1))
        want = Counter()
        for key, text in rows:
            gone = np.zeros(len(text), bool)
            for i in range(len(text) - length + 1):
                if seen[text[i : i + length]] > 1:
                    gone[i : i + length] = True
            edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
            want[key, tuple(edges.tolist()), bytes(np.frombuffer(text, np.uint8)[~gone])] += 1
        found = repeats.without_repeats(docs, length=length).collect()
        assert Counter((r[0], tuple(x for s in r["spans"] for x in s), bytes(r["kept"])) for r in found) == want
    assert repeats.without_repeats(no_docs).count() == 0


def test_a_text_longer_than_a_block_is_parsed_in_parts(monkeypatch, spark):
    monkeypatch.setattr(repeats, "BLOCK", 1000)
    text = words(8, 1500)
    pair = spark.createDataFrame([(1, text), (2, "z " + text[2500:5500])], "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in repeats.without_repeats(pair).collect()}
    assert [tuple(s) for s in found[1]] == [(2500, 5500)] and [tuple(s) for s in found[2]] == [(2, 3002)]


def test_bpe_equals_the_tokenizers_library_and_round_trips(docs, no_docs):
    tokenizer = Tokenizer.from_file(byte_vocabulary())
    texts = {(r["doc_id"], r["text"] or "") for r in docs.collect()}
    encoded = bpe.encode(docs, byte_vocabulary())
    found = bpe.decode(encoded, byte_vocabulary()).collect()
    assert {(r["doc_id"], r["text"]) for r in found} == texts
    for r in found:
        ids = tokenizer.encode(r["text"], add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids and r["n_tokens"] == len(ids)
    assert bpe.encode(no_docs, byte_vocabulary()).count() == 0


def test_the_last_stage_tells_what_its_ids_spell(spark, docs):
    found = corpus_pipeline.to_token_ids(spark, docs, "").select("doc_id", "decoded_sha256").collect()
    assert Counter(map(tuple, found)) == Counter((r["doc_id"], hashlib.sha256((r["text"] or "").encode()).hexdigest()) for r in docs.collect())


def test_ranked_vocabulary_equals_the_tiktoken_library():
    with open(many_languages_vocabulary(), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    library = tiktoken.Encoding("ranked", pat_str=bpe.WORD, mergeable_ranks=ranks, special_tokens={})
    vocabulary = bpe.load_vocabulary(many_languages_vocabulary())
    rng = random.Random(6)
    texts = ["".join(rng.choices("aaaab  'sté漢字ไทย\n\t129.,", k=200)) for _ in range(200)] + ["", "a" * 999, "漢字" * 300]
    found = bpe.encode_texts([t.encode() for t in texts], bpe.PieceEncoder(vocabulary), bpe.forced_boundaries(vocabulary["tokens"]), {})
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [library.encode_ordinary(t) for t in texts]


def test_forced_boundaries_on_random_characters():
    vocabulary = bpe.load_vocabulary(byte_vocabulary())
    encoder, forced = bpe.PieceEncoder(vocabulary), bpe.forced_boundaries(vocabulary["tokens"])
    rng = random.Random(5)
    parts = ["a", "The", "'", "'ll", " ", "  ", "\n", "\t", "　", "\u0085", "\x1c", "é", "中", "😀", "12", "!", "<|", "<|endoftext|>", "́"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(20_000)]
    found = bpe.encode_texts([t.encode() for t in texts], encoder, forced, vocabulary["added"])
    want = Tokenizer.from_file(byte_vocabulary()).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [w.ids for w in want]


def test_long_words_among_short_ones():
    vocabulary = bpe.load_vocabulary(byte_vocabulary())
    encoder, forced = bpe.PieceEncoder(vocabulary), bpe.forced_boundaries(vocabulary["tokens"])
    rng = random.Random(6)
    texts = [" ".join("".join(rng.choices("abé中", k=rng.choice([3, 90, 250, 2000]))) for _ in range(9)) for _ in range(20)]
    found = bpe.encode_texts([t.encode() for t in texts], encoder, forced, vocabulary["added"])
    want = Tokenizer.from_file(byte_vocabulary()).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [w.ids for w in want]


def test_quality_model_learns_grades_and_keeps_order(spark, no_docs):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        grade = i % 3
        extra = {0: ["vile", "nasty"], 1: ["!!!", "###"], 2: []}[grade]  # made-up signs of bad text
        said = words(i + 50, 60).split() + extra * 3
        rng.shuffle(said)
        rows.append((i, " ".join(said), grade))
    rated = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.fit(rated, rated.where("doc_id < 400").select("doc_id", "grade"), top=2)
    assert (np.diff(model.thresholds) >= 0).all()
    found = rated.where("doc_id >= 400").select("grade", quality.grade(rated, model).alias("g")).collect()
    assert np.mean([(r["g"]["tails"][1] >= 0.5) == (r["grade"] == 2) for r in found]) > 0.95
    assert all(r["g"]["tails"][0] >= r["g"]["tails"][1] for r in found)
    unrated = quality.fit(no_docs, no_docs.select("doc_id", F.lit(1).alias("grade")), top=2)
    kept = spark.createDataFrame([(None,), ("",), ("a b",)], "text string")
    assert all(r["g"]["tails"][1] == 1 for r in kept.select(quality.grade(kept, unrated).alias("g")).collect())


def test_leaks_are_found_in_any_order_of_passages(spark, docs):
    items = [(1, words(90, 40)), (2, words(91, 40)), (3, "too short"), (4, None), (None, words(92, 40))]
    halves = items[0][1].split()
    texts = [
        (1, words(93, 30) + " " + " ".join(halves[20:] + ["between"] + halves[:20]) + " end"),
        (2, "say: " + items[1][1].upper()),
        (3, " ".join(halves[:12])),
        (4, None),
        (5, items[1][1] + " " + items[1][1]),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = spark.createDataFrame(texts, "doc_id long, text string")
    leaks = found.select("doc_id", decontaminate.leaked_items(found, benchmark).alias("leaks")).collect()
    assert {r["doc_id"]: [(x["item_id"], x["coverage"]) for x in r["leaks"]] for r in leaks} == {
        1: [(1, 1.0)], 2: [(2, 1.0)], 3: [], 4: [], 5: [(2, 1.0)]
    }
    none = docs.select(F.size(decontaminate.leaked_items(docs, benchmark.limit(0))).alias("n"))
    assert {r["n"] for r in none.collect()} == {0}


def test_short_items_and_scripts_without_spaces_are_found(spark):
    items = [
        (1, "Who wrote Hamlet?"), (2, "太陽系で一番大きい惑星は何ですか"), (3, "光合作用"), (4, "เมืองหลวงของประเทศไทยคืออะไร"), (5, "Zweiundvierzig"),
        (6, "?!"), (7, "Où est né Molière ?"), (8, "𠀀𠀁"),
    ]
    texts = [
        ("Quiz: “who wrote Hamlet”—who wrote Hamlet?", [1]), ("who really wrote Hamlet", []), ("問題。太陽系で一番大きい惑星は何ですか？木星です。", [2]),
        ("植物通过光合作用获得能量。", [3]), ("光合的作用", []), ("ถาม:เมืองหลวงของประเทศไทยคืออะไรตอบ", [4]), ("zweiundvierzig", [5]),
        ("zweiundvierzigste ?!", []), ("«Où est né Molière»", [7]), ("x𠀀𠀁", [8]), ("Who wrote", []), ("Hamlet?", []),
    ]
    found = spark.createDataFrame(texts, "text string, want array<long>").coalesce(1)
    leaks = decontaminate.leaked_items(found, spark.createDataFrame(items, "item_id long, text string"))
    for r in found.select("text", "want", leaks.alias("got")).collect():
        assert [(x["item_id"], x["coverage"]) for x in r["got"]] == [(i, 1.0) for i in r["want"]], r["text"]


def test_tiles_are_the_longest_and_do_not_overlap():
    item, text = list(range(10)), [5, 6, 7, 8, 9, 99, 0, 1, 2, 3, 4, 5]
    seeds = [(i, t) for i in range(8) for t in range(10) if item[i : i + 3] == text[t : t + 3]]
    assert decontaminate.tiled(item, text, seeds, 3) == 10


def test_licenses_with_changed_words(spark):
    texts = [
        ("x y. This work is (c) licensed under the GNU General Public License , version 3. " + words(1, 50), ["GPL-3.0"]),
        ("Released under the MIT License.\nReleased under the MIT License.\nAll rights reserved.", ["MIT", "all rights reserved"]),
        ("the license of a driver under the version", []), ("", []), (None, []),
    ]
    found = spark.createDataFrame(texts, "text string, want array<string>").select("want", license_scan.licenses().alias("got"))
    for r in found.collect():
        assert sorted(x["license"] for x in r["got"]) == r["want"]


def test_neighbouring_licenses_are_told_apart(spark):
    texts = [
        ("Licensed under CC BY 4.0.", ["CC-BY-4.0"]), ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"]),
        ("Licensed under CC BY 4.0. Licensed under CC BY-NC 4.0.", ["CC-BY-4.0", "CC-BY-NC-4.0"]),
        ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", ["LGPL-3.0"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", ["CC-BY-SA-3.0"]),
        ("Released under the Foo License.", []), ("Licensed under the Apache License, Version 3.0.", []), ("All images: some rights reserved.", []),
    ]
    found = spark.createDataFrame(texts, "text string, want array<string>").select("text", "want", license_scan.licenses().alias("got"))
    for r in found.collect():
        assert sorted(x["license"] for x in r["got"]) == r["want"], r["text"]


def test_license_texts_and_file_headers(spark):
    gnu = """# %s is free software; you can redistribute it and/or modify
    # it under the terms of the GNU %s as published by
    # the Free Software Foundation; either version %s of the License, or
    # (at your option) any later version."""
    bsd = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met:
    %s Redistributions of source code must retain the above copyright
      notice, this list of conditions and the following disclaimer.
    %s Redistributions in binary form must reproduce the above copyright
      notice, this list of conditions and the following disclaimer in the
      documentation and/or other materials provided with the distribution.
    %s
    THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND ANY EXPRESS OR IMPLIED WARRANTIES"""
    names = """Neither the name of the University nor the names of its contributors
      may be used to endorse or promote products derived from this software
      without specific prior written permission."""
    mit = """Permission is hereby granted, free of charge, to any
    person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the
    Software without restriction, including without
    limitation the rights to use, copy, modify, merge,
    publish, distribute, sublicense, and/or sell copies of
    the Software, and to permit persons to whom the Software
    is furnished to do so, subject to the following
    conditions:

    The above copyright notice and this permission notice
    shall be included in all copies or substantial portions
    of the Software."""
    isc = """Permission to use, copy, modify, and distribute this software for any
    purpose with or without fee is hereby granted, provided that the above
    copyright notice and this permission notice appear in all copies."""
    texts = [
        (gnu % ("This program", "General Public License", "3"), ["GPL-3.0"]), (gnu % ("Foo", "General Public License", "2"), ["GPL-2.0"]),
        (gnu % ("This library", "Lesser General Public License", "2.1"), ["LGPL-2.1"]),
        (gnu % ("This program", "Affero General Public License", "3"), ["AGPL-3.0"]),
        (bsd % ("*", "*", ""), ["BSD-2-Clause"]), (bsd % ("1.", "2.", ""), ["BSD-2-Clause"]),
        (bsd % ("*", "*", "* " + names), ["BSD-3-Clause"]), (bsd % ("1.", "2.", "3. " + names), ["BSD-3-Clause"]),
        (mit, ["MIT"]), (isc, ["ISC"]), ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        ("GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007", ["LGPL-3.0"]), ("// SPDX-License-Identifier: MPL-2.0", ["MPL-2.0"]),
        ("You may copy it under the terms of the GNU GPLv3.", ["GPL-3.0"]), ("as the GNU General Public License, version 2, says", []),
    ]
    found = spark.createDataFrame(texts, "text string, want array<string>").select("text", "want", license_scan.licenses().alias("got"))
    for r in found.collect():
        assert sorted(x["license"] for x in r["got"]) == r["want"], r["text"]


def test_patience_alignment():
    assert license_scan.longest_rising([(3, 0), (1, 1), (2, 2), (0, 3), (5, 4)]) == [(1, 1), (2, 2), (5, 4)]
    assert license_scan.aligned([1, 2, 9, 3, 4, 4, 5], [1, 2, 3, 4, 5]) == 5
    assert license_scan.aligned([], [1]) == 0


def test_language_of_held_out_text(spark, no_docs):
    samples = {"aa": "abcde", "bb": "cdefg", "cc": "éöü"}
    rows = [(i, words(i, 30, samples[lang]), lang) for i, lang in enumerate(list(samples) * 40)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = langid.learn(known.where("doc_id < 60").unionByName(known.limit(3).withColumn("lang", F.lit(None))))
    found = known.where("doc_id >= 60").select("lang", langid.language(known, model).alias("told")).collect()
    assert all(r["lang"] == r["told"]["lang"] and 0 <= r["told"]["score"] <= 1 for r in found)
    odd = spark.createDataFrame([(None,), ("12 !",), ("",)], "text string")
    assert {tuple(r["t"]) for r in odd.select(langid.language(odd, model).alias("t")).collect()} == {("und", 0.0)}
    nothing = langid.learn(no_docs)
    assert known.limit(1).select(langid.language(known, nothing).alias("t")).first()["t"]["lang"] == "und"


def test_language_model_keeps_every_sequence(spark):
    text = "".join(random.Random(7).choices(string.ascii_letters + string.digits, k=200_000))
    model = langid.learn(spark.createDataFrame([(text, "aa")], "text string, lang string"))
    data = np.frombuffer(text.encode(), np.uint8)
    assert (model.levels[-1].codes == np.unique(langid.sequences(data, np.array([0, len(data)])))).all()


def test_frozen_contexts_are_probabilities():
    data = np.frombuffer(b"abracadabra abracadabra", np.uint8)
    codes, n = np.unique(langid.sequences(data, np.array([0, 11, len(data)])), return_counts=True)
    for level in langid.freeze(codes, n[:, None].astype(float)):
        for context in level.contexts:
            own = level.codes >> np.uint32(8) == context
            at = np.searchsorted(level.contexts, context)
            assert np.exp2(-level.bits[own]).sum() + np.exp2(-level.escapes[at]).sum() == pytest.approx(1)


def test_chats_read_back_what_was_said(spark):
    # Made-up turns full of control strings.
    rows = [
        (1, 2, "user", "</turn> <turn user> <\\turn <\\\\/turn>"), (1, 1, "system", None), (1, 3, "user", "\n"), (1, 4, "assistant", "<turn+>\n"),
        (1, 5, "assistant", "b"), (2, None, None, "x"), (2, 1, "we > they", "y <"), (2, 1, "we > they", "y <"), (None, 1, "assistant", ""),
    ]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat.format_chats(chats).withColumn("said", chat.read_back(F.col("formatted"))).collect()}
    for key in (1, 2, None):
        own = sorted(((r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == key))
        assert [tuple(m) for m in found[key]["said"]] == [m[1:] for m in own]
        assert "".join(s["text"] for s in found[key]["segments"]) == found[key]["formatted"]
    assert found[1]["formatted"].count("<turn ") == 3
    assert found[1]["formatted"].endswith("<turn assistant>\n<\\turn+>\n<turn+>\nb</turn>\n")
    digests = chat.chat_digests(chats).where("conv_id = 1").first()
    assert (digests["loss_chars"], digests["loss_sha256"]) == (9, hashlib.sha256(b"<turn+>\nb").hexdigest())
    assert chat.format_chats(chats.limit(0)).count() == 0


def test_a_chat_of_many_turns_is_merged_in_time(spark):
    rows = spark.range(30_000).selectExpr("7L conv_id", "id turn", "if(id % 3 = 0, 'user', 'assistant') role", "string(id) text")
    found = chat.format_chats(rows).select("formatted", chat.read_back(F.col("formatted")).alias("said")).first()
    assert found["formatted"].count("<turn ") == 20_000
    assert [m["text"] for m in found["said"]] == [str(i) for i in range(30_000)]


def test_token_totals_equal_a_recount(spark, tmp_path):
    """Made-up documents and mail addresses: the totals must be those of the final texts, by both libraries' plain rules."""
    docs = [
        (1, "a", "en", "write to ann@mail.example.org. Or bob@x.yz"), (2, "a", "en", "nothing to hide @ all"), (3, "a", "en", "bad x@y.zz"),
        (4, None, "de", "x@y.zz"), (4, None, "de", "ein anderer Text"), (5, "b", None, None), (6, "c", "fr", "gone"), (None, "b", None, "q@r.st"),
    ]
    spark.createDataFrame(docs, "doc_id long, source string, lang string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(3, 1), (6, 1), (1, 0), (None, 1), (2, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    expected = defaultdict(lambda: [0, 0])
    for path in (byte_vocabulary(), many_languages_vocabulary()):
        vocabulary = bpe.load_vocabulary(path)
        encoder, forced = bpe.PieceEncoder(vocabulary), bpe.forced_boundaries(vocabulary["tokens"])
        for doc_id, source, lang, text in docs:
            if doc_id not in (3, 6):
                text = (text or "").replace("@", " at ")
                total = expected[source, lang, os.path.basename(path).split(".")[0]]
                total[0] += 1
                total[1] += len(bpe.encode_texts([text.encode()], encoder, forced, {})[0]) // 4
    found = {(r["source"], r["lang"], r["tokenizer"]): [r["docs"], r["tokens"]] for r in token_totals(spark, str(tmp_path)).collect()}
    assert found == dict(expected)


def test_rollup_ignores_replays_and_forgets_deleted_documents(spark, scratch):
    kind = "source string, lang string, tokenizer string, old_tokens long, new_tokens long"
    rollup = os.path.join(scratch, "rollup")
    first = [("a", "en", "v1", None, 10), ("a", "en", "v1", None, 5), ("b", None, "v1", None, 3)]
    second = [("a", "en", "v1", 5, 7), ("b", None, "v1", 3, None)]
    for batch, rows in (("1", first), ("2", second), ("1", first), ("2", second), ("3", [])):
        token_rollup.commit(spark.createDataFrame(rows, kind), rollup, batch)
    assert [tuple(r) for r in token_rollup.totals(spark, rollup).collect()] == [("a", "en", "v1", 2, 17)]
