"""Byte-level BPE encoding and decoding by forced boundaries.

Two neighbouring bytes that stand side by side in no token of the vocabulary can
never be merged, so every such place is a certain token boundary. Texts are cut
there in bulk, each distinct fragment is encoded once, and the ids of a text are
its fragments' ids one after another. The words of a text lie between such
boundaries, so nearly all fragments are short and come back often.

Token ids travel as packed little-endian unsigned 32-bit integers in a BINARY
column: four bytes a token, ready to be written to training shards.
"""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.llm.tables import null_as_empty, text_blocks

# How the vocabulary's byte-level pre-tokenizer splits a text into words.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECE_END, TEXT_END = 0xFF, 0xFE  # bytes that UTF-8 never uses
CACHED_BYTES, PIECE_BYTES = 40 << 20, 200  # of encoded fragments that a worker remembers, and what each takes besides its own bytes
LONG_WORD = 200  # bytes from which the merges of a word are kept in a heap
NEVER = 1 << 30
BLOCK = 1 << 20  # bytes of text that a worker cuts up at a time


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def load_vocabulary(path: str) -> dict:
    """Token bytes, merges and added tokens of a byte-level BPE ``tokenizer.json`` or ``.tiktoken`` file.

    Read where the job is started; the tables go to the executors by broadcast.
    Their size is that of the vocabulary, whatever the corpus.
    """
    if path.endswith(".tiktoken"):
        return _ranked_vocabulary(path)
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    letters = _byte_letters()
    vocab = spec["model"]["vocab"]
    added = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
    tokens = [b""] * (max([*vocab.values(), *added.values()]) + 1)
    for token, i in vocab.items():
        if token.encode() not in added:
            tokens[i] = bytes(letters[c] for c in token)
    merges = {}
    for rank, pair in enumerate(spec["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        merges[vocab[left], vocab[right]] = rank, vocab[left + right]
    single = [0] * 256
    for letter, byte in letters.items():
        single[byte] = vocab[letter]
    for content, i in added.items():
        tokens[i] = content
    return {"tokens": tokens, "merges": merges, "single": single, "added": added}


def _ranked_vocabulary(path: str) -> dict:
    """A vocabulary given as tokens with ranks: two neighbours merge if they spell a token, the lowest rank first."""
    with open(path, "rb") as file:
        ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    tokens = [b""] * (max(ids.values()) + 1)
    merges = {}
    for token, i in ids.items():
        tokens[i] = token
        for at in range(1, len(token)):
            left, right = ids.get(token[:at]), ids.get(token[at:])
            if left is not None and right is not None:
                merges[left, right] = i, i
    return {"tokens": tokens, "merges": merges, "single": [ids[bytes([b])] for b in range(256)], "added": {}}


def forced_boundaries(tokens: list[bytes]) -> np.ndarray:
    """For each pair of bytes (``left * 256 + right``), whether a text may always be cut there.

    A pair qualifies if no token contains it. Left out are the pairs where the
    cut could change how the text splits into words: after white space, before
    an apostrophe, and inside a character.
    """
    inside = np.zeros((256, 256), bool)
    for token in tokens:
        data = np.frombuffer(token, np.uint8)
        inside[data[:-1], data[1:]] = True
    forced = ~inside
    forced[[9, 10, 11, 12, 13, 28, 29, 30, 31, 32, TEXT_END, PIECE_END]] = False
    forced[:, [*range(0x80, 0xC0), ord("'"), TEXT_END, PIECE_END]] = False
    return forced.reshape(-1)


class PieceEncoder(dict):
    """Packed token ids of text fragments. Those that a block of text brings in are encoded together."""

    def __init__(self, vocabulary: dict):
        super().__init__()
        self.single = np.array(vocabulary["single"], np.int64)
        self.size = len(vocabulary["tokens"])
        merges = sorted((left * self.size + right, *merge) for (left, right), merge in vocabulary["merges"].items())
        self.pairs, ranks, merged = np.array(merges, np.int64).reshape(-1, 3).T.copy()
        _, first, self.ranks = np.unique(ranks, return_index=True, return_inverse=True)
        self.merged = merged[first]  # by rank, which pairs that spell the same token may share
        self.by_pair: dict[int, int] = {}  # ranks for long words, filled when one is met
        self.words = regex.compile(WORD)
        self.held = 0

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """When the merge of each pair of ids was learned; ``NEVER`` if it was not."""
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NEVER) if len(self.pairs) else np.full(len(pair), NEVER)

    def learn(self, pieces: set[bytes]) -> None:
        """Encode the fragments among ``pieces`` that are not yet known."""
        if self.held > CACHED_BYTES:
            self.clear()
            self.held = 0
        new = list(pieces - self.keys())
        words, n_words = [], []
        for piece in new:
            text = piece.decode()
            found = [text] if text.isalpha() or text[:1] == " " and text[1:].isalpha() else self.words.findall(text)
            words += found
            n_words.append(len(found))
        ids, ends = self.encoded([word.encode() for word in words])
        packed, ends = ids.astype("<u4").tobytes(), np.append(0, 4 * ends)[np.append(0, np.cumsum(n_words, dtype=np.int64))].tolist()
        for piece, start, end in zip(new, ends, ends[1:]):
            self[piece] = packed[start:end]
            self.held += len(piece) + end - start + PIECE_BYTES

    def encoded(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after another, and where each word's ids end.

        In every turn each word gets its next merge: the earliest learned, of equal
        ones the leftmost. Words without a merge left are done.
        """
        sizes = np.array([len(word) for word in words], np.int64)
        ids = self.single[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        long, ends = sizes > LONG_WORD, np.cumsum(sizes)
        done = [(owner[:0], ids[:0])]
        for i in np.flatnonzero(long).tolist():
            own = self.merged_by_heap(ids[ends[i] - sizes[i] : ends[i]])
            done.append((np.full(len(own), i), own))
        if long.any():
            ids, owner = ids[~long[owner]], owner[~long[owner]]
        ranks = np.full(len(ids), NEVER)  # of the merge with the next id
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        ranks[inside] = self.rank(ids[inside], ids[inside + 1])
        while len(ids):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
            going = best >> 32 != NEVER
            if not going.all():
                on = np.repeat(going, np.diff(starts, append=len(ids)))
                done.append((owner[~on], ids[~on]))
                moved = np.cumsum(on) - 1
                ids, owner, ranks = ids[on], owner[on], ranks[on]
                best = best[going]
                at = moved[best & 0xFFFFFFFF]
                starts = moved[starts[going]]
            else:
                at = best & 0xFFFFFFFF
            if not len(ids):
                break
            ids[at] = self.merged[best >> 32]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            ids, owner, ranks = ids[keep], owner[keep], ranks[keep]
            at, starts = at - np.arange(len(at)), starts - np.arange(len(at))  # one id less in each word before
            last = np.append(starts[1:], len(ids)) - 1
            ranks[at] = NEVER
            for left in (at[at < last], at[at > starts] - 1):
                ranks[left] = self.rank(ids[left], ids[left + 1])
        owner, ids = (np.concatenate(x) for x in zip(*done))
        return ids[np.argsort(owner, kind="stable")], np.cumsum(np.bincount(owner, minlength=len(words)))

    def merged_by_heap(self, ids: np.ndarray) -> np.ndarray:
        """The ids of one long word: possible merges wait in a heap, and each id knows its neighbours."""
        if not self.by_pair:
            self.by_pair.update(zip(self.pairs.tolist(), self.ranks.tolist()))
        merges, size, n = self.by_pair, self.size, len(ids)
        ranks = self.rank(ids[:-1], ids[1:])
        some = np.flatnonzero(ranks != NEVER)
        heap = list(zip(ranks[some].tolist(), some.tolist()))
        heapify(heap)
        gone = -size * size  # no pair with it is a merge: it stands for merged ids and for both ends
        ids, before, after = [*ids.tolist(), gone], [*range(-1, n)], [*range(1, n + 2)]
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            if merges.get(ids[i] * size + ids[j]) != rank:  # a neighbour has changed since
                continue
            ids[i], ids[j] = int(self.merged[rank]), gone
            after[i] = after[j]
            before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if (rank := merges.get(ids[left] * size + ids[right])) is not None:
                    heappush(heap, (rank, left))
        return np.array([i for i in ids if i != gone], np.int64)


def cut(data: np.ndarray, forced: np.ndarray) -> bytes:
    """``data`` with ``PIECE_END`` put in at every forced boundary.

    After a character of more than one byte a cut is made only if the character
    has two bytes and is not white space, which all such letters of Latin, Greek
    and Cyrillic script fulfil.
    """
    if len(data) < 2:
        return data.tobytes()
    at = np.flatnonzero(forced[(data[:-1].astype(np.uint16) << 8) | data[1:]])
    long = data[at] >= 0x80
    lead = data[at - 1]
    at = at[~long | ((lead >= 0xC3) & (lead <= 0xDF))]
    out = np.full(len(data) + len(at), PIECE_END, np.uint8)
    keep = np.ones(len(out), bool)
    keep[at + np.arange(1, len(at) + 1)] = False
    out[keep] = data
    return out.tobytes()


def encode_texts(texts: list[bytes], encoder: PieceEncoder, forced: np.ndarray, added: dict[bytes, int]) -> list[bytes]:
    """Packed ids of each UTF-8 text. Added tokens written out in a text become their own id."""
    split = regex.compile(b"(" + b"|".join(map(regex.escape, added)) + b")") if added else None
    parts: list[bytes] = []
    of_text: list[tuple[int, list[bytes]]] = []
    for text in texts:
        found = split.split(text) if split and any(a in text for a in added) else [text]
        parts += found[::2]
        of_text.append((len(found[::2]), [np.array([added[a]], "<u4").tobytes() for a in found[1::2]]))
    joined = np.frombuffer(bytes([TEXT_END]).join(parts), np.uint8)
    pieces = [part.split(b"\xff") for part in cut(joined, forced).split(b"\xfe")]
    encoder.learn(set().union(*pieces))
    look_up = encoder.__getitem__
    ids = [b"".join(map(look_up, part)) for part in pieces]
    out, at = [], 0
    for n, between in of_text:
        own, at = ids[at : at + n], at + n
        out.append(own[0] if n == 1 else b"".join(x for pair in zip(own, [*between, b""]) for x in pair))
    return out


def _converted(column: pa.Array, convert: Callable[[list[bytes]], list], kind: pa.DataType) -> pa.Array:
    """``convert`` applied to the values of a column, about a megabyte at a time."""
    column = column.cast(pa.binary())
    blocks = [pa.array(convert(column.slice(first, end - first).to_pylist()), kind) for first, end, _, _ in text_blocks(column, BLOCK)]
    return pa.concat_arrays(blocks) if blocks else pa.array([], kind)


def encode(docs: DataFrame, vocabulary_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every text: ``key``, ``ids`` (packed), ``n_tokens``.

    Whole texts are encoded, of any length; NULL counts as empty and gives no
    tokens. Rows that repeat stay repeated; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value  # lives as long as the worker, and so do the encoded pieces
        if "encoder" not in own:
            own["encoder"], own["forced"] = PieceEncoder(own), forced_boundaries(own["tokens"])
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            for first, end, _, _ in text_blocks(texts, BLOCK):  # each goes back to Spark before the next is cut up
                ids = encode_texts(texts.slice(first, end - first).to_pylist(), own["encoder"], own["forced"], own["added"])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(ids, pa.binary())], names=[key, "ids"])

    kind = T.StructType([docs.schema[key], T.StructField("ids", T.BinaryType())])
    found = docs.select(F.col(key), null_as_empty(text)).mapInArrow(run, kind)
    return found.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


def decode(encoded: DataFrame, vocabulary_file: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with a column ``text`` that spells its packed token ids out.

    NULL or no ids give an empty text; bytes that are not UTF-8 become U+FFFD.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary_file)["tokens"])

    @F.arrow_udf(T.StringType())
    def spelled(packed: pa.Array) -> pa.Array:
        look_up = shared.value.__getitem__
        tokens = lambda x: map(look_up, np.frombuffer(x, "<u4").tolist())
        return _converted(packed, lambda block: [b"".join(tokens(x)).decode("utf-8", "replace") for x in block], pa.string())

    return encoded.withColumn("text", spelled(F.coalesce(F.col(ids), F.lit(b""))))
