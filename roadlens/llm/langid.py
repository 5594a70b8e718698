"""Language identification by prediction with partial matching.

For each language a tree of byte contexts predicts the next byte from the three
before it. Where a context has never been followed by a byte, the model pays for
an escape and asks the next shorter context, down to no context and then to a
uniform guess. Once counting is over the statistics are frozen, so the length in
bits to which a language's model would code a text is an exact sum of table
entries, and the language with the shortest code wins.

Counting covers all texts given, and the trees keep every byte sequence counted, so
code lengths are exact. The model grows with the distinct sequences of four bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.tables import null_as_empty, text_blocks

ORDER = 3
UNKNOWN = "und"


def sequences(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each byte of each text, the byte and the three before it as one number; zeros stand before a text."""
    place = np.arange(len(data)) + ORDER * np.repeat(np.arange(1, len(offsets)), np.diff(offsets))
    padded = np.zeros(len(data) + ORDER * (len(offsets) - 1), np.uint32)
    padded[place] = data
    return sum(padded[place - back] << np.uint32(8 * back) for back in range(1, ORDER + 1)) + padded[place]


class Level(NamedTuple):
    """Sequences of one length with their code lengths, and contexts with the cost of an escape, by language."""

    codes: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


def _code_lengths(levels: list[Level], codes: np.ndarray, languages: int) -> np.ndarray:
    """Bits for the last byte of each sequence after the bytes before it, by language."""
    if not levels:
        return np.full((len(codes), languages), 8.0)
    level = levels[-1]
    at = np.minimum(np.searchsorted(level.codes, codes), len(level.codes) - 1)
    out = level.bits[at]
    new = np.flatnonzero(level.codes[at] != codes)
    if len(new):
        context = codes[new] >> np.uint32(8)
        at = np.minimum(np.searchsorted(level.contexts, context), len(level.contexts) - 1)
        escape = np.where((level.contexts[at] == context)[:, None], level.escapes[at], 0)
        shorter = codes[new] & np.uint32((1 << 8 * (len(levels) - 1)) - 1)
        out[new] = escape + _code_lengths(levels[:-1], shorter, languages)
    return out


def freeze(codes: np.ndarray, counts: np.ndarray) -> list[Level]:
    """Code lengths for all sequence lengths from the counts (sequence, language) of the longest."""
    languages, levels = counts.shape[1], []
    for length in range(1, ORDER + 2):
        own, where = np.unique(codes & np.uint32((1 << 8 * length) - 1), return_inverse=True)
        seen = np.zeros((len(own), languages))
        np.add.at(seen, where, counts)
        contexts, context = np.unique(own >> np.uint32(8), return_inverse=True)
        total, kinds = np.zeros((len(contexts), languages)), np.zeros((len(contexts), languages))
        np.add.at(total, context, seen)
        np.add.at(kinds, context, seen > 0)
        known = total > 0
        escapes = np.where(known, np.log2(np.where(known, total + kinds, 1)) - np.log2(np.where(known, kinds, 1)), 0)
        shorter = _code_lengths(levels, own & np.uint32((1 << 8 * (length - 1)) - 1), languages)
        told = np.log2((total + kinds)[context] + (seen == 0)) - np.log2(np.where(seen > 0, seen, 1))
        levels.append(Level(own, np.where(seen > 0, told, escapes[context] + shorter), contexts, escapes))
    return levels


class LanguageModel(NamedTuple):
    languages: list[str]
    levels: list[Level]


def learn(texts: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count all byte sequences of ``texts`` by language and freeze the counts.

    Rows without a language are passed over; NULL texts count as empty.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            names = batch.column(1).dictionary_encode()
            for i, name in enumerate(names.dictionary.to_pylist()):
                own = batch.column(0).filter(pa.array(names.indices.to_numpy() == i))
                for _, _, data, offsets in text_blocks(own):
                    codes, n = np.unique(sequences(data, offsets), return_counts=True)
                    if name in held:  # one entry per sequence and task
                        codes, where = np.unique(np.append(held[name][0], codes), return_inverse=True)
                        n = np.bincount(where, np.append(held[name][1], n)).astype(np.int64)
                    held[name] = codes, n
        for name, (codes, n) in held.items():
            columns = [pa.array([name] * len(codes)), pa.array(codes.astype(np.int64)), pa.array(n.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "code", "n"])

    known = texts.where(F.col(lang).isNotNull()).select(null_as_empty(text).alias("text"), F.col(lang).alias("lang"))
    counts = known.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    languages = sorted(found["lang"].unique())
    if not languages:
        return LanguageModel([], [])
    codes, where = np.unique(found["code"].to_numpy().astype(np.uint32), return_inverse=True)
    table = np.zeros((len(codes), len(languages)))
    table[where, found["lang"].map(languages.index).to_numpy()] = found["n"]
    return LanguageModel(languages, freeze(codes, table))


def language(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A column with each text's ``lang`` and ``score``, the language's share of the likelihood (0 to 1).

    A NULL text or one without a letter is ``und`` with score 0, and so is every
    text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, [tuple(x) for x in model.levels]))

    @F.arrow_udf("lang string, score double")
    def told(texts: pa.Array) -> pa.Array:
        languages, levels = shared.value[0], [Level(*x) for x in shared.value[1]]
        bits = np.zeros((len(texts), max(len(languages), 1)))
        for first, end, data, offsets in text_blocks(texts) if languages else ():
            codes, where = np.unique(sequences(data, offsets), return_inverse=True)
            lengths = _code_lengths(levels, codes, len(languages))
            row = np.repeat(np.arange(end - first), np.diff(offsets))
            for i in range(len(languages)):
                bits[first:end, i] = np.bincount(row, lengths[where, i], end - first)
        best = bits.argmin(1)
        share = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
        names = np.array(languages or [UNKNOWN], object)[best]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(share * bool(languages))], names=["lang", "score"])

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.col(text).rlike(r"\p{L}"), told(null_as_empty(text))).otherwise(nothing)
