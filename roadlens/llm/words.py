"""Words and marks of many texts at once, as 64-bit keys."""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np

_SPACE, _WORD, _MARK = 0, 1, 2
_KIND = np.full(256, _MARK, np.uint8)
_KIND[[9, 10, 11, 12, 13, 32]] = _SPACE
_KIND[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = _WORD
_LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
_LOWER[65:91] += np.uint64(32)
_BASE = np.uint64(0x9E3779B97F4A7C15)
# Scripts written without spaces between words: Thai to Myanmar, Khmer, Tai, Balinese,
# Chinese and Japanese, Yi, Javanese. All characters from _PLANE_2 on are Chinese.
_UNSPACED = [
    (0x0E00, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19FF), (0x1A20, 0x1AAF), (0x1B00, 0x1B7F), (0x2E80, 0xA4CF),
    (0xA980, 0xA9FF), (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFF66, 0xFF9D), (0x1B000, 0x1B16F),
]
_PLANE_2 = 0x20000


class Tokens(NamedTuple):
    """Per token: its key, the text it belongs to, and whether it is a word (else a run of marks)."""

    keys: np.ndarray
    rows: np.ndarray
    words: np.ndarray


def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For each character: whether it is a mark or white space, and whether it is a word by itself."""
    category = [unicodedata.category(chr(c))[0] for c in range(_PLANE_2)] + ["L"]
    mark = np.isin(category, ["P", "Z"])
    alone = np.isin(category, ["S"])
    alone[_PLANE_2] = True
    for first, last in _UNSPACED:
        alone[first : last + 1] = True
    return mark, alone & ~mark


_MARKS, _ALONE = _characters()


def _split_characters(data: np.ndarray, kind: np.ndarray, new: np.ndarray) -> None:
    """Correct ``kind`` and the token starts ``new`` at characters beyond ASCII."""
    padded = np.append(data, np.zeros(4, np.uint8)).astype(np.int32)
    for size, low, high in ((2, 0xC2, 0xE0), (3, 0xE0, 0xF0), (4, 0xF0, 0xF5)):
        at = np.flatnonzero((data >= low) & (data < high))
        code = padded[at] & (0x7F >> size)
        for i in range(1, size):
            code = code << 6 | padded[at + i] & 0x3F
        code = np.minimum(code, _PLANE_2)
        for i in range(size):
            kind[at[_MARKS[code]] + i] = _MARK
        apart = at[_MARKS[code] | _ALONE[code]]
        new[apart] = True
        new[apart[apart + size < len(data)] + size] = True


def tokens(data: np.ndarray, offsets: np.ndarray, characters: bool = False) -> Tokens:
    """Tokens of texts that lie back to back in ``data``, text ``i`` from ``offsets[i]`` on.

    Words are runs of letters and digits, case aside (A-Z only); white space
    separates. All bytes of characters beyond ASCII count as letters, unless
    ``characters`` is set: then marks and spaces beyond ASCII end a word too, and
    symbols and characters of scripts without spaces are a word each.
    """
    if not len(data):
        return Tokens(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool))
    kind = _KIND[data]
    new = np.ones(len(data), bool)
    new[1:] = kind[1:] != kind[:-1]
    new[offsets[:-1][offsets[:-1] < len(data)]] = True
    if characters:
        _split_characters(data, kind, new)
    starts = np.flatnonzero(new)
    lengths = np.diff(starts, append=len(data))
    power = np.cumprod(np.full(int(lengths.max()), _BASE, np.uint64))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    keys = np.add.reduceat(_LOWER[data] * power[place], starts)
    shown = kind[starts] != _SPACE
    starts, keys = starts[shown], keys[shown]
    keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return Tokens(keys ^ (keys >> np.uint64(32)), np.searchsorted(offsets, starts, side="right") - 1, kind[starts] == _WORD)


def shingle_keys(keys: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all runs of ``n`` words within one text, by a rolling hash, and the place of each run's first word."""
    if len(keys) < n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = len(keys) - n + 1
    rolled = np.zeros(last, np.uint64)
    for i in range(n):
        rolled = rolled * _BASE + keys[i : last + i]
    at = np.flatnonzero(rows[:last] == rows[n - 1 :])
    return rolled[at], at
