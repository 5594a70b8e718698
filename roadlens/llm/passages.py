"""Finding the texts that share runs of words with a few known passages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from roadlens.llm.words import shingle_keys, tokens

_SLOTS = 1 << 20


class Passages:
    """Known passages, with an index of all their runs of ``least`` words (seeds).

    A passage with fewer words is one seed of its own length. ``least`` may differ
    from passage to passage.
    """

    def __init__(self, texts: list[str], least: int | list[int]):
        raw = [t.encode() for t in texts]
        found = tokens(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]), characters=True)
        self.keys, rows = found.keys[found.words], found.rows[found.words]
        self.first = np.searchsorted(rows, np.arange(len(texts) + 1))
        self.least = np.minimum(least, np.diff(self.first))
        self.seeds = []
        for n in np.unique(self.least[self.least > 0]).tolist():
            seeds, at = shingle_keys(self.keys, rows, n)
            own = self.least[rows[at]] == n
            seeds, at = seeds[own], at[own]
            order = np.argsort(seeds, kind="stable")
            maybe = np.zeros(_SLOTS, bool)
            maybe[seeds % np.uint64(_SLOTS)] = True
            self.seeds.append((n, seeds[order], at[order], rows[at[order]], maybe))

    def shared(
        self, data: np.ndarray, offsets: np.ndarray, coverage: float
    ) -> Iterator[tuple[int, int, list[int], list[int], list[tuple[int, int]]]]:
        """Each text and passage whose common seeds span at least ``coverage`` of the passage.

        Gives the text, the passage, the passage's words, the text's words around
        the seeds, and the seeds as places in both. Of a seed that is the whole
        passage, only the first place in a text is given.
        """
        found = tokens(data, offsets, characters=True)
        keys, rows = found.keys[found.words], found.rows[found.words]
        sizes = np.diff(self.first)
        for n, known, places_known, owners, maybe in self.seeds:
            seeds, at = shingle_keys(keys, rows, n)
            some = maybe[seeds % np.uint64(_SLOTS)]
            seeds, at = seeds[some], at[some]
            lo, hi = np.searchsorted(known, seeds), np.searchsorted(known, seeds, side="right")
            match = np.repeat(np.arange(len(seeds)), hi - lo)
            seed = np.arange(len(match)) - np.repeat(np.cumsum(hi - lo) - hi, hi - lo)
            in_text, in_passage, passage = at[match], places_known[seed], owners[seed]
            pair = rows[in_text] * len(self.first) + passage
            order = np.argsort(pair, kind="stable")
            begins = np.flatnonzero(np.diff(pair[order], prepend=-1))
            for begin, end in zip(begins.tolist(), [*begins[1:].tolist(), len(order)]):
                own = int(passage[order[begin]])
                if (end - begin) * n < coverage * sizes[own]:
                    continue
                group = order[begin : begin + 1 if sizes[own] == n else end]
                yield from self._around(group, own, n, in_text, in_passage, keys, rows, coverage)

    def _around(
        self, group: np.ndarray, own: int, n: int, in_text: np.ndarray, in_passage: np.ndarray, keys: np.ndarray, rows: np.ndarray, coverage: float
    ) -> Iterator[tuple[int, int, list[int], list[int], list[tuple[int, int]]]]:
        """What ``shared`` gives for one text's seeds of one passage, if they span enough of it."""
        text = int(rows[in_text[group[0]]])
        begin, end = int(self.first[own]), int(self.first[own + 1])
        places = np.unique(in_passage[group])
        spanned = np.minimum(np.diff(places, append=places[-1] + n), n).sum()
        if spanned < coverage * (end - begin):
            return
        low = max(int(in_text[group].min()) - (end - begin), int(np.searchsorted(rows, text)))
        high = min(int(in_text[group].max()) + end - begin, int(np.searchsorted(rows, text, side="right")))
        both = list(zip((in_passage[group] - begin).tolist(), (in_text[group] - low).tolist()))
        yield text, own, self.keys[begin:end].tolist(), keys[low:high].tolist(), both
