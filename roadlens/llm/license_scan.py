"""Finding license notices by patience alignment.

A notice in a text is rarely a verbatim copy: names are filled in, words change.
Places that share a few words in a row with a license template are aligned with
it. Words that occur once in both sides are anchors; the longest chain of anchors
in the same order is kept, and the gaps between them are aligned the same way. The
share of the template's words that found a partner tells how sure the match is.
The words that name the license and its version have to be there as they are.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from roadlens.llm.license_texts import TEMPLATES
from roadlens.llm.passages import Passages
from roadlens.llm.tables import null_as_empty, text_blocks
from roadlens.llm.words import tokens

SEED_WORDS = 2
LONG_SEED_WORDS = 4  # a text of 20 words or more that is covered enough has such a run, or very many words put in
NAME_SEED_WORDS = 6
COVERAGE = 0.8
INSERTED = 2  # so many words may be put in between two parts of a license's name


def aligned(text: list[int], template: list[int]) -> int:
    """How many words of ``template`` find a partner in ``text`` by patience alignment."""
    matched, work = 0, [(text, template)]
    while work:
        a, b = work.pop()
        same = 0
        while same < min(len(a), len(b)) and a[same] == b[same]:
            same += 1
        a, b, matched = a[same:], b[same:], matched + same
        same = 0
        while same < min(len(a), len(b)) and a[-1 - same] == b[-1 - same]:
            same += 1
        a, b, matched = a[: len(a) - same], b[: len(b) - same], matched + same
        in_a, in_b = Counter(a), Counter(b)
        place = {w: i for i, w in enumerate(a) if in_a[w] == 1}
        anchors = longest_rising([(place[w], j) for j, w in enumerate(b) if in_b[w] == 1 and w in place])
        if anchors:
            matched += len(anchors)
            edges = [(-1, -1), *anchors, (len(a), len(b))]
            work += [(a[i + 1 : k], b[j + 1 : m]) for (i, j), (k, m) in zip(edges, edges[1:])]
    return matched


def longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of ``pairs`` whose first members rise, found by dealing patience piles."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for n, (i, _) in enumerate(pairs):
        pile = bisect_left(tops, i)
        before.append(ends[pile - 1] if pile else -1)
        tops[pile : pile + 1], ends[pile : pile + 1] = [i], [n]
    chain, n = [], ends[-1] if ends else -1
    while n >= 0:
        chain.append(pairs[n])
        n = before[n]
    return chain[::-1]


def naming_spans(template: str) -> list[tuple[int, int]]:
    """The places of the words between braces, as first word and end."""
    spans, at = [], 0
    for n, part in enumerate(re.split("[{}]", template)):
        data = np.frombuffer(part.encode(), np.uint8)
        end = at + int(tokens(data, np.array([0, len(data)]), characters=True).words.sum())
        if n % 2:
            spans.append((at, end))
        at = end
    return spans


def seed_words(template: str, coverage: float) -> int:
    """How long the runs may be by which places of ``template`` are found.

    A name that makes up enough of the template is searched by itself, as it has to
    be there in one piece.
    """
    name, size = max(end - at for at, end in naming_spans(template)), naming_spans(f"{{{re.sub('[{}]', ' ', template)}}}")[0][1]
    if name >= coverage * size:
        return min(name, NAME_SEED_WORDS)
    return SEED_WORDS if size < 20 else LONG_SEED_WORDS


def best_alignment(template: list[int], words: list[int], naming: list[tuple[int, int]]) -> float:
    """The largest share of ``template`` aligned at one place of ``words``.

    Places are where the spans ``naming`` of the template stand in ``words`` as they
    are, one soon after another. What lies before, between and after them is aligned.
    """
    (first, end), *others = naming
    best, t = 0, -1
    while best < len(template):
        try:
            t = words.index(template[first], t + 1)
        except ValueError:
            break
        if words[t : t + end - first] != template[first:end]:
            continue
        matched, at, done = end - first, t + end - first, end
        for i, k in others:
            starts = range(at, at + i - done + INSERTED + 1)
            found = next((u for u in starts if words[u : u + k - i] == template[i:k]), None)
            if found is None:
                break
            matched += k - i + aligned(words[at:found], template[done:i])
            at, done = found + k - i, k
        else:
            before, after = template[:first], template[done:]
            matched += aligned(words[max(t - len(before) * 3 // 2, 0) : t], before)
            best = max(best, matched + aligned(words[at : at + len(after) * 3 // 2], after))
    return best / len(template)


def licenses(text: str = "text", templates: dict[str, list[str]] = TEMPLATES, coverage: float = COVERAGE) -> Column:
    """A column with the licenses each text names: an array of ``license`` and ``coverage``.

    ``templates`` has the texts that tell of each license, with its name between
    braces. Whole texts are searched. A license named several times is reported
    once, at its best. NULL counts as empty; no notice gives an empty array.
    """
    names = [name for name, own in templates.items() for _ in own]
    notices, own = [notice for own in templates.values() for notice in own], {}

    @F.arrow_udf("array<struct<license: string, coverage: double>>")
    def named(texts: pa.Array) -> pa.Array:
        if not own:
            own["naming"] = [naming_spans(notice) for notice in notices]
            own["notices"] = Passages(notices, [seed_words(notice, coverage / 2) for notice in notices])
        out: list[dict[str, float]] = [{} for _ in range(len(texts))]
        for first, _, data, offsets in text_blocks(texts):
            for row, i, template, words, _ in own["notices"].shared(data, offsets, coverage / 2):
                share = best_alignment(template, words, own["naming"][i])
                if share >= coverage:
                    best = out[first + row]
                    best[names[i]] = max(share, best.get(names[i], 0))
        found = [[{"license": name, "coverage": share} for name, share in best.items()] for best in out]
        return pa.array(found, pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64())])))

    return named(null_as_empty(text))
