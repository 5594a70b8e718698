"""Text expressions for names, messages and stored-row ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_non_ascii(name: Column, replacement: str = "X") -> Column:
    """Replace every code point above U+007F with ``replacement``.

    A decomposed letter keeps its base letter (``A`` plus a combining ring gives
    ``AX``); nothing is trimmed or case-folded.
    """
    return F.regexp_replace(name, r"[^\x00-\x7F]", replacement)


def encode_message(line: Column) -> Column:
    """Encode a line plus one line feed as a JSON string literal, as the feed carries it."""
    return F.to_json(F.concat(line, F.lit("\n")).cast("variant"))


def stable_id(*cols: Column) -> Column:
    """A UUID-shaped text id derived only from the given values.

    NULL and the text 'null' give different ids; equal tuples give equal ids in
    every run, so a replayed write updates rows instead of adding copies. Pass
    time stamps as epoch numbers: their text form depends on the session time zone.
    """
    digest = F.md5(F.to_json(F.array(*[c.cast("string") for c in cols])))
    return F.concat_ws(
        "-",
        F.substring(digest, 1, 8),
        F.substring(digest, 9, 4),
        F.substring(digest, 13, 4),
        F.substring(digest, 17, 4),
        F.substring(digest, 21, 12),
    )
