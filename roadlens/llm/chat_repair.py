"""Repairing the turn structure of chats at the least cost.

A sound chat is empty, or an optional system turn followed by pairs of a user turn
and an assistant turn. Turns can be kept, given the other role, deleted, or put in.
Where a chat stands between two of its turns, and which turn may come next, are the
nodes of a lattice; each edit is an edge with its cost. Two searches, one from each
end, go through the lattice in order of cost until they meet, and on until no other
crossing can cost as little. Of all cheapest repairs the one whose edits, written as
letters, come first in the alphabet is taken.

Chats are read as sorted streams of turns. A chat of any length passes through in
blocks, of which only the cheapest way to each state is remembered: one letter for
each edit. No chat is held whole, but each is read by one task, in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from itertools import chain, groupby, islice
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 200  # turns searched at once
KEEP, RENAME, DELETE, INSERT = "K", "R", "D", "I"
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
USER, ASSISTANT = "user", "assistant"
# What has been said so far: nothing, the system turn, a user turn, a whole pair.
EMPTY, SYSTEM, ASKED, ANSWERED = range(4)
KEPT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): ASKED, (SYSTEM, "u"): ASKED, (ASKED, "a"): ANSWERED, (ANSWERED, "u"): ASKED}
NEXT = {EMPTY: ASKED, SYSTEM: ASKED, ASKED: ANSWERED, ANSWERED: ASKED}
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

Way = tuple[float, str]  # cost, edits
NO_WAY: Way = (inf, "")


def _moves(initial: str | None, fault: str | None) -> tuple[list, list]:
    """Edits at one turn as ``(letter, cost, turns passed, state)``, by the state before and by the state after it.

    Without an initial: those after the last turn.
    """
    found = [(INSERT, INSERT_COST, 0, state, NEXT[state]) for state in NEXT]
    if initial is not None:
        found += [(DELETE, DELETE_COST, 1, state, state) for state in NEXT]
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            found += [(RENAME, RENAME_COST + extra, 1, state, NEXT[state]) for state in NEXT]
            found += [(KEEP, extra, 1, state, after) for (state, own), after in KEPT.items() if own == initial]
    forward, backward = ([[] for _ in NEXT] for _ in range(2))
    for letter, cost, passed, before, after in found:
        forward[before].append((letter, cost, passed, after))
        backward[after].append((letter, cost, passed, before))
    return forward, backward


MOVES = {(i, f): _moves(i, f) for i in ("s", "u", "a", "") for f in (None, BLANK, DUPLICATE, TRUNCATED)}
LAST = _moves(None, None)


def cheapest(turns: list[tuple[str, str | None]], source: int, target: int) -> Way:
    """The cheapest edits of ``turns`` (initial, fault) that lead from one state to another; of equals the first by alphabet."""
    n = len(turns)
    open_, done = ({(0, source): (0, "")}, {(n, target): (0, "")}), ({}, {})
    heaps = [(0, 0, source)], [(0, 0, target)]  # cost, turns passed, state
    best = NO_WAY
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best[0]:
        side = int(heaps[1][0] < heaps[0][0])
        _, passed, state = heappop(heaps[side])
        at = n - passed if side else passed
        if (at, state) in done[side]:
            continue
        cost, edits = done[side][at, state] = open_[side].pop((at, state))
        moves = LAST if passed == n else MOVES[turns[at - side]]
        for letter, price, step, other in moves[side][state]:
            node = (at - step if side else at + step, other)
            new = cost + price, letter + edits if side else edits + letter
            if met := done[1 - side].get(node):
                best = min(best, (new[0] + met[0], met[1] + new[1] if side else new[1] + met[1]))
            if node not in done[side] and new < open_[side].get(node, NO_WAY):
                open_[side][node] = new
                heappush(heaps[side], (new[0], passed + step, other))
    return best


def advance(ways: dict[int, Way], turns: list[tuple[str, str | None]], targets: tuple[int, ...]) -> dict[int, Way]:
    """The cheapest way to each target state after ``turns`` more."""
    found = {}
    for target in targets:
        if target == EMPTY:  # only if all turns go
            options = [(DELETE_COST * len(turns), DELETE * len(turns), EMPTY)] if EMPTY in ways else []
        else:
            options = [(*cheapest(turns, source, target), source) for source in ways]
        options = [(ways[source][0] + cost, ways[source][1] + edits) for cost, edits, source in options if cost < inf]
        if options:
            found[target] = min(options)
    return found


class _Chat:
    """The faults and the cheapest repair of one chat, whose turns are added in order."""

    def __init__(self):
        self.count = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
        self.first = self.last = self.role = None
        self.distinct = self.illegal = 0
        self.ways, self.block = {EMPTY: (0, "")}, []

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.distinct = turn if self.first is None else self.first, turn, self.distinct + 1
        if self.role is not None and self.role + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.role = initial
        if fault:
            self.count[fault] += 1
        if len(self.block) == BLOCK:
            self.ways, self.block = advance(self.ways, self.block, tuple(NEXT)), []
        self.block.append((initial if initial in ("s", "u", "a") else "", fault))

    def result(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        cost, edits = min(advance(self.ways, self.block, (EMPTY, ANSWERED)).values())
        return gaps, *self.count.values(), self.illegal, cost, edits


def by_chat(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """The chats in a sorted stream, each with its rows (without the first column, its id)."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for key, own in groupby(rows, key=lambda row: row[0]):
        yield key, (row[1:] for row in own)


def batched(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded length."""
    while block := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*block), schema)], schema=schema)


def _streamed(rows: DataFrame, convert: Callable[[object, Iterator[tuple]], Iterator[tuple]], fields: list[tuple[str, pa.DataType]], ddl: str) -> DataFrame:
    """``convert`` applied to each chat of ``rows``, which are sorted by their first column."""
    key = rows.columns[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([first.schema.field(0), *fields])
        chats = by_chat(chain([first], batches))
        yield from batched(((chat, *row) for chat, own in chats for row in convert(chat, own)), schema)

    return rows.mapInArrow(run, f"`{key}` {rows.schema[key].dataType.simpleString()}, {ddl}")


def _said(conversations: DataFrame) -> DataFrame:
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), text("role"), text("text"))


def fault() -> Column:
    """The first fault of a turn: ``blank``, ``duplicate`` (said before in the same role), ``truncated`` (no closing mark), or NULL."""
    before = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    closed = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    return F.when(blank, BLANK).when(before, DUPLICATE).when(~closed, TRUNCATED)


def repairs(conversations: DataFrame) -> DataFrame:
    """Per conversation its faults and its cheapest repair.

    Returns ``conv_id``, ``gaps`` (turn numbers missing between the first and the
    last), turns that are ``blank``, ``duplicate`` and ``truncated``, neighbours
    whose roles may not follow each other (``illegal``), the ``cost`` of the repair
    and its edits (``audit``): K for a turn kept, R for one that changes its role, D
    for one deleted, I for an empty one put in.

    Turns are ordered by number, those without one first, and equal numbers by role
    and text. NULL roles and texts count as empty. Rows without ``conv_id`` are one
    conversation. Other columns are ignored.
    """
    rows = _said(conversations).repartition("conv_id").withColumn("fault", fault())  # the window needs no further shuffle
    turns = rows.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault")

    def repair(_, own: Iterator[tuple]) -> Iterator[tuple]:
        chat = _Chat()
        for row in own:
            chat.add(*row)
        yield chat.result()

    names = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]
    fields = [*((name, pa.int64()) for name in names), ("audit", pa.string())]
    return _streamed(turns, repair, fields, ", ".join(f"{name} long" for name in names) + ", audit string")


def repaired_turns(conversations: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns of every repaired conversation: ``conv_id``, ``place`` from 0, ``edit``, ``role``, ``text``.

    The turns of a conversation lie in one partition, together and in order.
    """
    none = F.lit(None)
    plans = repairs.select("conv_id", F.lit(0).alias("_kind"), none.cast("long").alias("turn"), none.cast("string").alias("role"), F.col("audit").alias("text"))
    rows = plans.unionByName(_said(conversations).withColumn("_kind", F.lit(1))).repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", "_kind", "turn", "role", "text").select("conv_id", "role", "text")

    def edited(_, own: Iterator[tuple]) -> Iterator[tuple]:
        place, state = 0, EMPTY
        for edit in next(own)[1]:
            role, text = ("", "") if edit == INSERT else next(own)
            if edit == DELETE:
                continue
            if edit != KEEP:
                role = ASSISTANT if state == ASKED else USER
            state = KEPT[state, role[0]]
            yield place, edit, role, text
            place += 1

    fields = [("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]
    return _streamed(rows, edited, fields, "place long, edit string, role string, text string")


def repair_report(conversations: DataFrame, ids: DataFrame) -> DataFrame:
    """``repairs`` with ``repaired_sha256``, the digest of each repaired conversation, to compare copies of a dataset.

    The digest covers a line ``role:text`` per turn. Every ``conv_id`` of ``ids``
    gets a row, also one that has no turns left.
    """
    found = repairs(conversations)

    def digest(_, own: Iterator[tuple]) -> Iterator[tuple]:
        said = hashlib.sha256()
        for place, _, role, text in own:
            said.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield (said.hexdigest(),)

    digests = _streamed(repaired_turns(conversations, found), digest, [("repaired_sha256", pa.string())], "repaired_sha256 string")
    every = ids.select(F.col("conv_id").alias("_id")).distinct()
    for part in (found, digests):
        every = every.join(part, F.col("_id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in found.columns[1:-1]]
    nothing = F.lit(hashlib.sha256().hexdigest())
    return every.select(F.col("_id").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"))
