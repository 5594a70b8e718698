"""Repairs of chats against a plain search through all edits."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import pytest
from pyspark.sql import functions as F

from roadlens.llm import chat_repair as R

SOUND = re.compile(r"(s?(ua)+)?")
TURNS = [(i, f) for i in "suax" for f in (None, R.BLANK, R.DUPLICATE, R.TRUNCATED)]


def plain(turns: list[tuple]) -> tuple[int, str]:
    """Cheapest edits by trying all, with the roles said so far as the state."""

    @cache
    def rest(i: int, last: str, inserts: int) -> tuple[float, str]:
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []

        def after(role: str) -> bool:
            return last + role in ("s", "u", "su", "ua", "au")

        for role in "ua":
            if after(role) and inserts < 3:
                cost, edits = rest(i, role, inserts + 1)
                found.append((cost + 2, "I" + edits))
        if i < len(turns):
            initial, fault = turns[i]
            cost, edits = rest(i + 1, last, 0)
            found.append((cost + 3, "D" + edits))
            if fault not in (R.BLANK, R.DUPLICATE):
                for letter, price, role in (("K", 0, initial), ("R", 2, "u"), ("R", 2, "a")):
                    if after(role):
                        cost, edits = rest(i + 1, role, 0)
                        found.append((cost + price + (fault == R.TRUNCATED), letter + edits))
        return min(found, default=(float("inf"), ""))

    return rest(0, "", 0)


def repair(turns: list[tuple]) -> tuple[int, str]:
    chat = R._Chat()
    for i, (initial, fault) in enumerate(turns):
        chat.add(i, initial, fault)
    return chat.result()[-2:]


def test_cheapest_repairs_equal_a_plain_search():
    rng = random.Random(1)
    for _ in range(3000):
        turns = rng.choices(TURNS, k=rng.randrange(1, 9), weights=[6, 1, 1, 2] * 4)
        assert repair(turns) == plain(turns), turns


def test_long_chats_in_blocks(monkeypatch):
    rng = random.Random(2)
    chats = [rng.choices(TURNS, k=60, weights=[6, 1, 1, 2] * 4) for _ in range(30)]
    whole = [repair(turns) for turns in chats]
    assert whole == [plain(turns) for turns in chats]
    for size in (1, 2, 7):
        monkeypatch.setattr(R, "BLOCK", size)
        assert [repair(turns) for turns in chats] == whole


@pytest.fixture(scope="module")
def chats(spark):
    # Made-up turns with faults of every kind.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. \n"), (1, 5, "user", "Bye"),
        (2, None, "user", "a."), (2, 3, "user", "a."), (2, 3, "user", "a."), (2, 3, "assistant", "\t "), (2, 9, "tool", "x?"),
        (3, 1, None, None), (4, 2, "assistant", "Ünd so weiter!"), (None, 1, "user", "b."), (None, 2, "assistant", "c."), (5, None, "", "　"),
        *((6, i, "user" if i % 2 else "assistant", f"{i}.") for i in range(1, 451)),
    ]
    return spark.createDataFrame([(*r, "x", 0) for r in rows], "conv_id long, turn int, role string, text string, fault string, place int").repartition(4)


def test_repaired_chats_are_sound(spark, chats):
    found = R.repairs(chats)
    rows = {r["conv_id"]: tuple(r)[1:] for r in found.collect()}
    assert rows[1] == (2, 0, 0, 1, 0, 3, "KKKD")  # as cheap as an answer put in
    assert rows[2] == (5, 1, 2, 0, 2, 11, "KDDDR")
    assert rows[3] == (0, 1, 0, 0, 0, 3, "D")
    assert rows[4] == (0, 0, 0, 0, 0, 2, "IK")
    assert rows[None] == (0, 0, 0, 0, 0, 0, "KK")
    assert rows[5] == (0, 0, 0, 1, 0, 3, "D")
    assert rows[6] == (0, 0, 0, 0, 0, 0, "K" * 450)
    turns = R.repaired_turns(chats, found).collect()
    for key, row in rows.items():
        own = sorted((r["place"], r["edit"], r["role"], r["text"]) for r in turns if r["conv_id"] == key)
        assert SOUND.fullmatch("".join(r[2][0] for r in own))
        assert "".join(r[1] for r in own) == row[-1].replace("D", "")
        assert all(r[3] == "" for r in own if r[1] == "I")


def test_report_has_a_row_for_every_chat(spark, chats):
    ids = spark.createDataFrame([(1,), (1,), (77,), (None,)], "conv_id long")
    rows = {r["conv_id"]: r for r in R.repair_report(chats, ids).collect()}
    said = "system:Be kind.\nuser:Hi!\nassistant:Hello. \n"
    assert set(rows) == {1, 77, None}
    assert rows[1]["repaired_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert tuple(rows[77])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert R.repair_report(chats.limit(0), ids.limit(0)).count() == 0
    assert R.repair_report(chats, chats).where(F.col("audit") == "").count() == 0
