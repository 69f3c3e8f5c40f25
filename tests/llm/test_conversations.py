"""Conversation repairs against all possible edits of short made-up conversations."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from pyspark.sql import functions as F

from ledgerline.llm.conversation_repair import conversation_report

SCHEMA = "conv_id bigint, turn int, role string, text string"


def _faults(rows: list[tuple]) -> list[str | None]:
    out = []
    for k, (role, text) in enumerate(rows):
        end = text.strip(" \t\n\v\f\r")[-1:]
        out.append("blank" if not end else "duplicate" if (role, text) in rows[:k] else None if end in ".!?" else "truncated")
    return out


def _apply(edits: tuple, rows: list[tuple], faults: list) -> tuple[int, list[tuple]] | None:
    """Cost and result of some initials, or None where they do not fit."""
    cost, left, result = 0, list(zip(rows, faults)), []
    for edit in edits:
        fitting = "assistant" if result and result[-1][0][:1] == "u" else "user"
        if edit == "I":
            cost += 3
            result.append((fitting, ""))
            continue
        if not left:
            return None
        (role, text), fault = left.pop(0)
        if edit == "D":
            cost += 4
            continue
        if fault in ("blank", "duplicate"):
            return None
        cost += 3 * (edit == "R") + 3 * (fault == "truncated")
        result.append((fitting if edit == "R" else role, text))
    legal = re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in result))
    return (cost, result) if legal and not left else None


def _cheapest(rows: list[tuple]) -> tuple:
    faults, best = _faults(rows), None
    for n in range(len(rows), len(rows) + 4):
        for edits in itertools.product("DIKR", repeat=n):
            if edits.count("I") == n - len(rows) and (done := _apply(edits, rows, faults)):
                best = min(best or (99,), (done[0], "".join(edits), done[1]))
    text = "\n".join(f"{role}:{text}" for role, text in best[2])
    return best[0], best[1], hashlib.sha256(text.encode()).hexdigest()


def test_repairs_equal_a_search_of_all_edits(spark):
    rng = random.Random(8)
    # Made-up chat turns.
    talks = [[(rng.choice(["user", "assistant", "system", "user", "assistant", "tool"]), rng.choice(["Yes.", "No!", "Why?\n", "cut o", " ", "Hm. "]))
              for _ in range(rng.randint(1, 5))] for _ in range(150)]
    rows = [(i, k, *turn) for i, talk in enumerate(talks) for k, turn in enumerate(talk)]
    for block in (256, 2):  # the small one cuts even these conversations at several checkpoints
        got = {r["conv_id"]: r for r in conversation_report(spark.createDataFrame(rows, SCHEMA), least_block=block).collect()}
        assert len(got) == len(talks)
        for i, talk in enumerate(talks):
            row, faults = got[i], _faults(talk)
            assert (row["cost"], row["audit"], row["repaired_sha256"]) == _cheapest(talk), talk
            assert [row[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
            assert row["illegal"] == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))


def test_long_conversation_and_odd_rows(spark):
    # Made-up chat turns: one conversation holds nearly all rows; others have null ids, turns, roles and texts.
    long = [(1, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.") for k in range(4000) if k != 2001]
    odd = [(None, None, None, None), (None, 3, "user", "Hello."), (2, 5, "user", "Same."), (2, 5, "user", "Same."), (2, 9, "assistant", "x" * 100_000 + ".")]
    got = {r["conv_id"]: r for r in conversation_report(spark.createDataFrame(long + odd, SCHEMA)).collect()}
    assert (got[1]["gaps"], got[1]["cost"], got[1]["illegal"]) == (1, 3, 1)
    assert got[1]["audit"] == "K" * 2001 + "I" + "K" * 1998
    assert (got[None]["blank"], got[None]["gaps"], got[None]["audit"]) == (1, 0, "DKI")
    assert (got[2]["duplicate"], got[2]["gaps"], got[2]["audit"]) == (1, 3, "KDK")


def test_empty_table(spark):
    assert conversation_report(spark.createDataFrame([], SCHEMA)).select(F.count("*")).first()[0] == 0
