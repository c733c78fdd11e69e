"""Repair of conversations against a search through all edits; the turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

from depotlens.llm import turn_repair

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}
SCHEMA = "conv_id bigint, turn int, role string, text string, copy string, fault int"


def _faults(rows):
    seen = set()
    for role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        yield "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))


def _search(rows):
    """The least cost, then the least audit, of all edits, with up to two inserted turns in every gap."""
    paths = {("", 0, "", ())}

    def inserted(paths):
        for _ in range(2):
            paths = paths | {
                (r, c + 5, a + "I", o + ((NAMES[r], ""),)) for s, c, a, o in paths for r in FOLLOWS[s] if r in NAMES
            }
        return paths

    paths = inserted(paths)
    for (role, text), fault in zip(rows, _faults(rows)):
        after = {(s, c + 2, a + "D", o) for s, c, a, o in paths}
        if fault in (None, "truncated"):
            extra = 5 if fault else 0
            for s, c, a, o in paths:
                if role[:1] in FOLLOWS[s] and role:
                    after.add((role[0], c + extra, a + "K", o + ((role, text),)))
                for r in set(FOLLOWS[s]) & set(NAMES):
                    after.add((r, c + extra + 1, a + "R", o + ((NAMES[r], text),)))
        paths = inserted(after)
    return min((c, a, o) for s, c, a, o in paths if s in ("", "a"))


def _expected(turns):
    rows = [(role or " " if role is None else role, " " if text is None else text) for _, role, text in turns]
    cost, audit, out = _search(rows)
    numbers = {t for t, _, _ in turns} - {None}
    faults = list(_faults(rows))
    illegal = sum(x[0][:1] + y[0][:1] not in ("su", "ua", "au") for x, y in zip(rows, rows[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, digest)


def test_repair_matches_a_search_through_all_edits(spark):
    rng = random.Random(11)
    texts = ["Yes.", "No!", "cut off", "", None, "é?\n", "\x1f", "."]
    conversations = {}
    for conv in range(400):
        turns = [
            (rng.choice([None, k, k, k, k + 1]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None, ""]),
             rng.choice(texts)) for k in range(rng.randrange(1, 6))
        ]
        conversations[None if conv == 7 else conv] = sorted(
            turns, key=lambda t: (t[0] is not None, t[0] or 0, " " if t[1] is None else t[1], " " if t[2] is None else t[2])
        )
    rows = [(c, *t, "x", 1) for c, turns in conversations.items() for t in turns]
    rng.shuffle(rows)
    got = turn_repair.summarise(turn_repair.repair(spark.createDataFrame(rows, SCHEMA))).collect()
    assert {r.conv_id: tuple(r)[1:] for r in got} == {c: _expected(t) for c, t in conversations.items()}


def test_long_conversations_settle_early():
    repair, most = turn_repair._Repair(), 0
    edits = []
    for k in range(5000):
        fault = "blank" if k % 7 == 0 else "truncated" if k % 11 == 0 else None
        repair.add(k, "user" if k % 2 else "assistant", "x", fault)
        edits += repair.settled()
        most = max(most, max(edit.depth for _, edit in repair.leaves.values()) - repair.root.depth)
    edits += repair.finish()
    assert most < 20
    assert sum(kind != "Insert" for kind, _ in edits) == 5000


def test_no_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert turn_repair.summarise(turn_repair.repair(none)).count() == 0


def test_very_long_text(spark):
    rows = [(1, 0, "user", "x" * 3_000_000 + "."), (1, 1, "assistant", "é" * 3_000_000 + ".")]
    edits = turn_repair.repair(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")).collect()
    assert [(e.edit, e.role, e.text) for e in edits] == [("Keep", r[2], r[3]) for r in rows]
