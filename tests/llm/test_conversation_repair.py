"""Conversation repair against trying all edits. All turns are made up for these tests."""

import hashlib
import re

import numpy as np
import pytest

from tariffscope.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, part string, row string"  # with names that the operator uses inside
SPACE = "\x20\x09\x0A\x0B\x0C\x0D"


def expected(rows):
    """Faults, cost, audit and turns of one conversation, by keeping the least (cost, audit) per state."""
    rows = [(t, r or " ", x or " ") for t, r, x in rows]
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    faults, seen = [], set()
    for _, role, text in rows:
        said = text.strip(SPACE)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else "")
        seen.add((role, text))
    after = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "", ())}

    def offer(table, state, way):
        if state not in table or way[:2] < table[state][:2]:
            table[state] = way

    def insert(table):
        for _ in range(3):
            for state, (cost, audit, turns) in list(table.items()):
                for role in set(after[state]) - {"s"}:
                    offer(table, role, (cost + 5, audit + "I", (*turns, ({"u": "user", "a": "assistant"}[role], ""))))

    for (_, role, text), fault in zip(rows, faults):
        insert(best)
        new = {}
        for state, (cost, audit, turns) in best.items():
            offer(new, state, (cost + 2, audit + "D", turns))
            if fault in ("", "truncated"):
                extra = 5 if fault else 0
                if role[:1] in after[state]:
                    offer(new, role[0], (cost + extra, audit + "K", (*turns, (role, text))))
                for name in ("user", "assistant"):
                    if name[0] in after[state]:
                        offer(new, name[0], (cost + extra + 1, audit + "R", (*turns, (name, text))))
        best = new
    insert(best)
    cost, audit, turns = min(best[s] for s in ("", "a") if s in best)
    known = [t for t, _, _ in rows if t is not None]
    gaps = max(known) - min(known) + 1 - len(set(known)) if known else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit), list(turns)


@pytest.fixture(scope="module")
def conversations():
    rng, made = np.random.default_rng(8), {}
    roles, texts = ["user", "assistant", "system", "tool", None, ""], ["Yes.", "No!", "Why?", "so", " \n", "", None, "a. ", "x\n", " "]
    for i in range(300):
        n = int(rng.integers(1, 9))
        turns = [None if rng.random() < 0.05 else int(t) for t in np.sort(rng.integers(0, 12, n))]
        made[i] = [(t, roles[rng.choice(6, p=[.4, .35, .15, .04, .03, .03])], texts[rng.integers(10)] if rng.random() < .4 else f"Text {k}.") for k, t in enumerate(turns)]
    made[900] = [(k, ["user", "assistant", "system"][rng.choice(3, p=[.5, .45, .05])], f"Text {rng.integers(900)}" + "."[:rng.integers(8)]) for k in range(1500)]
    return made


@pytest.mark.parametrize("partitions", ["8", "1"])
def test_repairs_match_trying_all_edits(spark, conversations, partitions):
    rows = [(i, *r, "clash", "clash") for i, turns in conversations.items() for r in turns]
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        found = cr.repair_conversations(spark.createDataFrame(rows, SCHEMA).coalesce(1))
        summary = {r["conv_id"]: tuple(r)[1:] for r in found.summary.collect()}
        turns, digests = found.turns.collect(), dict(map(tuple, cr.conversation_digests(found.turns).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    written = {i: [] for i in conversations}
    for r in sorted(turns, key=lambda r: (r["part"], r["place"])):
        written[r["conv_id"]].append((r["role"], r["text"]))
    for i, made in conversations.items():
        facts, wanted = expected(made)
        assert summary[i] == facts, made
        assert written[i] == wanted, made
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in wanted))
        if wanted:
            assert digests[i] == hashlib.sha256("\n".join(f"{role}:{text}" for role, text in wanted).encode()).hexdigest()
    if partitions == "8":
        assert len({r["part"] for r in turns if r["conv_id"] == 900}) > 1  # so stretches were joined up


def test_no_conversations(spark):
    found = cr.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert found.summary.count() == found.turns.count() == cr.conversation_digests(found.turns).count() == 0
