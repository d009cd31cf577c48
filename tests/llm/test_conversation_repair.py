"""Conversation repair against a search over all edits.  All turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from storefront.llm import conversation_repair
from storefront.llm.conversation_repair import digests, repair

SCHEMA = "conv_id long, turn long, role string, text string"


def _brute_force(rows):
    """The cheapest edits by Dijkstra's algorithm over (turns read, roles so far), as words."""
    def key(row):
        text = " " if row[1] is None else row[1]
        return row[0] is not None, row[0] or 0, " " if row[2] is None else row[2], hashlib.sha256(text.encode()).hexdigest()

    turns = [(r[0], " " if r[2] is None else r[2], " " if r[1] is None else r[1])
             for r in sorted([(t, x, r) for t, r, x in rows], key=key)]
    faults, seen = [], set()
    for _, role, text in turns:
        shown = text.strip(" \t\n\r\v\f")
        faults.append("blank" if not shown else "duplicate" if (role, text) in seen else
                      "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    prefix = re.compile(r"s?(ua)*u?")
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, result = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch(r"(s?(ua)+)?", roles):
            text = "\n".join(result)
            return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
                    hashlib.sha256(text.encode()).hexdigest())
        state = at, roles[:1] == "s", roles[-1:], audit[-2:] == "II"
        if state in done:
            continue
        done.add(state)
        steps = [] if audit[-2:] == "II" else [(2, "I", at, r, f"{r}:") for r in ("user", "assistant")]
        if at < len(turns):
            _, role, text = turns[at]
            steps.append((3, "D", at + 1, "", None))
            if faults[at] in ("", "truncated"):
                more = faults[at] == "truncated"
                steps.append((more, "K", at + 1, role, f"{role}:{text}"))
                steps += [(2 + more, "R", at + 1, r, f"{r}:{text}") for r in ("user", "assistant")]
        for price, edit, after, role, line in steps:
            # A turn without a role can't be kept.
            if (role or edit == "D") and prefix.fullmatch(roles + role[:1]):
                heapq.heappush(queue, (cost + price, audit + edit, after, roles + role[:1],
                                       result + ((line,) if line is not None else ())))


def _made_up(seed, length):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "and then", " ", "", "What? ", None, "a.b", "Good.\n"]
    turns = [(rng.choice([None, *range(length)]) if rng.random() < 0.2 else i,
              rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""]),
              rng.choice(texts) if rng.random() < 0.4 else f"Line {i}.") for i in range(length)]
    return turns + turns[:rng.randint(0, 2)]


@pytest.mark.parametrize("held", [3, 4096])
def test_equals_search_over_all_edits(spark, monkeypatch, held):
    monkeypatch.setattr(conversation_repair, "HELD_CELLS", held)
    made = {seed: _made_up(seed, 1 + seed % 9) for seed in range(150)} | {900: _made_up(900, 60)}
    rows = [(c, *t) for c, turns in made.items() for t in turns]
    random.Random(1).shuffle(rows)
    report, turns = repair(spark.createDataFrame(rows, SCHEMA).repartition(4))
    printed = {r["conv_id"]: r["sha256"] for r in digests(turns).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    got = {r["conv_id"]: (*r[1:], printed.get(r["conv_id"], empty)) for r in report.collect()}
    assert got.keys() == made.keys()
    for conversation, turns in made.items():
        assert got[conversation] == _brute_force(turns), (conversation, turns)


def test_turns_of_a_long_conversation_lie_in_many_tasks(spark):
    turns = [(1, i, ("user", "assistant")[i % 2], f"Line {i}.") for i in range(3000) if i % 500 != 7]
    report, repaired = repair(spark.createDataFrame(turns, SCHEMA))
    row = report.first()
    assert (row["gaps"], row["illegal"], row["cost"]) == (6, 6, 12)
    assert row["audit"].replace("I", "") == "K" * len(turns)
    rows = sorted(map(tuple, repaired.collect()), key=lambda r: r[1])
    assert [r[2] for r in rows] == ["user", "assistant"] * 1500
    assert [r[3] for r in rows if r[3]] == [t[3] for t in turns]


def test_odd_tables(spark):
    report, turns = repair(spark.createDataFrame([], SCHEMA))
    assert report.count() == turns.count() == digests(turns).count() == 0
    rows = spark.createDataFrame([(None, 1, "user", "Hi.", 5), (None, 2, "assistant", "Hello.", 5)],
                                 "id string, place long, role string, d string, gaps int")
    report, turns = repair(rows, key="id", turn="place", text="d")
    assert [tuple(r) for r in report.collect()] == [(None, 0, 0, 0, 0, 0, 0, "KK")]
    assert sorted(map(tuple, turns.collect())) == [(None, 0, "user", "Hi."), (None, 1, "assistant", "Hello.")]
