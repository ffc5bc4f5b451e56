"""Conversation repair against a search over all edits, on turns made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random

from layerhouse.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place int"


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The least cost and first audit of ``(initial, fault)`` turns, by trying every edit in order of cost."""
    follow = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, last = heapq.heappop(heap)
        if at == len(turns) and last in ("", "a"):
            return cost, audit
        if (at, last) in seen:
            continue
        seen.add((at, last))
        for role in "ua":
            if (last, role) in follow:
                heapq.heappush(heap, (cost + 5, audit + "I", at, role))
        if at < len(turns):
            role, fault = turns[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, last))
            if fault != "gone":
                extra = 5 if fault == "cut" else 0
                if (last, role) in follow:
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, role))
                for new in "ua":
                    if (last, new) in follow:
                        heapq.heappush(heap, (cost + extra + 1, audit + "R", at + 1, new))
    raise AssertionError


def test_automaton_finds_the_cheapest_first_edits():
    letters = {"x": ("o", "gone")} | {s: (s.lower(), "cut" if s.isupper() else "") for s in "suaoSUAO"}
    short = ["".join(s) for n in range(4) for s in itertools.product("xsuaUo", repeat=n)]
    rng = random.Random(5)
    long = ["".join(rng.choices("xsuaoSUAO", weights=(2, 1, 6, 6, 1, 1, 1, 1, 1), k=rng.randint(4, 14))) for _ in range(400)]
    automaton = conversations.SuffixAutomaton()
    for backwards in sorted(s[::-1] for s in short + long):
        assert automaton.repair(backwards) == cheapest([letters[s] for s in backwards[::-1]]), backwards


def plain(turns: list[tuple]) -> tuple:
    """Report and checksum of one conversation, by reading its turns once."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", hashlib.md5((t[2] or "").encode()).hexdigest()))
    seen, faults = set(), []
    for _, role, text in turns:
        end = (text or "").strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not end else "again" if (role, text) in seen else "" if end[-1] in ".!?" else "cut")
        seen.add((role, text))
    roles = [(role or "")[:1] for _, role, _ in turns]
    numbers = {t for t, _, _ in turns if t is not None}
    cost, audit = cheapest([(r, "gone" if f in ("blank", "again") else f) for r, f in zip(roles, faults)])
    lines, left, last = [], iter(turns), ""
    for edit in audit:
        _, role, text = (None, "", "") if edit == "I" else next(left)
        if edit == "D":
            continue
        role = role if edit == "K" else {"": "user", "s": "user", "u": "assistant", "a": "user"}[last]
        last = role[0]
        lines.append(f"{role}:{text}")
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("blank"),
            faults.count("again"), faults.count("cut"), sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)


def test_reports_and_repairs_match_a_plain_reading(spark):
    rng = random.Random(11)
    roles = ["user", "assistant", "system", "tool", "", None]
    texts = ["Hello.", "Yes?", "It stops he", " \t\n", "", None, "One\nmore! ", "é" * 3000 + "."]
    rows = [(conv, rng.choice([None, *range(12)]), rng.choices(roles, (8, 8, 2, 1, 1, 1))[0], rng.choice(texts))
            for conv in [None, *range(60)] for _ in range(rng.randint(1, 12))]
    rows += [(100, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(3000)]
    df = spark.createDataFrame([(*r, 7) for r in rows], SCHEMA).repartition(5)
    report = conversations.inspect(df)
    digests = dict(map(tuple, conversations.checksums(conversations.repair(df, report)).collect()))
    got = {r[0]: (*r[1:], digests.get(r[0])) for r in report.collect()}
    assert got == {conv: plain([r[1:] for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}


def test_no_conversations_give_no_rows(spark):
    df = spark.createDataFrame([], SCHEMA)
    report = conversations.inspect(df)
    assert report.count() == 0
    assert conversations.checksums(conversations.repair(df, report)).count() == 0
