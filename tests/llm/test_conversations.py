"""Conversation repair against a plain search over all edits. All chat turns here are made up."""

from __future__ import annotations

import hashlib
import random
from functools import cache

import pytest

from quern.llm import conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place int, audit string"
AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(turns):
    """Faults, cheapest cost, least audit and repaired lines of one conversation's ordered turns."""
    seen, faults = set(), []
    for role, text in turns:
        fault = ("blank" if not text.strip(" \t\n\v\f\r") else "duplicate" if (role, text) in seen
                 else "truncated" if text.rstrip(" \t\n\v\f\r")[-1] not in ".!?" else None)
        seen.add((role, text))
        faults.append(fault)

    @cache
    def best(i, state, inserted=0):
        options = [(0, "", ())] if i == len(turns) and state in ("", "a") else []
        if inserted < 4:
            for new in set(AFTER[state]) - {"s"}:
                cost, audit, lines = best(i, new, inserted + 1)
                options.append((cost + 2, "I" + audit, ({"u": "user", "a": "assistant"}[new] + ":", *lines)))
        if i < len(turns):
            role, text = turns[i]
            cost, audit, lines = best(i + 1, state)
            options.append((cost + 3, "D" + audit, lines))
            if faults[i] not in ("blank", "duplicate"):
                extra = int(faults[i] == "truncated")
                for new in AFTER[state]:
                    cost, audit, lines = best(i + 1, new)
                    if role[:1] == new:
                        options.append((cost + extra, "K" + audit, (f"{role}:{text}", *lines)))
                    elif new != "s":
                        name = {"u": "user", "a": "assistant"}[new]
                        options.append((cost + extra + 2, "R" + audit, (f"{name}:{text}", *lines)))
        return min(options, default=(10 ** 9, "", ()))

    return faults, *best(0, "")


def expected(rows):
    """``rows`` are (turn, role, text) in order."""
    turns = [(" " if r is None else r, " " if t is None else t) for _, r, t in rows]
    faults, cost, audit, lines = plain_repair(tuple(turns))
    numbers = [n for n, _, _ in rows if n is not None]
    initials = [r[:1] for r, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(seed, n):
    rng = random.Random(seed)
    texts = ["Hello.", "Why?", "cut off", "", " \n", "Yes!", "Go on. ", "No", None]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    return [(turn if rng.random() < 0.9 else turn + 1000, rng.choice(roles), f"{turn} {t}" if t and rng.random() < 0.6 else t)
            for turn, t in ((i, rng.choice(texts)) for i in range(n))]


def report(spark, convs):
    rows = [(c, n, r, t, 1, "x") for c, turns in convs.items() for n, r, t in turns]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id bigint")
    return {r[0]: tuple(r)[1:] for r in conversations.repair_report(table, ids).collect()}


def test_repairs_equal_a_plain_search(spark):
    convs = {c: sorted(made_up(c, c % 9), key=lambda r: r[0]) for c in range(120)}
    convs[None] = [(0, "user", "Who?"), (1, "assistant", "Me.")]
    convs[500] = [(None, "user", "Hm?"), (3, "assistant", "So."), (7, "user", "Bye.")]
    convs[501] = [(0, "user", "Same."), (0, "user", "Same."), (1, "assistant", "Same."), (2, "user", "Same.")]
    got = report(spark, convs)
    assert got == {c: expected(turns) for c, turns in convs.items()}


def test_a_long_conversation_is_joined_from_runs(spark, monkeypatch):
    monkeypatch.setattr(conversations, "RUN_TURNS", 7)
    monkeypatch.setattr(conversations, "LEAF", 16)
    convs = {1: sorted(made_up(5, 90), key=lambda r: r[0]), 2: [(0, "user", "Hi.")]}
    assert report(spark, convs) == {c: expected(turns) for c, turns in convs.items()}


def test_repaired_turns_alternate(spark):
    rows = [(c, *t, 1, "x") for c in range(40) for t in made_up(c, 8)]
    table = spark.createDataFrame(rows, SCHEMA)
    fixed = conversations.repaired_turns(table, conversations.repairs(table)).collect()
    roles = {}
    for row in sorted(fixed, key=lambda r: (r["conv_id"], r["turn"])):
        roles[row["conv_id"]] = roles.get(row["conv_id"], "") + row["role"][0]
    assert all(r.removeprefix("s") == "ua" * (len(r) // 2) for r in roles.values())


def test_rules_are_shared(spark):
    grammar = conversations.Grammar()
    first = grammar.reduce([b"\x03\x05" * 50, b"\x03\x05" * 3])
    rules = len(grammar.rules)
    assert grammar.reduce([b"\x03\x05" * 50])[0] == first[0] and len(grammar.rules) == rules < 10


@pytest.mark.parametrize("listed", [[], [7]])
def test_no_turns(spark, listed):
    table = spark.createDataFrame([], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in listed], "conv_id bigint")
    got = [tuple(r) for r in conversations.repair_report(table, ids).collect()]
    assert got == [(c, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest()) for c in listed]
