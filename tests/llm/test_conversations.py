"""Cheapest repairs against trying every edit. All chat turns are made up for the test."""

import hashlib
import random
from itertools import product

from cinereview.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
ROLES = {"u": "user", "a": "assistant"}
TEXTS = ["Yes.", "No!", "Why?", "and then", "", " \t", None, "Yes.", " "]


def follows(last, role):
    return role in {"": "su", "s": "u", "u": "a", "a": "u"}[last]


def every_repair(turns, last=""):
    """(cost, audit, lines) of every way to repair turns [(role, text, fault)], with up to two turns inserted at a time."""
    for n in range(3):
        for added in product("ua", repeat=n):
            state = last
            if not all(follows(state, role) and (state := role) for role in added):
                continue
            before = (2 * n, "I" * n, [f"{ROLES[r]}:" for r in added])
            if not turns:
                if state in ("", "a"):
                    yield before
                continue
            (role, text, fault), *rest = turns
            options = [(3, "D", [], state)]
            if fault in (None, "truncated"):
                cut = fault == "truncated"
                if role[:1] and follows(state, role[:1]):
                    options.append((cut, "K", [f"{role}:{text}"], role[:1]))
                options += [(2 + cut, "R", [f"{ROLES[r]}:{text}"], r) for r in "ua" if follows(state, r)]
            for cost, letter, lines, end in options:
                for more in every_repair(rest, end):
                    yield before[0] + cost + more[0], before[1] + letter + more[1], before[2] + lines + more[2]


def expected(turns):
    turns = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in turns), key=lambda t: (t[0] is not None, t))
    seen, judged, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in turns:
        said = text.strip(" \t\n\v\f\r")
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add((role, text))
        judged.append((role, text, fault))
        if fault:
            counts[fault] += 1
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
    cost, audit, lines = min(every_repair(judged), key=lambda r: r[:2])
    return gaps, *counts.values(), illegal, cost, audit, lines


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(11)
    rows = []
    for conv in [None, *range(250)]:
        for _ in range(rng.randint(1, 4)):
            rows.append((conv, rng.choice([None, 0, 1, 2, 5]), rng.choice(["user", "user", "assistant", "system", "tool", "", None]), rng.choice(TEXTS), "clash"))
    turns = spark.createDataFrame(rows, SCHEMA)
    audits = conversations.audited(turns)
    lines = {}
    for r in sorted(conversations.repaired(turns, audits).collect(), key=lambda r: r.turn):
        assert len(lines.setdefault(r.conv_id, [])) == r.turn
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    got = audits.collect()
    assert len(got) == 251
    for r in got:
        *facts, repair = expected([row[1:4] for row in rows if row[0] == r.conv_id])
        assert tuple(r)[1:8] == tuple(facts), r
        assert lines.get(r.conv_id, []) == repair
        assert r.repaired_sha256 == hashlib.sha256("\n".join(repair).encode()).hexdigest()
    assert conversations.audited(turns.limit(0)).count() == 0


def plain_audit(codes):
    """The cheapest audit with whole strings kept: codes are role initials of sound turns."""
    best = {"": (0, "")}

    def offer(options, end, cost, audit):
        options[end] = min(options.get(end, (cost, audit)), (cost, audit))

    for code in [*codes, None]:
        for role in "ua":
            for state in list(best):
                if follows(state, role):
                    offer(best, role, best[state][0] + 2, best[state][1] + "I")
        if code is None:
            return min(best[end] for end in ("", "a") if end in best)
        options = {}
        for state, (cost, audit) in best.items():
            offer(options, state, cost + 3, audit + "D")
            if follows(state, code):
                offer(options, code, cost, audit + "K")
            for role in "ua":
                if follows(state, role):
                    offer(options, role, cost + 2, audit + "R")
        best = options


def test_long_conversations_and_equal_hashes(monkeypatch):
    rng = random.Random(7)
    for prime, nodes in ((conversations.HASH_PRIME, 50), (3, conversations.MANY_NODES), (3, 50)):
        monkeypatch.setattr(conversations, "HASH_PRIME", prime)
        monkeypatch.setattr(conversations, "MANY_NODES", nodes)
        for codes in ("s" * 300, "ua" * 400, "".join(rng.choices("uas", k=500)), "".join(rng.choices("ua", k=500))):
            one = conversations.Conversation(1)
            for i, code in enumerate(codes):
                one.add(i, {"s": "system", **ROLES}[code], f"{i}.")
            row = one.row()
            assert (row[6], row[7]) == plain_audit(codes)
            monkeypatch.setattr(conversations, "MANY_CHARS", 20)
            again = conversations.Conversation(1)
            for i, code in enumerate(codes):
                again.add(i, {"s": "system", **ROLES}[code], f"{i}.")
            assert again.row() == row
