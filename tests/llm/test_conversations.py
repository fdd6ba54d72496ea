"""Repair of conversations against a plain search over all edits."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

import numpy as np
import pytest

from clientele.llm import conversations as conv

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place string"
GOOD = re.compile(r"(s?(ua)+)?\Z")


def cheapest(roles, faults):
    """Least cost and first letters, trying every edit before every turn."""

    def fits(done):  # can still become a sound conversation
        return GOOD.match(done) or GOOD.match(done + "a") or GOOD.match(done + "ua")

    @cache
    def search(i, last, inserted):
        """``last`` is the state's shortest run of initials."""
        options = []
        if GOOD.match(last) and i == len(roles):
            options.append((0, "", ()))
        if inserted < 3:
            for r in "ua":
                if fits(last + r):
                    cost, letters, out = search(i, short(last + r), inserted + 1)
                    options.append((cost + 5, "I" + letters, ((None, r), *out)))
        if i < len(roles):
            cost, letters, out = search(i + 1, last, 0)
            options.append((cost + 2, "D" + letters, out))
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 if faults[i] == "truncated" else 0
                for letter, r, price in [("K", roles[i], 0), ("R", "u", 1), ("R", "a", 1)]:
                    if r and fits(last + r):
                        cost, letters, out = search(i + 1, short(last + r), 0)
                        options.append((cost + price + extra, letter + letters, ((i, r if letter == "R" else None), *out)))
        return min(options, key=lambda o: o[:2], default=(10**9, "", ()))

    def short(done):
        return done if len(done) < 3 else "ua" if done.endswith("a") else "uau"

    return search(0, "", 0)


def test_lookup_by_blocks_finds_the_cheapest_edits():
    rng, table = random.Random(2), conv.Transitions()
    names = {conv.FINE: "", conv.CUT_OFF: "truncated", conv.REPEATED: "duplicate", conv.BLANK: "blank"}
    for _ in range(1500):
        codes = [rng.choice([0, 0, 0, 1, 2, 3]) * 4 + rng.choice([0, 1, 1, 2, 2, 3]) for _ in range(rng.randint(0, 11))]
        cost, letters, _ = cheapest("".join("suax"[c % 4] for c in codes), tuple(names[c // 4] for c in codes))
        assert table.cheapest(np.array(codes, int)) == (cost, letters)


def expected(rows):
    """The whole report of one conversation, from its turns in order."""
    faults, seen = [], set()
    for _, role, text in rows:
        visible = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    roles = [role[:1] for _, role, _ in rows]
    turns = [t for t, _, _ in rows if t is not None]
    cost, letters, out = cheapest("".join(r or "x" for r in roles), tuple(faults))
    lines = []
    for i, role in out:
        name = {"u": "user", "a": "assistant", None: rows[i][1] if i is not None else ""}[role]
        lines.append(f"{name}:{rows[i][2] if i is not None else ''}")
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, letters,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_reports_match_a_plain_search(spark, partitions):
    # Made-up turns, many of them faulty.
    rng, rows, by_id = random.Random(3), [], {}
    texts = ["Hello there.", "Fine!", "cut off", "", " \n", "Why? ", "é", "Yes. ", "a.\nb?", None]
    for i in range(120):
        turns = sorted(rng.sample(range(30), rng.randint(0, 9)))
        found = [(t, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), rng.choice(texts)) for t in turns]
        found = [(None, "system", "Be kind."), *found] if i % 9 == 0 else found
        rows += [(i, *r, "extra") for r in found]
        by_id[i] = [(t, " " if role is None else role, " " if text is None else text) for t, role, text in found]
    by_id[500] = [(k, "user" if k % 2 else "assistant", f"{k}." if k % 7 else "cut") for k in range(120)]
    rows += [(500, *r, "extra") for r in by_id[500]]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x", "y")], SCHEMA).repartition(partitions)
    ids = spark.createDataFrame([(i, "x") for i in by_id] * 2, "conv_id bigint, audit string")
    found = {r["conv_id"]: tuple(r)[1:] for r in conv.repair_report(turns, ids).collect()}
    assert found == {i: expected(own) for i, own in by_id.items()}


def test_without_turns_there_is_nothing_to_repair(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert conv.repair_report(turns, turns).count() == 0
    assert conv.plan_repairs(turns).count() == 0
