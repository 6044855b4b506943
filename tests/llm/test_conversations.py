"""Conversation repair against a search of all edits, on chats made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from kelp.llm import conversations as c

SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string, place int"


def every_repair(messages):
    """(cost, audit, repaired) of all repairs with up to two insertions at each place."""
    fills = [[], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]]
    seen, options = set(), []
    for role, text in messages:
        blank = not text.strip(" \t\n\v\f\r")
        gone = blank or (role, text) in seen
        seen.add((role, text))
        extra = 0 if gone or text.rstrip(" \t\n\v\f\r")[-1] in ".!?" else 3
        options.append([(4, "D", None)] + ([] if gone else [
            (extra, "K", (role, text)), (3 + extra, "R", ("user", text)), (3 + extra, "R", ("assistant", text))]))
    for edits in product(*options):
        for fill in product(fills, repeat=len(messages) + 1):
            cost = sum(e[0] for e in edits) + 3 * sum(map(len, fill))
            audit, out = "I" * len(fill[0]), [(r, "") for r in fill[0]]
            for (_, letter, kept), more in zip(edits, fill[1:]):
                audit += letter + "I" * len(more)
                out += ([kept] if kept else []) + [(r, "") for r in more]
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or " " for r, _ in out)):
                yield cost, audit, "\n".join(f"{r}:{t}" for r, t in out)


def test_repairs_match_a_search_of_all_edits(spark):
    r = random.Random(3)
    roles, texts = ["user", "assistant", "system", "tool", ""], ["Hi.", "Why?", "and then", " \t", "", "Yes! \n"]
    chats = {k: [(r.choice(roles[: 2 + k % 4]), r.choice(texts)) for _ in range(k % 4 + (k % 20 == 0))] for k in range(60)}
    rows = [(k, 3 * t, *m, "x", 1) for k, chat in chats.items() for t, m in enumerate(chat)]
    got = {g.conv_id: g for g in c.repair_reports(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == {k for k, chat in chats.items() if chat}
    for k, g in got.items():
        cost, audit, text = min(every_repair(chats[k]))
        assert (g.cost, g.audit, g.repaired_sha256) == (cost, audit, hashlib.sha256(text.encode()).hexdigest()), chats[k]
        initials = [role[:1] for role, _ in chats[k]]
        assert g.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert g.gaps == 2 * (len(chats[k]) - 1)


def test_faults_and_odd_rows(spark):
    rows = [(1, None, "user", "Hi.", "", 0), (1, 2, None, None, "", 0), (1, 2, "user", "Hi.", "", 0), (1, 5, "assistant", "so", "", 0),
            (2, None, None, None, "", 0), (None, 1, "user", "Ok.", "", 0), (None, 2, "assistant", "Ok.", "", 0)]
    messages = spark.createDataFrame(rows, SCHEMA)
    got = {g.conv_id: g for g in c.repair_reports(messages).collect()}
    assert (got[1].gaps, got[1].blank, got[1].duplicate, got[1].truncated, got[1].illegal) == (2, 1, 1, 1, 2)
    assert (got[1].audit, got[1].cost) == ("KDDK", 11)
    assert (got[2].audit, got[2].gaps, got[2].repaired_sha256) == ("D", 0, hashlib.sha256(b"").hexdigest())
    assert got[None].audit == "KK" and got[None].repaired_sha256 == hashlib.sha256(b"user:Ok.\nassistant:Ok.").hexdigest()
    assert c.repair_reports(messages.where("false")).collect() == []


@pytest.mark.parametrize("roles", ["u", "ua", "uua", "a"])
def test_long_conversations_take_linear_time(roles):
    codes = bytes(c.ROLES[x] for x in (roles * 100_000)[:100_000])
    cost, audit = c.cheapest_edits(codes)
    assert len(audit) - audit.count("I") == 100_000
    assert cost == 3 * (audit.count("I") + audit.count("R")) + 4 * audit.count("D")
