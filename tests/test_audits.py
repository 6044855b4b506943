"""Audits of balances and recorded colors against plain Python, on small made-up logs."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from kelp.plans import audits, balances, recorded

START = dt.datetime(2026, 2, 1)
TRANSACTIONS = "seq bigint, name string, amount double, time timestamp"


@pytest.mark.parametrize("width", [5, 1 << 22])
def test_balances_as_known(spark, width):
    r = random.Random(1)
    rows = [(s, r.choice("aab"), r.randrange(-500, 900) / 100, START + dt.timedelta(hours=r.randrange(300) + s)) for s in range(200)]
    rows += [(200, "a", 1.0, dt.datetime(1969, 12, 31, 23)), (201, "a", 2.0, dt.datetime(1970, 1, 1)), (202, "once", 3.0, START)]
    got = {x.seq: x for x in audits.balances_as_known(spark.createDataFrame(rows, TRANSACTIONS), width).collect()}
    assert len(got) == len(rows)
    for seq, name, _, time in rows:
        known = [a for s, n, a, t in rows if n == name and s <= seq and t.date() <= time.date()]
        assert (got[seq].name, got[seq].day, got[seq]["count"]) == (name, time.date(), len(known))
        assert got[seq].balance == pytest.approx(sum(known), abs=1e-9)


@pytest.mark.parametrize("width", [5, 1 << 22])
def test_match_reversals(spark, width):
    r = random.Random(2)
    rows = [(s + 1, "few", float(a), START) for s, a in enumerate([5, 5, -5, 5, -5, -5, -5])]
    rows += [(s, r.choice("ab"), r.choice([1.0, 2.5, -1.0, -2.5, 0.0, -0.0, 2.501]), START) for s in range(10, 400)]
    want, open_deposits = {}, defaultdict(list)
    for seq, name, amount, _ in rows:
        if amount > 0:
            open_deposits[name, amount].append(seq)
        elif amount < 0:
            left = open_deposits[name, -amount]
            want[seq] = (name, amount, left.pop() if left else None)
    got = audits.match_reversals(spark.createDataFrame(rows, TRANSACTIONS), width).collect()
    assert {x.seq: (x.name, x.amount, x.original_seq) for x in got} == want and len(got) == len(want)
    assert [want[s][2] for s in (3, 5, 6, 7)] == [2, 4, 1, None]


def test_resend_corrections(spark):
    rows = [("a", 2.0, "p"), ("a", 2.0, "p"), ("a", 2.0, "p"), ("a", 2.0, "q"), ("b", 1.0, "r"), ("c", -1.5, "s"), ("c", -1.5, "s")]
    got = audits.resend_corrections(spark.createDataFrame(rows, "name string, amount double, payload string")).collect()
    assert sorted(map(tuple, got)) == [("a", 2, 4.0, 8.0, 4.0), ("c", 1, -1.5, -3.0, -1.5)]


@pytest.mark.parametrize("width", [3_000_000, recorded.TIME_RANGE])
def test_votes_with_recorded_color(spark, width):
    r = random.Random(3)
    votes = [(s, START + dt.timedelta(seconds=r.randrange(60)), r.choice(["ann", "bob", "", "new"]), "red") for s in range(100)]
    records = [(s, START + dt.timedelta(seconds=r.randrange(60)), r.choice(["ann", "bob", "", None, "Ann"]), r.choice(["blue", "", None])) for s in range(60)]
    votes.append((100, None, "ann", "red"))
    records.append((60, None, "ann", "blue"))
    want = []
    for seq, ts, user, color in votes:
        known = max(((s, v) for s, t, k, v in records if ts and t and k == user and t <= ts), key=lambda x: x[0], default=(None, None))
        want.append((seq, user, color, known[1], known[0]))
    got = recorded.votes_with_recorded_color(spark.createDataFrame(votes, "seq bigint, log_ts timestamp, user string, color string"),
                                             spark.createDataFrame(records + records[::7], "seq bigint, log_ts timestamp, key string, value string"), width)
    assert sorted(map(tuple, got.collect())) == want


def test_numeric_names_keep_their_spelling(spark):
    names = ["1.50", "1e3", "-0.0", "7", "12345678901234567890.10", '"1.50"', "true"]
    rows = [(s, None, START, f'{{"name":{n},"amount":1,"time":"2026-02-01T00:00:00Z","memo":"\\"name\\":1.500"}}') for s, n in enumerate(names)]
    rows.append((99, None, START, '{"name":"x","name":2.50,"amount":1,"time":"2026-02-01T00:00:00Z"}'))
    got = balances.decode_transactions(spark.createDataFrame(rows, "seq bigint, key string, log_ts timestamp, value string")).collect()
    assert {x.seq: x.name for x in got} == {s: n.strip('"') for s, n in enumerate(names)} | {99: "2.50"}
