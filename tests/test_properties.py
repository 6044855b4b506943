"""Property tests: random small logs (with copies, odd values and hot keys)
against sequential Python models of the rules."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kelp.plans import balances, upserts, votes, words
from tests.logs import make_log

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])

users = st.sampled_from(["ann", "Ann", "bo", "", "İpek", "pollbot"])
colors = st.sampled_from(["red", "green", "blue", "Red", "BLUE", "yellow", " red", ""])
vote_values = st.one_of(
    st.builds(lambda u, c: f"{u},{c}", users, colors),
    st.builds(lambda u, c: f"{u},{c},extra", users, colors),
    st.sampled_from([None, "ann,", ",", "no comma", "ann,,red", ""]),
)


def _python_lower_split(v):
    low = v.lower()
    if low == "":
        return [""]
    if low.rstrip(" ") == "":
        return []
    return low.rstrip(" ").split(" ")


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="aAbİΣ \t,.", max_size=12)), max_size=12))
def test_word_count_model(spark, lines):
    log = make_log(spark, lines)
    got = {r.word: r["count"] for r in words.word_count(log).collect()}
    want = {}
    for v in lines:
        if v is None:
            continue
        for t in _python_lower_split(v):
            want[t] = want.get(t, 0) + 1
    assert got == want


@SETTINGS
@given(st.lists(vote_values, max_size=16), st.sets(st.integers(0, 15), max_size=4))
def test_vote_counts_and_changelog_model(spark, values, copies):
    log = make_log(spark, values, copies=copies)
    current, count, changelog, ever = {}, {}, [], set()
    for seq, v in enumerate(values):
        if v is None or "," not in v:
            continue
        fields = v.split(",")
        if all(f == "" for f in fields[1:]):
            continue
        user, color = fields[0].lower(), fields[1].lower()
        if color not in ("red", "green", "blue"):
            continue
        ever.add(color)
        old = current.get(user)
        if old is None:
            count[color] = count.get(color, 0) + 1
            changelog.append((seq, 0, color, count[color]))
        else:
            count[old] -= 1
            changelog.append((seq, 0, old, count[old]))
            count[color] = count.get(color, 0) + 1
            changelog.append((seq, 1, color, count[color]))
        current[user] = color
    got = {r.color: r["count"] for r in votes.favorite_color_counts(log).collect()}
    assert got == {c: count.get(c, 0) for c in ever}
    rows = votes.favorite_color_changelog(log, width=3).collect()
    assert sorted((r.seq, r.step, r.color, r["count"]) for r in rows) == changelog


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]),
                          st.sampled_from(["red", "Red", "", None, "teal"])), max_size=14),
       st.sets(st.integers(0, 13), max_size=3))
def test_upsert_model(spark, records, copies):
    log = make_log(spark, [v for _, v in records], keys=[k for k, _ in records], copies=copies)
    latest, ever = {}, set()
    for seq, (k, v) in enumerate(records):
        if k is None:
            continue
        latest[k] = (v, seq)
        if v is not None:
            ever.add(v)
    want_latest = {(k, v, s) for k, (v, s) in latest.items() if v is not None}
    assert {tuple(r) for r in upserts.latest_by_key(log).collect()} == want_latest
    counts = {c: 0 for c in ever}
    for v, _ in latest.values():
        if v is not None:
            counts[v] += 1
    assert {r.color: r["count"] for r in upserts.upsert_color_counts(log).collect()} == counts


amounts = st.one_of(st.floats(-50, 50, allow_nan=False).map(lambda x: round(x, 3)),
                    st.integers(-5, 5), st.sampled_from(["2.5", "n/a", None, True]))
times = st.one_of(
    st.datetimes(dt.datetime(1969, 12, 30), dt.datetime(2020, 1, 3)).map(
        lambda t: t.strftime("%Y-%m-%dT%H:%M:%S.%fZ")),
    st.sampled_from(["yesterday", "2020-01-01", None]),
)


def _tx(name, amount, time):
    doc = {}
    if name != "<missing>":
        doc["name"] = name
    if amount != "<missing>":
        doc["amount"] = amount
    if time != "<missing>":
        doc["time"] = time
    return json.dumps(doc)


@SETTINGS
@given(st.lists(st.builds(_tx, st.sampled_from(["Ann", "ann", "Bo ", "", None, "<missing>"]),
                          amounts, times), max_size=14),
       st.sets(st.integers(0, 13), max_size=3))
def test_running_balances_model(spark, values, copies):
    from tests import bank_model as model

    fallback = dt.datetime(2030, 1, 1)
    log = make_log(spark, values, copies=copies)
    records = [({"seq": i, "value": v}, model.decode(v, fallback)) for i, v in enumerate(values)]
    rows, state = model.running(records)
    fb = F.lit(fallback).cast("timestamp")
    got = sorted(tuple(r) for r in balances.running_balances(log, fb, width=2).collect())
    assert len(got) == len(rows)
    for g, w in zip(got, sorted(rows)):
        assert g[:3] == w[:3] and abs(g[3] - w[3]) <= 1e-9 and g[4] == w[4]
    rejected = {r.seq for r in balances.rejected_transactions(log).collect()}
    assert rejected == {r["seq"] for r, d in records if d[0] not in ("accepted", "dropped")}
