"""The transaction jobs agree with a sequential Python model on the test tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F
from kelp.plans import balances
from kelp.sources import read_log, table_path
from tests import bank_model as model

FALLBACK = dt.datetime(2030, 1, 1)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def _assert_rows(actual, expected):
    a = sorted(actual, key=repr)
    e = sorted(expected, key=repr)
    assert len(a) == len(e), f"{len(a)} rows != {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)), f"{x} != {y}"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark, data_dir):
    tables_dir = os.path.join(data_dir, request.param)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {request.param} tables")
    log = read_log(spark, table_path(tables_dir, "bank_transactions"))
    return log, model.load(tables_dir, FALLBACK)


def fb():
    return F.lit(FALLBACK).cast("timestamp")


def test_decode(case):
    log, records = case
    got = [tuple(r) for r in balances.decode_transactions(log, fb()).collect()]
    want = [(r["seq"], d[1], d[2], d[3], d[4]) for r, d in records if d[0] == "accepted"]
    _assert_rows(got, want)
    neg_zero = [r for r in got if r[2] == 0.0 and math.copysign(1, r[2]) < 0]
    assert len(neg_zero) == len([w for w in want if w[2] == 0.0 and math.copysign(1, w[2]) < 0])


def test_rejects(case):
    log, records = case
    got = [(r.seq, r.reason) for r in balances.rejected_transactions(log).collect()]
    want = [(r["seq"], d[0]) for r, d in records if d[0] not in ("accepted", "dropped")]
    _assert_rows(got, want)


def test_balances_and_running(case):
    log, records = case
    rows, state = model.running(records)
    _assert_rows([tuple(r) for r in balances.running_balances(log, fb(), 500).collect()], rows)
    _assert_rows([tuple(r) for r in balances.running_balances(log, fb()).collect()], rows)
    _assert_rows([tuple(r) for r in balances.account_balances(log, fb()).collect()],
                 [(n, c, b, t) for n, (c, b, t) in state.items()])
    _assert_rows([tuple(r) for r in balances.balance_fold(log, fb(), 300).collect()],
                 [(n, c, b, t) for n, (c, b, t) in state.items()])


def test_late_and_lowest(case):
    log, records = case
    stored, late, low = {}, [], {}
    bal = {}
    for r, d in records:
        if d[0] != "accepted":
            continue
        name, amount, t = d[1], d[2], d[3]
        s = stored.get(name, model.EPOCH)
        if t < s:
            late.append((r["seq"], name, t, s))
        stored[name] = max(s, t)
        b = bal.get(name, 0.0) + amount
        bal[name] = b
        if name not in low or b < low[name][0]:
            low[name] = (b, r["seq"])
    _assert_rows([tuple(x) for x in balances.late_transactions(log, fb(), 700).collect()], late)
    want = [(n, lo, ls, bal[n], lo < 0) for n, (lo, ls) in low.items()]
    _assert_rows([tuple(x) for x in balances.lowest_running_balance(log, fb(), 700).collect()], want)


def test_export_and_rounding(case):
    log, records = case
    got = {r.seq: (r.key, r.value) for r in balances.export_transactions(log, fb()).collect()}
    for r, d in records:
        if d[0] != "accepted":
            continue
        name, amount, t, ok, text = d[1], d[2], d[3], d[4], d[5]
        key, value = got[r["seq"]]
        assert key == name
        import json as _json

        doc = _json.loads(value)
        assert doc["name"] == name
        assert abs(doc["amount"] - amount) <= 0.005 + 1e-9
        if ok:
            ms = t.microsecond // 1000
            assert doc["time"] == f"{t:%Y-%m-%dT%H:%M:%S}" + (f".{ms:03d}" if ms else "") + "Z"
        else:
            assert doc["time"] == text
    assert len(got) == len([1 for _, d in records if d[0] == "accepted"])


def test_quality_reports(case):
    log, records = case
    acc = [(r, d) for r, d in records if d[0] == "accepted"]
    want = [(r["seq"], r["key"], d[1]) for r, d in acc if r["key"] != d[1]]
    _assert_rows([tuple(x) for x in balances.key_payload_mismatch(log, fb()).collect()], want)
    first, rep = {}, []
    for r, d in records:
        v = r["value"]
        if v is None:
            continue
        if v in first:
            rep.append((r["seq"], first[v], d[0] == "accepted"))
        else:
            first[v] = r["seq"]
    _assert_rows([tuple(x) for x in balances.repeated_payloads(log, fb()).collect()], rep)
    counts = {}
    for r, d in acc:
        counts[d[1]] = counts.get(d[1], 0) + 1
    folded = {}
    for n in counts:
        folded.setdefault(n.strip(" ").lower(), []).append(n)
    want = [(f, n, counts[n]) for f, ns in folded.items() if len(ns) > 1 for n in ns]
    _assert_rows([tuple(x) for x in balances.name_case_variants(log, fb()).collect()], want)


def test_daily_closing_balances(case):
    log, records = case
    by_name = {}
    for r, d in records:
        if d[0] == "accepted":
            by_name.setdefault(d[1], []).append((r["log_ts"].date(), d[2], d[3]))
    epoch = dt.datetime(1970, 1, 1)
    want = []
    for name, rows in by_name.items():
        for day in {row[0] for row in rows}:
            upto = [row for row in rows if row[0] <= day]
            latest = max(epoch.replace(tzinfo=row[2].tzinfo) if row[2].year < 1970 else row[2] for row in upto)
            want.append((name, day, len(upto), sum(row[1] for row in upto), latest))
    got = [tuple(r) for r in balances.daily_closing_balances(log, fb()).collect()]
    _assert_rows(got, want)


def _round2(x):
    from decimal import ROUND_HALF_EVEN, Decimal

    # Decimal(float) is the exact binary value, so ties are decided on it
    return float(Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))


def _instant_text(t):
    ms = t.microsecond // 1000
    return f"{t:%Y-%m-%dT%H:%M:%S}" + (f".{ms:03d}" if ms else "") + "Z"


def test_round_amounts_model(case):
    log, records = case
    got = {r.seq: (r.amount, r.rounded) for r in balances.round_amounts(log, fb()).collect()}
    want = {r["seq"]: (d[2], _round2(d[2])) for r, d in records if d[0] == "accepted"}
    assert got.keys() == want.keys()
    for seq, (a, b) in want.items():
        assert str(got[seq][0]) == str(a) and str(got[seq][1]) == str(b)


def test_normalize_times_model(case):
    import json

    log, records = case
    got = {r.seq: (r.time_text, r.time_ok, r.instant, r.printed)
           for r in balances.normalize_times(log).collect()}
    want = {}
    for r, _d in records:
        try:
            obj = json.loads(r["value"]) if r["value"] is not None else None
        except ValueError:
            continue
        if isinstance(obj, dict) and isinstance(obj.get("time"), str):
            inst = model.parse_instant(obj["time"])
            want[r["seq"]] = (obj["time"], inst is not None, inst,
                              _instant_text(inst) if inst else None)
    assert got == want


def test_activity_as_of_and_top(case):
    log, records = case
    acc = [(r, d) for r, d in records if d[0] == "accepted"]
    days = {}
    for r, d in acc:
        if not d[4]:
            continue
        day = max(d[3], model.EPOCH).date()
        n, pos, neg, net = days.get((d[1], day), (0, 0.0, 0.0, 0.0))
        a = d[2]
        days[(d[1], day)] = (n + 1, pos + (a if a > 0 else 0.0), neg + (a if a < 0 else 0.0), net + a)
    _assert_rows([tuple(x) for x in balances.account_activity_by_day(log, fb()).collect()],
                 [(k[0], k[1], *v) for k, v in days.items()])
    seqs = sorted(r["seq"] for r, _ in records)
    cut = seqs[len(seqs) // 3]
    _, state = model.running([(r, d) for r, d in records if r["seq"] <= cut])
    _assert_rows([tuple(x) for x in balances.balances_as_of(log, cut, fb()).collect()],
                 [(n, c, b, t) for n, (c, b, t) in state.items()])
    _, state = model.running(records)
    ranked = sorted(state.items(), key=lambda kv: (-kv[1][0], kv[0]))[:20]
    want = [(i + 1, n, c, b) for i, (n, (c, b, _t)) in enumerate(ranked)]
    got = [tuple(x) for x in balances.top_accounts_by_activity(log, 20, fb()).collect()]
    assert [g[:3] for g in sorted(got)] == [w[:3] for w in want]
    assert all(abs(g[3] - w[3]) <= 1e-6 for g, w in zip(sorted(got), want))
