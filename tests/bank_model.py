"""A sequential Python model of the transaction rules, used to check the
Spark jobs record by record on the test tables."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

STRICT = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\Z")
EPOCH = dt.datetime(1970, 1, 1)


def parse_instant(text):
    if not isinstance(text, str) or not STRICT.match(text):
        return None
    main, _, frac = text[:-1].partition(".")
    try:
        base = dt.datetime.strptime(main, "%Y-%m-%dT%H:%M:%S")
    except ValueError:
        return None
    millis = int((frac + "000")[:3]) if frac else 0
    return base + dt.timedelta(milliseconds=millis)


def _amount(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            s = v.strip()
            return float(s) if set(s) <= set("+-.0123456789eE") else None
        except ValueError:
            return None
    return None


def decode(value, fallback):
    """(status, name, amount, time, time_ok, time_text) of one payload."""
    if value is None:
        return ("dropped",) + (None,) * 5
    try:
        obj = json.loads(value, object_pairs_hook=dict)
    except ValueError:
        return ("malformed_json",) + (None,) * 5
    if not isinstance(obj, dict):
        return ("malformed_json",) + (None,) * 5
    if "name" not in obj or obj["name"] == "":
        return ("dropped",) + (None,) * 5
    name = obj["name"]
    if name is None or isinstance(name, (dict, list)):
        return ("bad_name",) + (None,) * 5
    name_text = name if isinstance(name, str) else json.dumps(name)
    amount = _amount(obj.get("amount"))
    if amount is None:
        return ("bad_amount",) + (None,) * 5
    t = obj.get("time")
    if t is None:
        return ("missing_time",) + (None,) * 5
    inst = parse_instant(t)
    return ("accepted", name_text, amount, inst if inst else fallback, inst is not None,
            t if isinstance(t, str) else json.dumps(t))


def load(tables_dir, fallback):
    """Records in seq order, one per seq, each with its decoded fields."""
    t = pq.read_table(f"{tables_dir}/bank_transactions.parquet").to_pylist()
    seen = {}
    for r in t:
        seen.setdefault(r["seq"], r)
    out = []
    for seq in sorted(seen):
        r = seen[seq]
        out.append((r, decode(r["value"], fallback)))
    return out


def running(records):
    """Per accepted record: seq, name, count, balance, time (sequential fold)."""
    state = {}
    rows = []
    for r, d in records:
        if d[0] != "accepted":
            continue
        name, amount, time = d[1], d[2], d[3]
        c, b, t = state.get(name, (0, 0.0, EPOCH))
        c, b, t = c + 1, b + amount, max(t, time)
        state[name] = (c, b, t)
        rows.append((r["seq"], name, c, b, t))
    return rows, state
