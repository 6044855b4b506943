"""Histories, followers and recent activity against plain Python, on small made-up logs."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

import pytest
from kelp.plans import activity, words

LOG = "seq bigint, log_ts timestamp, key string, value string"
DAY = dt.datetime(2026, 2, 1)


def test_next_words(spark):
    r = random.Random(2)
    lines = [" ".join(r.choices(["a", "B", "c.", "", "d"], k=r.randint(0, 9))) for _ in range(200)] + [None, "", "one"]
    pairs = defaultdict(Counter)
    for line in lines:
        t = (line or "").lower().rstrip(" ").split(" ")
        for a, b in zip(t, t[1:]):
            pairs[a][b] += 1
    want = [(a, k + 1, b, n, n / c.total()) for a, c in pairs.items() for k, (b, n) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:3])]
    log = spark.createDataFrame([(s, DAY, None, v) for s, v in enumerate(lines)], LOG)
    for parts in (1, 3):
        assert sorted(map(tuple, words.next_words(log, parts=parts).collect())) == sorted(want)


def test_line_keywords(spark):
    r = random.Random(4)
    lines = [" ".join(["all", *r.choices(["a", "B", "c.", "", "d", "é", "😀"], k=r.randint(0, 9)), "z"]) for _ in range(100)] + [None, "all all"]
    tokens = [Counter(line.lower().split(" ")) if line else {} for line in lines]
    holds = Counter(w for t in tokens for w in t)
    want = []
    for seq, t in enumerate(tokens):
        score = {w: round(n * math.log(sum(map(bool, tokens)) / holds[w]), 6) for w, n in t.items()}
        want += [(seq, k + 1, w, score[w]) for k, w in enumerate(sorted(score, key=lambda w: (-score[w], w))[:5])]
    got = words.line_keywords(spark.createDataFrame([(s, DAY, None, v) for s, v in enumerate(lines)], LOG)).collect()
    assert sorted(map(tuple, got)) == want


def test_recent_activity(spark):
    r = random.Random(3)
    span = dt.timedelta(minutes=1440)
    times = [dt.datetime(1969, 12, 31, 12) + dt.timedelta(seconds=r.choice([0, 1, 59, 60, 61]) + 60 * r.randrange(4000)) for _ in range(300)]
    times += [times[0], times[0] + span, times[0] + span - dt.timedelta(microseconds=1), times[0] - span]
    rows = [(s, r.choice("ab"), t, r.randrange(-500, 5000) / 100) for s, t in enumerate(times)]
    got = {g.seq: g for g in activity.recent_activity(spark.createDataFrame(rows, "seq bigint, name string, time timestamp, amount double"), span).collect()}
    assert len(got) == len(rows)
    for seq, name, time, _ in rows:
        seen = [a for _, n, t, a in rows if n == name and time - span < t <= time]
        assert (got[seq].name, got[seq].time, got[seq].transactions) == (name, time, len(seen))
        assert got[seq].amount == pytest.approx(sum(seen), abs=1e-9)
    with pytest.raises(ValueError):
        activity.recent_activity(spark.createDataFrame([], "seq bigint, name string, time timestamp, amount double"), dt.timedelta(0))
