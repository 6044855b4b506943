"""Keyed running aggregates and folds against brute force on random logs
with hot keys, repeated rows and several seq ranges."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from kelp.operators import keyed_fold, one_per_seq


def _random_rows(seed, n=400):
    rnd = random.Random(seed)
    keys = ["hot"] * 6 + ["a", "b", "c", "", "d é"]
    rows = []
    for i in range(n):
        seq = i * 7 + rnd.randint(0, 6)
        rows.append((seq, rnd.choice(keys), round(rnd.uniform(-10, 10), 2), rnd.randint(0, 50),
                     rnd.choice(["red", "green", "blue"])))
    return rows


def test_keyed_fold_matches_sequential(spark):
    rows = _random_rows(5)
    df = spark.createDataFrame(rows, "seq long, k string, x double, t long, c string")
    init = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("s"),
                    F.lit(None).cast("string").alias("last"))

    def step(acc, r):
        return F.struct((acc["n"] + 1).alias("n"), (acc["s"] + r["x"]).alias("s"),
                        r["c"].alias("last"))

    def combine(acc, part):
        return F.struct((acc["n"] + part["n"]).alias("n"), (acc["s"] + part["s"]).alias("s"),
                        F.coalesce(part["last"], acc["last"]).alias("last"))

    got = {r.k: r.acc for r in keyed_fold(df, ["k"], ["seq"], ["x", "c"], init, step, combine,
                                          width=9).collect()}
    whole = {r.k: r.acc for r in keyed_fold(df, ["k"], ["seq"], ["x", "c"], init, step,
                                            whole_keys=True).collect()}
    want = {}
    for seq, k, x, t, c in sorted(rows):
        n, s, _ = want.get(k, (0, 0.0, None))
        want[k] = (n + 1, s + x, c)
    for k, (n, s, last) in want.items():
        for res in (got[k], whole[k]):
            assert res.n == n and abs(res.s - s) <= 1e-9 and res.last == last


def test_one_per_seq_keeps_negative_zero(spark):
    df = spark.createDataFrame([(1, -0.0), (1, -0.0), (2, 0.0)], "seq long, x double")
    got = sorted((r.seq, str(r.x)) for r in one_per_seq(df).collect())
    assert got == [(1, "-0.0"), (2, "0.0")]
