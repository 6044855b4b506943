"""Estimates stay within their stated bounds of the exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from kelp.functions import utc_day
from kelp.operators import frequent_items
from kelp.plans import balances, votes, words
from kelp.sources import read_log, table_path


def _within(est, exact):
    return abs(est - exact) <= max(0.05 * exact, 2 if exact < 40 else 0)


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_words(spark, tables):
    log = read_log(spark, table_path(tables, "text_lines"))
    est = {r.day: r.words for r in words.approx_distinct_words(log).collect()}
    rows = words.token_rows(log).select(utc_day(F.col("log_ts")).alias("day"), "word")
    exact = {r.day: r.n for r in rows.groupBy("day").agg(F.count_distinct("word").alias("n")).collect()}
    exact[None] = rows.select("word").distinct().count()
    assert set(est) == set(exact)
    assert all(_within(est[d], exact[d]) for d in exact)


def test_distinct_voters_and_accounts(spark, tables):
    vlog = read_log(spark, table_path(tables, "color_votes"))
    est = {r.day: r.users for r in votes.approx_distinct_voters(vlog).collect()}
    acc = votes.accepted_votes(vlog).select(utc_day(F.col("log_ts")).alias("day"), "user")
    exact = {r.day: r.n for r in acc.groupBy("day").agg(F.count_distinct("user").alias("n")).collect()}
    assert set(est) == set(exact) and all(_within(est[d], exact[d]) for d in exact)

    blog = read_log(spark, table_path(tables, "bank_transactions"))
    est = {r.day: r.accounts for r in balances.approx_distinct_accounts(blog).collect()}
    tx = balances.accepted(blog, extra=("log_ts",)).select(utc_day(F.col("log_ts")).alias("day"), "name")
    exact = {r.day: r.n for r in tx.groupBy("day").agg(F.count_distinct("name").alias("n")).collect()}
    assert set(est) == set(exact) and all(_within(est[d], exact[d]) for d in exact)


@pytest.mark.parametrize("share,error", [(0.001, 0.0001), (0.01, 0.005)])
def test_frequent_words_bounds(spark, tables, share, error):
    log = read_log(spark, table_path(tables, "text_lines"))
    toks = words.token_rows(log).select("word").repartition(3)
    got = {r.word: r.estimate for r in frequent_items(toks, "word", share, error).collect()}
    exact = {r.word: r["count"] for r in words.word_count(log).collect()}
    n = sum(exact.values())
    for w, c in exact.items():
        if c >= share * n:
            assert w in got
        if c < (share - error) * n:
            assert w not in got
    for w, e in got.items():
        assert abs(e - exact[w]) <= error * n


def test_balance_quantiles_rank_bound(spark, tables):
    log = read_log(spark, table_path(tables, "bank_transactions"))
    finals = sorted(r.balance for r in balances.account_balances(log).collect())
    n = len(finals)
    for r in balances.approx_balance_quantiles(log).collect():
        target = math.ceil(r.p * n)
        ranks = [i + 1 for i, b in enumerate(finals) if b == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
