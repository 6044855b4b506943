"""Jobs that write their tables return the same rows as the plans, and the
side tables they write (rejects, intermediate logs) hold what they should."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from kelp.jobs import balances as balance_jobs
from kelp.jobs import upserts as upsert_jobs
from kelp.jobs import votes as vote_jobs
from kelp.jobs import words as word_jobs
from kelp.plans import balances, upserts, votes, words
from kelp.sources import read_log, table_path
from tests.conftest import assert_same_rows


def _close_rows(a, b):
    a, b = sorted(map(tuple, a), key=repr), sorted(map(tuple, b), key=repr)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for p, q in zip(x, y):
            assert p == q or (isinstance(p, float) and math.isclose(p, q, rel_tol=1e-9))


def test_writing_jobs(spark, data_dir, scratch_dir):
    tables = os.path.join(data_dir, "sf0.01")

    def log(name):
        return read_log(spark, table_path(tables, name))

    out = f"{scratch_dir}/words"
    assert_same_rows(word_jobs.word_count(spark, tables, out).collect(),
                     words.word_count(log("text_lines")).collect())
    assert_same_rows(spark.read.parquet(f"{out}/rejects").collect(),
                     words.rejected_lines(log("text_lines")).collect())

    out = f"{scratch_dir}/votes"
    assert_same_rows(vote_jobs.favorite_color_counts(spark, tables, out).collect(),
                     votes.favorite_color_counts(log("color_votes")).collect())
    assert_same_rows(spark.read.parquet(f"{out}/rejects").collect(),
                     votes.rejected_votes(log("color_votes")).collect())
    written = spark.read.parquet(f"{out}/vote_log").select("seq", "user", "color")
    assert_same_rows(written.collect(), votes.parse_votes(log("color_votes")).collect())

    out = f"{scratch_dir}/balances"
    got = balance_jobs.account_balances(spark, tables, out).select("name", "count", "balance")
    want = balances.account_balances(log("bank_transactions")).select("name", "count", "balance")
    _close_rows(got.collect(), want.collect())
    assert_same_rows(spark.read.parquet(f"{out}/rejects").collect(),
                     balances.rejected_transactions(log("bank_transactions")).collect())

    out = f"{scratch_dir}/compacted"
    assert_same_rows(upsert_jobs.compact_upsert_log(spark, tables, out).collect(),
                     upserts.compact_upsert_log(log("color_upserts")).collect())

    out = f"{scratch_dir}/export"
    fixed = balance_jobs.export_transactions(spark, tables, out).where(
        ~F.col("value").contains("yesterday"))
    assert fixed.count() > 0
