"""Plan checks: the batch word, color and balance jobs stay in the JVM, read
only the columns they use, and combine map-side before shuffling."""

from __future__ import annotations

import os

import pytest

from kelp.plans import balances, votes, words
from kelp.sources import read_log, table_path

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


@pytest.fixture(scope="module")
def logs(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    return {t: read_log(spark, table_path(d, t), spread=False)
            for t in ("text_lines", "color_votes", "bank_transactions")}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job,table", [
    (words.word_count, "text_lines"),
    (votes.favorite_color_counts, "color_votes"),
    (balances.account_balances, "bank_transactions"),
    (balances.running_balances, "bank_transactions"),
])
def test_no_python_in_batch_plans(logs, job, table):
    plan = _plan(job(logs[table]))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scans_read_only_used_columns(logs):
    plan = _plan(words.word_count(logs["text_lines"]))
    assert "ReadSchema: struct<value:string>" in plan
    plan = _plan(balances.account_balances(logs["bank_transactions"]))
    assert "ReadSchema: struct<seq:bigint,value:string>" in plan


def test_counts_combine_map_side(logs):
    plan = _plan(words.word_count(logs["text_lines"]))
    assert "partial_count" in plan
    plan = _plan(votes.favorite_color_counts(logs["color_votes"]))
    assert "partial_max_by" in plan and "SortAggregate" not in plan


def test_as_of_cut_reaches_the_scan(logs):
    plan = _plan(words.word_count_as_of(logs["text_lines"], 100))
    assert "PushedFilters: [IsNotNull(seq), LessThanOrEqual(seq,100)]" in plan


def test_payloads_are_parsed_once(logs):
    plan = balances.accepted(logs["bank_transactions"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
