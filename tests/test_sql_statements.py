"""Each job with a DuckDB statement of its result returns the statement's rows."""

from __future__ import annotations

import os

import duckdb
import pytest

from kelp.jobs import balances, quality, upserts, votes, words
from kelp.plans import balances as balance_sql
from kelp.plans import quality as quality_sql
from kelp.plans import recorded as recorded_sql
from kelp.plans import upserts as upsert_sql
from kelp.plans import votes as vote_sql
from kelp.plans import words as word_sql

from tests.conftest import assert_same_rows

CASES = {
    "word_count": (words.word_count, word_sql.WORD_COUNT_SQL),
    "word_count_as_of": (words.word_count_as_of, word_sql.WORD_COUNT_AS_OF_SQL),
    "word_count_by_day": (words.word_count_by_day, word_sql.WORD_COUNT_BY_DAY_SQL),
    "word_count_updates": (words.word_count_updates, word_sql.WORD_COUNT_UPDATES_SQL),
    "word_count_wire": (words.word_count_wire, word_sql.WORD_COUNT_WIRE_SQL),
    "tokenize_lines": (words.tokenize_lines, word_sql.TOKENIZE_LINES_SQL),
    "top_words": (words.top_words, word_sql.TOP_WORDS_SQL),
    "top_words_by_day": (words.top_words_by_day, word_sql.TOP_WORDS_BY_DAY_SQL),
    "distinct_word_count": (words.distinct_word_count, word_sql.DISTINCT_WORD_COUNT_SQL),
    "lower_case_text": (words.lower_case_text, word_sql.LOWER_CASE_TEXT_SQL),
    "rejected_lines": (words.rejected_lines, word_sql.REJECTED_LINES_SQL),
    "parse_votes": (votes.parse_votes, vote_sql.PARSE_VOTES_SQL),
    "rejected_votes": (votes.rejected_votes, vote_sql.REJECTED_VOTES_SQL),
    "current_user_colors": (votes.current_user_colors, vote_sql.CURRENT_USER_COLORS_SQL),
    "favorite_color_counts": (votes.favorite_color_counts, vote_sql.FAVORITE_COLOR_COUNTS_SQL),
    "favorite_color_counts_as_of": (votes.favorite_color_counts_as_of,
                                    vote_sql.FAVORITE_COLOR_COUNTS_AS_OF_SQL),
    "favorite_color_wire": (votes.favorite_color_wire, vote_sql.FAVORITE_COLOR_WIRE_SQL),
    "color_share": (votes.color_share, vote_sql.COLOR_SHARE_SQL),
    "favorite_color_changelog": (votes.favorite_color_changelog, vote_sql.FAVORITE_COLOR_CHANGELOG_SQL),
    "vote_changes_per_user": (votes.vote_changes_per_user, vote_sql.VOTE_CHANGES_PER_USER_SQL),
    "color_votes_by_day": (votes.color_votes_by_day, vote_sql.COLOR_VOTES_BY_DAY_SQL),
    "color_transitions": (votes.color_transitions, vote_sql.COLOR_TRANSITIONS_SQL),
    "keyed_count": (votes.keyed_count, vote_sql.KEYED_COUNT_SQL),
    "reconcile_user_colors": (votes.reconcile_user_colors, recorded_sql.RECONCILE_USER_COLORS_SQL),
    "latest_by_key": (upserts.latest_by_key, upsert_sql.LATEST_BY_KEY_SQL),
    "upsert_color_counts": (upserts.upsert_color_counts, upsert_sql.UPSERT_COLOR_COUNTS_SQL),
    "compact_upsert_log": (upserts.compact_upsert_log, upsert_sql.COMPACT_UPSERT_LOG_SQL),
    "next_words": (words.next_words, word_sql.NEXT_WORDS_SQL),
    "user_color_history": (upserts.user_color_history, upsert_sql.USER_COLOR_HISTORY_SQL),
    "deleted_users": (upserts.deleted_users, upsert_sql.DELETED_USERS_SQL),
    "duplicate_deliveries": (quality.duplicate_deliveries, quality_sql.DUPLICATE_DELIVERIES_SQL),
    "rejected_transactions": (balances.rejected_transactions, balance_sql.REJECTED_TRANSACTIONS_SQL),
    "key_payload_mismatch": (balances.key_payload_mismatch, balance_sql.KEY_PAYLOAD_MISMATCH_SQL),
    "name_case_variants": (balances.name_case_variants, balance_sql.NAME_CASE_VARIANTS_SQL),
    "repeated_payloads": (balances.repeated_payloads, balance_sql.REPEATED_PAYLOADS_SQL),
    "reject_summary": (quality.reject_summary, quality_sql.REJECT_SUMMARY_SQL),
}

TABLES = ("text_lines", "color_votes", "color_upserts", "bank_transactions")


def _duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _spark_rows(df):
    return [tuple(r) for r in df.collect()]


def _as_naive_utc(rows):
    import datetime as dt

    fixed = []
    for r in rows:
        fixed.append(tuple(
            v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            if isinstance(v, dt.datetime) and v.tzinfo is not None else v
            for v in r))
    return fixed


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_its_statement(spark, data_dir, name, sf):
    job, sql = CASES[name]
    tables_dir = os.path.join(data_dir, sf)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {sf} tables")
    actual = _spark_rows(job(spark, tables_dir))
    expected = _as_naive_utc(_duck(tables_dir, sql))
    assert_same_rows(actual, expected, digits=9)
