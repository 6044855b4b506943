"""Hand fixtures for each decoding and aggregation rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from kelp.plans import balances, upserts, votes, words
from tests.conftest import assert_same_rows
from tests.logs import make_log

FIXED = dt.datetime(2030, 1, 1)


def fixed_time():
    return F.lit(FIXED).cast("timestamp")


def utc(*a):
    return dt.datetime(*a)


# ---------------------------------------------------------------- text lines

def test_tokens_split_on_space_only(spark):
    log = make_log(spark, ["Rain in Spain", "rain  again ", " in", "", " ", "rain,\tin", None])
    counts = words.word_count(log)
    assert_same_rows(counts.collect(), [
        ("", 3), ("rain", 2), ("in", 2), ("spain", 1), ("again", 1), ("rain,\tin", 1)])
    toks = words.tokenize_lines(log).where("seq = 1").orderBy("pos").collect()
    assert [(r.pos, r.token) for r in toks] == [(0, "rain"), (1, ""), (2, "again")]
    assert words.rejected_lines(log).collect()[0]["reason"] == "null_value"


def test_full_case_mapping(spark):
    log = make_log(spark, ["İpek ΟΔΥΣΣΕΑΣ3 ΣΑΣ Σ", "ǅ ﬁ X"])
    low = {r.seq: r.value for r in words.lower_case_text(log).collect()}
    assert low[0] == "i̇pek οδυσσεας3 σας σ"
    assert low[1] == "ǆ ﬁ x"


def test_distinct_word_count_counts_blank_lines(spark):
    log = make_log(spark, ["a b", "   ", "", None, "b"])
    row = words.distinct_word_count(log).first()
    assert (row.words, row.tokens, row.lines) == (3, 4, 4)


def test_top_words_ties_by_code_point(spark):
    log = make_log(spark, ["b a c", "é e"])
    top = words.top_words(log, 3).collect()
    assert [(r.rank, r.word, r["count"]) for r in top] == [(1, "a", 1), (2, "b", 1), (3, "c", 1)]


def test_word_count_updates_one_row_per_token(spark):
    log = make_log(spark, ["a b a", "b", "a"])
    rows = words.word_count_updates(log, width=2).orderBy("seq", "pos").collect()
    assert [(r.seq, r.pos, r.word, r["count"]) for r in rows] == [
        (0, 0, "a", 1), (0, 1, "b", 1), (0, 2, "a", 2), (1, 0, "b", 2), (2, 0, "a", 3)]


def test_wire_value_is_eight_big_endian_bytes(spark):
    log = make_log(spark, ["x x x"])
    row = words.word_count_wire(log).first()
    assert row.key == "x" and bytes(row.value) == bytes([0, 0, 0, 0, 0, 0, 0, 3])


# --------------------------------------------------------------------- votes

VOTES = ["Ann,Blue", "bo,green", "ann,red", "cy,RED,extra", "bo,yellow", "no comma",
         "dee, red", "cy,red", ",green", "eve,,red"]


def test_vote_counts_keep_zero(spark):
    log = make_log(spark, VOTES)
    assert_same_rows(votes.favorite_color_counts(log).collect(),
                     [("blue", 0), ("green", 2), ("red", 2)])
    assert_same_rows(votes.current_user_colors(votes.parse_votes(log)).collect(),
                     [("", "green", 8), ("ann", "red", 2), ("bo", "green", 1), ("cy", "red", 7)])


def test_vote_changelog(spark):
    log = make_log(spark, VOTES, copies={2, 7})
    rows = votes.favorite_color_changelog(log, width=3).orderBy("seq", "step").collect()
    assert [(r.seq, r.step, r.color, r["count"]) for r in rows] == [
        (0, 0, "blue", 1), (1, 0, "green", 1), (2, 0, "blue", 0), (2, 1, "red", 1),
        (3, 0, "red", 2), (7, 0, "red", 1), (7, 1, "red", 2), (8, 0, "green", 2)]


def test_vote_rejects(spark):
    log = make_log(spark, [None, "ann,", "ann,,", ",", "ann,,red", "x", "ann,purple"])
    got = {(r.seq, r.reason) for r in votes.rejected_votes(log).collect()}
    assert got == {(0, "null_value"), (1, "missing_field"), (2, "missing_field"),
                   (3, "missing_field")}


def test_vote_changes_per_user(spark):
    log = make_log(spark, ["a,red", "a,red", "a,blue", "b,green", "a,red"])
    rows = votes.vote_changes_per_user(log, width=2).collect()
    assert_same_rows(rows, [("a", 4, 2, "red"), ("b", 1, 0, "green")])


# ------------------------------------------------------------------- upserts

def test_upserts_with_deletes(spark):
    log = make_log(spark, ["red", "blue", None, "Red", "", "red", None, "teal"],
                   keys=["a", "b", "a", "c", "d", None, "e", "b"], copies={3})
    assert_same_rows(upserts.latest_by_key(log).collect(),
                     [("b", "teal", 7), ("c", "Red", 3), ("d", "", 4)])
    assert_same_rows(upserts.upsert_color_counts(log).collect(),
                     [("red", 0), ("blue", 0), ("Red", 1), ("", 1), ("teal", 1)])
    assert_same_rows(upserts.deleted_users(log).collect(), [("a", 2, "red"), ("e", 6, None)])
    compacted = upserts.compact_upsert_log(log).collect()
    assert sorted((r.key, r.seq, r.value) for r in compacted) == [
        ("a", 2, None), ("b", 7, "teal"), ("c", 3, "Red"), ("d", 4, ""), ("e", 6, None)]


# -------------------------------------------------------------- transactions

TX = [
    '{"name":"Ann","amount":0.1,"time":"2020-01-01T00:00:10Z"}',
    '{"name":"Ann","amount":0.2,"time":"2020-01-01T00:00:05Z"}',
    '{"name":"ann","amount":"2.5","time":"2020-01-01T00:00:01.123999Z"}',
    '{"amount":9,"time":"2020-01-01T00:00:00Z"}',
    '{"name":"","amount":9,"time":"2020-01-01T00:00:00Z"}',
    None,
    '{"name":"Bo","amount":-4,"time":"1969-12-31T00:00:00Z"}',
    '{"name":"Bo","amount":1.005,"time":"2020-01-01T00:00:00.120Z","memo":"x"}',
]


def test_running_balance_documents(spark):
    log = make_log(spark, TX, copies={1})
    got = balances.balance_changelog_json(log, fixed_time(), width=3).collect()
    assert sorted((r.seq, r.key, r.value) for r in got) == [
        (0, "Ann", '{"count":1,"balance":0.1,"time":"2020-01-01T00:00:10Z"}'),
        (1, "Ann", '{"count":2,"balance":0.30000000000000004,"time":"2020-01-01T00:00:10Z"}'),
        (2, "ann", '{"count":1,"balance":2.5,"time":"2020-01-01T00:00:01.123Z"}'),
        (6, "Bo", '{"count":1,"balance":-4.0,"time":"1970-01-01T00:00:00Z"}'),
        (7, "Bo", '{"count":2,"balance":-2.995,"time":"2020-01-01T00:00:00.120Z"}'),
    ]
    snap = balances.account_balances(log, fixed_time()).collect()
    assert_same_rows(snap, [("Ann", 2, 0.3, utc(2020, 1, 1, 0, 0, 10)),
                            ("ann", 1, 2.5, utc(2020, 1, 1, 0, 0, 1, 123000)),
                            ("Bo", 2, -2.995, utc(2020, 1, 1, 0, 0, 0, 120000))])
    docs = balances.account_balances_json(log, fixed_time()).collect()
    assert {r.key: r.value for r in docs}["Ann"] == (
        '{"count":2,"balance":0.30000000000000004,"time":"2020-01-01T00:00:10Z"}')


BAD = [
    '{"name":', "[1]", "",
    '{"name":null,"amount":1,"time":"2020-01-01T00:00:00Z"}',
    '{"name":"Ann","time":"2020-01-01T00:00:00Z"}',
    '{"name":"Ann","amount":1}',
    '{"name":"Ann","amount":1,"time":"2020-01-01"}',
    '{"name":{"a":1},"amount":1,"time":"t"}',
    '{"name":"Ann","amount":"n/a","time":"t"}',
    '{"name":"Ann","amount":true,"time":"t"}',
    '{"name":"Ann","amount":null,"time":null}',
    '{"name":"x","name":"Cy","amount":-0.0,"time":null,"time":"2020-01-01T00:00:00.5+01:00"}',
    '{"name":42,"amount":1.5E2,"time":"2020-13-01T00:00:00Z"}',
    '{ "time": "2020-01-01T00:00:00.999999999Z", "amount": 3 , "name": "Dee " }',
]


def test_rejects_and_fallback(spark):
    log = make_log(spark, BAD)
    rejected = {(r.seq, r.reason) for r in balances.rejected_transactions(log).collect()}
    assert rejected == {(0, "malformed_json"), (1, "malformed_json"), (2, "malformed_json"),
                        (3, "bad_name"), (4, "bad_amount"), (5, "missing_time"),
                        (7, "bad_name"), (8, "bad_amount"), (9, "bad_amount"),
                        (10, "bad_amount")}
    tx = {r.seq: r for r in balances.decode_transactions(log, fixed_time()).collect()}
    assert sorted(tx) == [6, 11, 12, 13]
    assert tx[6].name == "Ann" and tx[6].time == FIXED and not tx[6].time_ok
    assert tx[11].name == "Cy" and str(tx[11].amount) == "-0.0" and not tx[11].time_ok
    assert tx[12].name == "42" and tx[12].amount == 150.0 and not tx[12].time_ok
    assert tx[13].name == "Dee " and tx[13].time_ok
    assert tx[13].time == utc(2020, 1, 1, 0, 0, 0, 999000)


def test_normalize_times(spark):
    log = make_log(spark, [
        '{"time":"1969-12-31T23:59:59.9995Z"}', '{"time":"2026-02-03"}', '{"time":5}',
        '{"time":"2020-01-01T00:00:00.000Z"}', '{"time":"yesterday"}', "[1]"])
    got = {r.seq: (r.time_ok, r.printed) for r in balances.normalize_times(log).collect()}
    assert got == {0: (True, "1969-12-31T23:59:59.999Z"), 1: (False, None),
                   3: (True, "2020-01-01T00:00:00Z"), 4: (False, None)}


def test_export_document(spark):
    df = spark.createDataFrame([("moe", 3.14159, "2020-01-01T00:00:00Z")], "n string, a double, t string")
    doc = df.select(balances.transaction_document(F.col("n"), F.col("a"), F.col("t")).alias("d")).first().d
    assert doc == '{"name":"moe","amount":3.14,"time":"2020-01-01T00:00:00Z"}'


def test_late_and_lowest(spark):
    log = make_log(spark, [
        '{"name":"a","amount":5,"time":"2020-01-02T00:00:00Z"}',
        '{"name":"a","amount":-7,"time":"2020-01-01T00:00:00Z"}',
        '{"name":"a","amount":1,"time":"2020-01-02T00:00:00Z"}',
        '{"name":"a","amount":-1,"time":"2019-01-01T00:00:00Z"}',
    ])
    late = {(r.seq, r.stored_time) for r in balances.late_transactions(log, fixed_time(), 2).collect()}
    assert late == {(1, utc(2020, 1, 2)), (3, utc(2020, 1, 2))}
    low = balances.lowest_running_balance(log, fixed_time(), 2).first()
    assert (low.lowest, low.lowest_seq, low.final, low.overdrawn) == (-2.0, 1, -2.0, True)


def test_incremental_merge_is_idempotent(spark):
    log = make_log(spark, TX)
    first = balances.balances_as_of(log, 2, fixed_time())
    merged = balances.merge_balances(first, 2, log, fixed_time())
    again = balances.merge_balances(merged, 7, log, fixed_time())
    whole = balances.account_balances(log, fixed_time()).collect()
    assert_same_rows(merged.collect(), whole)
    assert_same_rows(again.collect(), whole)


def test_fail_on_error(spark):
    import pytest

    log = make_log(spark, ['{"name":"a","amount":1,"time":"2020-01-01T00:00:00Z"}', "[1]"])
    with pytest.raises(Exception, match="rejected record seq=1"):
        balances.decode_transactions(log, fixed_time(), on_error="fail")
    ok = make_log(spark, ['{"name":"a","amount":1,"time":"2020-01-01T00:00:00Z"}'])
    assert balances.decode_transactions(ok, fixed_time(), on_error="fail").count() == 1


def test_fail_on_error_votes_and_lines(spark):
    import pytest

    with pytest.raises(Exception, match="rejected record seq=1"):
        votes.parse_votes(make_log(spark, ["a,red", "a,"]), on_error="fail")
    with pytest.raises(Exception, match="rejected record seq=0"):
        words.word_count(make_log(spark, [None, "x"]), on_error="fail")
    assert words.word_count(make_log(spark, ["x y"]), on_error="fail").count() == 2
