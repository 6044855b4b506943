"""A rebuild switches all tables together, and only if its control totals add up."""

from __future__ import annotations

import datetime as dt

import pytest

from kelp.jobs import rebuild
from kelp.plans import words

LOG = "seq bigint, log_partition int, log_offset bigint, log_ts timestamp, key string, value string"


def write_logs(spark, folder, **values):
    """Logs made up for the test; the last record of each keyed log is delivered twice."""
    for name in (rebuild.TEXT_LINES, rebuild.COLOR_VOTES, rebuild.COLOR_UPSERTS, rebuild.BANK_TRANSACTIONS):
        rows = [(s, 0, s, dt.datetime(2026, 2, 1), k, v) for s, (k, v) in enumerate(values.get(name, []))]
        again = [] if name == rebuild.TEXT_LINES else rows[-1:]
        spark.createDataFrame(rows + again, LOG).write.parquet(f"{folder}/{name}.parquet")


def test_rebuild(spark, scratch_dir, monkeypatch):
    write_logs(
        spark, f"{scratch_dir}/a", text_lines=[(None, "a b a"), (None, None), (None, "")],
        color_votes=[(None, v) for v in ("ann,red", "bob,pink", "no comma", None, "cy,", "cy,blue")],
        color_upserts=[("ann", "red"), (None, "red"), ("bob", "blue"), ("bob", None)],
        bank_transactions=[(None, v) for v in (
            '{"name":"Ann","amount":2,"time":"2026-02-01T00:00:00Z"}', '{"name":"","amount":2,"time":"2026-02-01T00:00:00Z"}', "{", None,
            '{"name":"Ann","amount":3,"time":"2026-02-01T00:00:00Z"}')])
    write_logs(spark, f"{scratch_dir}/b", text_lines=[(None, "new"), (None, None)])
    out = f"{scratch_dir}/out"

    def table(name):
        return sorted(map(tuple, rebuild.current_table(spark, out, name).collect()), key=repr)

    want = [("bank_transactions", 6, 5, 2, 2, 1), ("color_upserts", 5, 4, 3, 1, 0), ("color_votes", 7, 6, 2, 2, 2), ("text_lines", 3, 3, 2, 0, 1)]
    for _ in range(2):  # a second run over the same logs changes nothing
        assert sorted(map(tuple, rebuild.rebuild_all_tables(spark, f"{scratch_dir}/a", out).collect())) == want
        assert table("word_count") == [("", 1), ("a", 2), ("b", 1)]
        assert table("favorite_color_counts") == [("blue", 1), ("red", 1)]
        assert table("latest_by_key") == [("ann", "red", 0)]
        assert [(r[0], r[1], r[2]) for r in table("account_balances")] == [("Ann", 2, 5.0)]

    monkeypatch.setattr(words, "rejected_lines", lambda log: log.select("seq", "value").limit(0).selectExpr("*", "'' as reason"))
    with pytest.raises(rebuild.TotalsDoNotAddUp):
        rebuild.rebuild_all_tables(spark, f"{scratch_dir}/b", out)
    assert table("word_count")[1] == ("a", 2)
    monkeypatch.undo()
    got = rebuild.rebuild_all_tables(spark, f"{scratch_dir}/b", out).collect()
    assert table("word_count") == [("new", 1)] and table("account_balances") == []
    assert ("color_votes", 0, 0, 0, 0, 0) in [tuple(r) for r in got]
