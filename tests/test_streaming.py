"""Streaming jobs end equal to their batch forms, however the log is cut into
micro-batches and across stops, restarts and a failure after a sink write."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from kelp import streaming as s
from kelp.plans import balances, upserts, votes, words
from kelp.sources import from_kafka_records, read_batch_log, write_log_segments
from tests.conftest import assert_same_rows
from tests.logs import make_log


def _dirs(root):
    return f"{root}/log", f"{root}/out", f"{root}/checkpoints"


def _run_in_parts(spark, log, root, start, parts=(3, 2)):
    """Publish the log in two steps (cut between seq 2 and 3 first), running
    the stream to the end after each."""
    log_dir, out_dir, cp = _dirs(root)
    first, second = log.where(F.col("seq") <= 2), log.where(F.col("seq") > 2)
    write_log_segments(first, log_dir, parts[0])
    s.run_to_end(start(spark, log_dir, out_dir, cp))
    write_log_segments(second, log_dir, parts[1])
    s.run_to_end(start(spark, log_dir, out_dir, cp))
    return out_dir


VOTES = ["Ann,Blue", "bo,green", "ann,red", "cy,RED,extra", "bo,yellow", "no comma",
         "dee, red", "cy,red", ",green", "eve,,red", None, "ann,", "İpek,Blue", "ann,blue"]


def test_stream_word_count(spark, scratch_dir):
    log = make_log(spark, ["Rain in Spain", "rain  again ", " in", "", " ", "rain,\tin", None,
                           "İ Σ ΑΣ"])
    out = _run_in_parts(spark, log, scratch_dir, s.start_word_count)
    assert_same_rows(s.read_word_counts(spark, out).collect(), words.word_count(log).collect())
    rejects = read_batch_log(spark, f"{out}/rejects").select("seq", "reason").collect()
    assert [tuple(r) for r in rejects] == [(6, "null_value")]


def test_stream_vote_counts_retract_across_batches(spark, scratch_dir):
    log = make_log(spark, VOTES, copies={2, 7, 8})
    out = _run_in_parts(spark, log, os.path.join(scratch_dir, "c"), s.start_favorite_color_counts)
    assert_same_rows(s.read_color_counts(spark, out).collect(),
                     votes.favorite_color_counts(log).collect())
    out = _run_in_parts(spark, log, os.path.join(scratch_dir, "v"), s.start_vote_log)
    assert_same_rows(s.read_vote_log(spark, out).select("seq", "user", "color").collect(),
                     votes.parse_votes(log).collect())


def test_stream_upserts(spark, scratch_dir):
    log = make_log(spark, ["red", "blue", None, "Red", "", "red", None, "teal", "blue"],
                   keys=["a", "b", "a", "c", "d", None, "e", "b", "a"], copies={3, 4})
    out = _run_in_parts(spark, log, os.path.join(scratch_dir, "c"), s.start_upsert_color_counts)
    assert_same_rows(s.read_color_counts(spark, out).collect(),
                     upserts.upsert_color_counts(log).collect())
    out = _run_in_parts(spark, log, os.path.join(scratch_dir, "l"), s.start_latest_values)
    assert_same_rows(s.read_latest_values(spark, out).collect(),
                     upserts.latest_by_key(log).collect())


def test_partitions_that_advance_unevenly_lose_nothing(spark, scratch_dir):
    """The first batch has the whole of partition 0, the second all of partition 1 and a repeat."""
    log_dir, out, cp = _dirs(scratch_dir)
    rows = [(k, k % 2, k // 2, "Ann,red", '{"name":"Ann","amount":1,"time":"2020-01-01T00:00:00Z"}') for k in range(8)]
    log = spark.createDataFrame(rows, "seq long, log_partition int, log_offset long, vote string, tx string").withColumn(
        "log_ts", F.timestamp_seconds(F.lit(0))).withColumn("key", F.lit("Ann"))
    for part in (log.where("log_partition = 0"), log.where("log_partition = 1 or seq = 6")):
        for kind in ("vote", "tx"):
            part.select("seq", "log_partition", "log_offset", "log_ts", "key", F.col(kind).alias("value")).coalesce(1).write.mode(
                "append").parquet(f"{log_dir}/{kind}")
        s.run_to_end(s.start_vote_log(spark, f"{log_dir}/vote", f"{out}/v", f"{cp}/v"))
        s.run_to_end(s.start_running_balances(spark, f"{log_dir}/tx", f"{out}/b", f"{cp}/b"))
    assert sorted(r.seq for r in s.read_vote_log(spark, f"{out}/v").collect()) == list(range(8))
    assert [(r["count"], r.balance) for r in s.read_current_balances(spark, f"{out}/b").collect()] == [(8, 8.0)]


TX = [
    '{"name":"Ann","amount":0.1,"time":"2020-01-01T00:00:10Z"}',
    '{"name":"Ann","amount":0.2,"time":"2020-01-01T00:00:05Z"}',
    '{"name":"ann","amount":"2.5","time":"2020-01-01T00:00:01.123999Z"}',
    '{"amount":9,"time":"2020-01-01T00:00:00Z"}',
    '{"name":null,"amount":9,"time":"2020-01-01T00:00:00Z"}',
    None,
    '{"name":"Bo","amount":-4,"time":"1969-12-31T00:00:00Z"}',
    '{"name":"Bo","amount":1.005,"time":"2020-01-01T00:00:00.120Z","memo":"x"}',
    '{"name":"Ann","amount":0.3,"time":"2020-01-01T00:00:00Z"}',
    '[1]',
    '{"name":"Bo","amount":-0.0,"time":"2020-01-01T00:00:00Z"}',
]


class FailOnce:
    """Raise once after the wrapped sink wrote ``batch_id`` (made-up failure)."""

    def __init__(self, sink, batch_id):
        self.sink, self.batch_id, self.failed = sink, batch_id, False

    def __call__(self, df, batch_id):
        self.sink(df, batch_id)
        if batch_id == self.batch_id and not self.failed:
            self.failed = True
            raise RuntimeError("made-up failure after a sink write")


def test_stream_balances_survive_failure_and_restart(spark, scratch_dir):
    log = make_log(spark, TX, copies={1, 7})
    log_dir, out_dir, cp = _dirs(scratch_dir)
    write_log_segments(log.where("seq <= 2"), log_dir, 2)
    s.run_to_end(s.start_running_balances(spark, log_dir, out_dir, cp))
    write_log_segments(log.where("seq > 2"), log_dir, 3)
    try:
        s.run_to_end(s.start_running_balances(spark, log_dir, out_dir, cp,
                                              sink_wrapper=lambda k: FailOnce(k, 3)))
        raised = False
    except Exception:
        raised = True
    assert raised
    s.run_to_end(s.start_running_balances(spark, log_dir, out_dir, cp))
    expected = balances.running_balances(log).collect()
    assert_same_rows(s.read_running_balances(spark, out_dir).collect(), expected)
    assert_same_rows(s.read_current_balances(spark, out_dir).collect(),
                     balances.account_balances(log).collect())
    rejects = read_batch_log(spark, f"{out_dir}/rejects").select("seq", "reason").collect()
    assert sorted(tuple(r) for r in rejects) == [(4, "bad_name"), (9, "malformed_json")]
    state = s.read_state(spark, cp, "running_balances").select(
        "key.name", "value.groupState.count").collect()
    assert sorted(tuple(r) for r in state) == [("Ann", 3), ("Bo", 3), ("ann", 1)]


def test_stream_decode_and_export(spark, scratch_dir):
    log = make_log(spark, TX, copies={0, 10})
    fixed = F.lit("2030-01-01 00:00:00").cast("timestamp")
    log_dir, out_dir, cp = _dirs(os.path.join(scratch_dir, "d"))
    write_log_segments(log, log_dir, 3)
    s.run_to_end(s.start_decoded_transactions(spark, log_dir, out_dir, cp, fallback_time=fixed))
    typed = read_batch_log(spark, f"{out_dir}/transactions").select(*balances.TX_COLUMNS)
    assert_same_rows(typed.collect(), balances.decode_transactions(log, fixed).collect())
    out = _run_in_parts(spark, log, os.path.join(scratch_dir, "e"), s.start_export_transactions)
    records = read_batch_log(spark, f"{out}/records").select("seq", "key", "value")
    assert_same_rows(records.collect(), balances.export_transactions(log).collect())


def test_restarts_keep_the_fallback_time(spark, scratch_dir):
    log = make_log(spark, ['{"name":"Ann","amount":1,"time":"soon"}'] * 5)  # made-up records without a proper time
    out = _run_in_parts(spark, log, scratch_dir, s.start_decoded_transactions, (1, 1))
    typed = read_batch_log(spark, f"{out}/transactions")
    assert typed.agg(F.count("time"), F.countDistinct("time")).first() == (5, 1)


def test_compacted_state_tables(spark, scratch_dir):
    log = make_log(spark, TX + TX[:3], copies={2})
    log_dir, out_dir, cp = _dirs(scratch_dir)
    write_log_segments(log.where("seq <= 4"), log_dir, 2)
    s.run_to_end(s.start_running_balances(spark, log_dir, out_dir, cp))
    assert s.compact_balances(spark, out_dir) is not None
    write_log_segments(log.where("seq > 4"), log_dir, 2)
    s.run_to_end(s.start_running_balances(spark, log_dir, out_dir, cp))
    assert_same_rows(s.read_current_balances(spark, out_dir).collect(),
                     balances.account_balances(log).collect())
    upto = s.compact_balances(spark, out_dir)
    assert s.compact_balances(spark, out_dir) == upto
    assert_same_rows(s.read_current_balances(spark, out_dir).collect(),
                     balances.account_balances(log).collect())

    votes_log = make_log(spark, VOTES, copies={2})
    vdirs = _dirs(os.path.join(scratch_dir, "v"))
    write_log_segments(votes_log.where("seq <= 6"), vdirs[0], 2)
    s.run_to_end(s.start_favorite_color_counts(spark, *vdirs))
    s.compact_color_counts(spark, vdirs[1])
    write_log_segments(votes_log.where("seq > 6"), vdirs[0], 2)
    s.run_to_end(s.start_favorite_color_counts(spark, *vdirs))
    assert_same_rows(s.read_color_counts(spark, vdirs[1]).collect(),
                     votes.favorite_color_counts(votes_log).collect())


def test_replayed_segment_changes_nothing(spark, scratch_dir):
    """A later segment that delivers earlier records again (copies of seqs
    already applied) adds no votes and moves no balance."""
    vlog = make_log(spark, VOTES)
    vdirs = _dirs(os.path.join(scratch_dir, "v"))
    write_log_segments(vlog, vdirs[0], 2)
    s.run_to_end(s.start_vote_log(spark, *vdirs))
    write_log_segments(vlog.where("seq <= 8"), vdirs[0], 1)  # made-up replay of earlier records
    s.run_to_end(s.start_vote_log(spark, *vdirs))
    assert_same_rows(s.read_vote_log(spark, vdirs[1]).select("seq", "user", "color").collect(),
                     votes.parse_votes(vlog).collect())

    tlog = make_log(spark, TX)
    tdirs = _dirs(os.path.join(scratch_dir, "t"))
    write_log_segments(tlog, tdirs[0], 2)
    s.run_to_end(s.start_running_balances(spark, *tdirs))
    write_log_segments(tlog.where("seq >= 6"), tdirs[0], 1)  # made-up replay of earlier records
    s.run_to_end(s.start_running_balances(spark, *tdirs))
    assert_same_rows(s.read_running_balances(spark, tdirs[1]).collect(),
                     balances.running_balances(tlog).collect())


def test_running_stream_over_topic_records_publishes_keyed_records(spark, scratch_dir):
    """A job takes any stream with the log's columns, runs until it is stopped,
    and hands on what it has written."""
    log = make_log(spark, TX)
    # made-up rows shaped like Spark's Kafka source output
    topic = log.select(F.col("key").cast("binary"), F.col("value").cast("binary"), F.lit("tx").alias("topic"),
                       F.lit(0).alias("partition"), F.col("seq").alias("offset"), F.col("log_ts").alias("timestamp"))
    topic.write.parquet(f"{scratch_dir}/topic")
    records = spark.readStream.schema(topic.schema).parquet(f"{scratch_dir}/topic")
    query, = s.start_export_transactions(
        spark, from_kafka_records(records, seq=F.col("offset")), f"{scratch_dir}/out", f"{scratch_dir}/checkpoints",
        every="1 second", publish=lambda rows: rows.write.mode("append").parquet(f"{scratch_dir}/published"))
    query.processAllAvailable()
    assert query.isActive
    read = sum(p.numInputRows for p in query.recentProgress)
    query.stop()
    assert read == log.count()  # each record is read once, for results and rejects together
    expected = balances.export_transactions(log).select("key", "value").collect()
    assert_same_rows(spark.read.parquet(f"{scratch_dir}/published").collect(), expected)
    assert read_batch_log(spark, f"{scratch_dir}/out/rejects").count() == 2


class _State:
    """Stands in for one key's state between micro-batches."""

    exists = False

    def update(self, value):
        self.get, self.exists = value, True


def test_segments_of_several_files_are_read_together(spark, scratch_dir):
    log = make_log(spark, TX * 20)
    log_dir, out_dir, cp = _dirs(scratch_dir)
    for part in (log.where("seq <= 100"), log.where("seq > 100")):
        write_log_segments(part, log_dir, 1, files=4)
        s.run_to_end(s.start_running_balances(spark, log_dir, out_dir, cp, files_per_batch=None))
    assert len(spark.read.parquet(log_dir).inputFiles()) == 8
    assert_same_rows(s.read_running_balances(spark, out_dir).collect(), balances.running_balances(log).collect())


def test_balances_and_rejects_come_from_one_reading(spark, scratch_dir):
    log = make_log(spark, [*TX, "{"])
    log_dir, out_dir, cp = _dirs(scratch_dir)
    write_log_segments(log, log_dir, 1)
    queries = s.start_running_balances(spark, log_dir, out_dir, cp)
    s.run_to_end(queries)
    assert sum(p.numInputRows for p in queries[0].recentProgress) == log.count()
    rejects = read_batch_log(spark, f"{out_dir}/rejects").select("seq", "value", "reason")
    assert_same_rows(rejects.collect(), balances.rejected_transactions(log).collect())


def test_state_has_partitions_by_cores_not_by_tables(spark, scratch_dir):
    log_dir, out_dir, cp = _dirs(scratch_dir)
    write_log_segments(make_log(spark, VOTES), log_dir, 1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        s.run_to_end(s.start_favorite_color_counts(spark, log_dir, out_dir, cp))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    kept = spark.read.format("state-metadata").load(f"{cp}/favorite_color_counts").select("numPartitions").distinct().collect()
    assert [row.numPartitions for row in kept] == [2 * spark.sparkContext.defaultParallelism]


def test_upsert_counts_keep_few_state_partitions(spark, scratch_dir):
    log_dir, out_dir, cp = _dirs(scratch_dir)
    log = make_log(spark, ["red", "blue", None], keys=["a", "b", "a"])
    write_log_segments(log, log_dir, 1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        s.run_to_end(s.start_upsert_color_counts(spark, log_dir, out_dir, cp))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(s.read_color_counts(spark, out_dir).collect(), upserts.upsert_color_counts(log).collect())
    kept = spark.read.format("state-metadata").load(f"{cp}/upsert_color_counts").agg(F.max("numPartitions")).first()[0]
    assert kept == 2 * spark.sparkContext.defaultParallelism
