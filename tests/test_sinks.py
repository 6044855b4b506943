"""The exactly-once batch sink: readers see committed batches only, a rerun
batch counts once, and the high-water drops replays."""

from __future__ import annotations

from kelp.sources import BatchLogSink, read_batch_log


def test_uncommitted_batches_are_invisible(spark, scratch_dir):
    sink = BatchLogSink(f"{scratch_dir}/out", seq_high_water=True)
    first = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "seq long, v string")
    sink(first, 0)
    # a batch folder written without its commit marker, as a crash mid-batch leaves it
    spark.createDataFrame([(9, "z")], "seq long, v string").write.parquet(sink.batch_dir(1))
    got = sorted((r.seq, r.v, r.batch) for r in read_batch_log(spark, f"{scratch_dir}/out").collect())
    assert got == [(1, "a", 0), (2, "b", 0)]
    # the rerun of batch 1 replaces the partial write; replayed seqs add nothing
    sink(spark.createDataFrame([(2, "b"), (3, "c")], "seq long, v string"), 1)
    got = sorted((r.seq, r.v, r.batch) for r in read_batch_log(spark, f"{scratch_dir}/out").collect())
    assert got == [(1, "a", 0), (2, "b", 0), (3, "c", 1)]
    # running batch 1 once more (a retry after a failure) leaves the same rows
    sink(spark.createDataFrame([(2, "b"), (3, "c")], "seq long, v string"), 1)
    got = sorted((r.seq, r.v, r.batch) for r in read_batch_log(spark, f"{scratch_dir}/out").collect())
    assert got == [(1, "a", 0), (2, "b", 0), (3, "c", 1)]


def test_kafka_records_map_onto_log_columns(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from kelp.plans import words
    from kelp.sources import LOG_COLUMNS, from_kafka_records, kafka_read_options, kafka_write_options

    # made-up rows shaped like Spark's Kafka source output
    ts = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    kafka = spark.createDataFrame(
        [(b"k", b"Rain in Spain", "lines", 0, 5, ts), (None, None, "lines", 1, 2, ts)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    log = from_kafka_records(kafka, seq=F.col("offset") * 10 + F.col("partition"))
    assert log.columns == LOG_COLUMNS
    rows = sorted(tuple(r) for r in log.select("seq", "key", "value").collect())
    assert rows == [(21, None, None), (50, "k", "Rain in Spain")]
    assert sorted(r.word for r in words.word_count(log).collect()) == ["in", "rain", "spain"]
    assert kafka_read_options("b:9092", "t")["startingOffsets"] == "earliest"
    assert kafka_write_options("b:9092", "t")["kafka.enable.idempotence"] == "true"
