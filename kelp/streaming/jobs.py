"""Streaming jobs over keyed logs, each restartable from its checkpoint.

``log`` is a folder of log segments, read oldest first, or any streaming
DataFrame with the log's columns that delivers each partition's records in the
order of their offsets, such as a Kafka topic. A job keeps its state in the checkpoint folder it
is given, and writes through :class:`kelp.sources.BatchLogSink`, so a batch that
is run again after a failure counts once. Tables are read back with the
``read_*`` functions: the current state per key is the latest row per key across
the written batches, starting from the newest snapshot made by the ``compact_*``
functions.

Each ``start_*`` function returns the started queries. With ``every`` (such as
"10 seconds") they run until they are stopped; without it they process what is
there, which :func:`run_to_end` waits for. ``publish`` is called with each
batch's keyed records (see :func:`kelp.sources.kafka_publisher`).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from kelp.functions import instant_text, long_to_bytes, tokens
from kelp.operators import keep_where
from kelp.plans import balances, votes
from kelp.session import state_partitions
from kelp.sources import BatchLogSink, read_batch_log, read_log_stream
from kelp.sources.sinks import SplitSink, compact_batch_log, hadoop_fs, keyed_record, read_latest
from kelp.streaming import state as st

Publish = Callable[[DataFrame], None]
REJECT_COLUMNS = ["seq", "value", "reason"]
POSITION = ("log_partition", "log_offset")
VOTE_REJECTS = ("null_value", "missing_field")


def _log_rows(spark: SparkSession, log: str | DataFrame, files_per_batch: int | None) -> DataFrame:
    return read_log_stream(spark, log, files_per_batch) if isinstance(log, str) else log


def _start(df: DataFrame, name: str, sink, checkpoint_dir: str, mode: str = "append",
           every: str | None = None) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with state_partitions(df.sparkSession):
        return (
            df.writeStream.queryName(name).outputMode(mode).foreachBatch(sink)
            .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{name}")
            .trigger(**trigger).start()
        )


def _keyed(publish: Publish | None, key: Column, value: Column) -> Publish | None:
    """Have ``publish`` get a batch's rows as keyed records."""
    return publish and (lambda rows: publish(rows.select(*keyed_record(key, value))))


def _once(folder: str, publish: Publish | None = None) -> BatchLogSink:
    """A sink that drops repeated deliveries by their POSITION, which it also writes."""
    return BatchLogSink(folder, seq_high_water=True, partition_col=POSITION[0], seq_col=POSITION[1], publish=publish)


def _start_split(rows: DataFrame, columns: list[str], name: str, out_dir: str, checkpoint_dir: str,
                 folder: str, every: str | None, dedupe: bool = True, publish: Publish | None = None,
                 sink_wrapper=None) -> StreamingQuery:
    """One append-mode query writing to two folders of ``out_dir``: the rows whose
    ``_kind`` is "result" (their ``columns``) and those whose ``_kind`` is "reject"."""
    sink = SplitSink("_kind", {
        "result": ([*columns, *POSITION], _once(f"{out_dir}/{folder}", publish)) if dedupe else (
            columns, BatchLogSink(f"{out_dir}/{folder}", publish=publish)),
        "reject": ([*REJECT_COLUMNS, *POSITION], _once(f"{out_dir}/rejects")),
    })
    return _start(rows, name, sink_wrapper(sink) if sink_wrapper else sink, checkpoint_dir, every=every)


def _kinds(decoded: DataFrame, reasons: tuple[str, ...], columns: list[str]) -> DataFrame:
    """Accepted and rejected records in one projection, so each is read and decoded once."""
    status = F.col("status")
    kind = F.when(status == "accepted", "result").when(status.isin(*reasons), "reject")
    return keep_where(decoded.withColumns({"_kind": kind, "reason": status}), F.col("_kind").isNotNull(),
                      list(dict.fromkeys([*columns, *REJECT_COLUMNS, *POSITION, "_kind"])))


def read_state(spark: SparkSession, checkpoint_dir: str, query: str) -> DataFrame:
    """Inspect a streaming query's state (keys and values per state-store
    partition) from its checkpoint, read as a batch table. State that is kept by
    buckets of keys comes as one row per key, like other state."""
    state = spark.read.format("statestore").load(f"{checkpoint_dir.rstrip('/')}/{query}")
    if "bucket" not in state.schema["key"].dataType.names:
        return state
    key, *values = state.schema["value"].dataType["groupState"].dataType.names
    one = state.select("partition_id", F.explode(F.arrays_zip(*(F.col(f"value.groupState.{c}").alias(c) for c in (key, *values)))).alias("one"))
    return one.select(F.struct(f"one.{key}").alias("key"), F.struct(F.struct(*(f"one.{c}" for c in values)).alias("groupState")).alias("value"),
                      "partition_id")


def _by_bucket(rows: DataFrame, key: str | Column) -> GroupedData:
    """``rows`` grouped for the functions of :mod:`kelp.streaming.state`."""
    return rows.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(st.BUCKETS))).groupBy("bucket")


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait until every query has processed all available input and stopped;
    then raise the first failure, if any."""
    errors = []
    for q in queries:
        try:
            q.awaitTermination()
        except Exception as err:  # collected so that the other queries finish too
            errors.append(err)
            continue
        if q.exception() is not None:
            errors.append(q.exception())
    if errors:
        raise errors[0]


# --------------------------------------------------------------- word counts

def start_word_count(spark: SparkSession, log: str | DataFrame, out_dir: str, checkpoint_dir: str,
                     files_per_batch: int | None = 1, every: str | None = None,
                     publish: Publish | None = None) -> list[StreamingQuery]:
    """Word counts kept in state; each micro-batch publishes the counts of the
    words it touched (the changelog, merged per batch). Null values go to a
    rejects log. Published records hold the count as 8 bytes."""
    lines = _log_rows(spark, log, files_per_batch)
    counts = (
        lines.select(F.explode(tokens(F.col("value"))).alias("word"))
        .groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    )
    rejects = lines.where(F.col("value").isNull()).select(
        "seq", "value", F.lit("null_value").alias("reason"), *POSITION)
    return [
        _start(counts, "word_count", BatchLogSink(f"{out_dir}/counts", publish=_keyed(
            publish, F.col("word"), long_to_bytes(F.col("count")))), checkpoint_dir, "update", every),
        _start(rejects, "word_count_rejects", _once(f"{out_dir}/rejects"),
               checkpoint_dir, every=every),
    ]


def read_word_count_changelog(spark: SparkSession, out_dir: str) -> DataFrame:
    """Published count updates: ``batch``, ``word``, ``count``."""
    return read_batch_log(spark, f"{out_dir}/counts", "word STRING, count BIGINT").select(
        "batch", "word", "count")


_WORD_COUNTS = ("word STRING, count BIGINT", ["word"], ["batch"])


def read_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current counts table: latest published count per word."""
    schema, keys, order = _WORD_COUNTS
    return read_latest(spark, f"{out_dir}/counts", schema, keys, order).select("word", "count")


def compact_word_counts(spark: SparkSession, out_dir: str) -> int | None:
    """Fold the published count updates into a snapshot (see
    :func:`kelp.sources.sinks.compact_batch_log`)."""
    return compact_batch_log(spark, f"{out_dir}/counts", *_WORD_COUNTS)


# --------------------------------------------------------------------- votes

def _decoded_votes(spark: SparkSession, log: str | DataFrame, files_per_batch: int | None) -> DataFrame:
    return votes.decode_votes(_log_rows(spark, log, files_per_batch).select("seq", "value", *POSITION))


def start_vote_log(spark: SparkSession, log: str | DataFrame, out_dir: str, checkpoint_dir: str,
                   files_per_batch: int | None = 1, every: str | None = None) -> list[StreamingQuery]:
    """Append accepted votes, keyed by user and carrying ``seq``, to an
    intermediate log; rejects to a rejects log. Copies add nothing."""
    columns = ["seq", "key", "user", "color"]
    decoded = _decoded_votes(spark, log, files_per_batch).withColumn("key", F.col("user"))
    return [_start_split(_kinds(decoded, VOTE_REJECTS, columns), columns, "vote_log", out_dir, checkpoint_dir,
                         "vote_log", every)]


def read_vote_log(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batch_log(spark, f"{out_dir}/vote_log",
                          "seq BIGINT, key STRING, user STRING, color STRING")


def _group_counts(moves_by_key: DataFrame) -> DataFrame:
    moves = _by_bucket(moves_by_key, "key").applyInPandasWithState(
        st.group_moves, st.GROUP_MOVES, st.GROUP_STATE, "append", GroupStateTimeout.NoTimeout)
    return moves.groupBy(F.col("grp").alias("color")).agg(F.sum("delta").alias("count"))


def start_favorite_color_counts(spark: SparkSession, log: str | DataFrame, out_dir: str,
                                checkpoint_dir: str, files_per_batch: int | None = 1,
                                every: str | None = None, publish: Publish | None = None
                                ) -> list[StreamingQuery]:
    """Users per color kept current: each user's color is state, a new vote
    retracts the old color and adds the new one, and each micro-batch
    publishes the touched colors' counts (0 included). Rejects go to a
    rejects log. Published records hold the count as 8 bytes."""
    decoded = _decoded_votes(spark, log, files_per_batch)
    rejected = decoded.where(F.col("status").isin(*VOTE_REJECTS)).select("seq", "value", F.col("status").alias("reason"), *POSITION)
    counts = _group_counts(decoded.where(F.col("status") == "accepted").select("seq", F.col("user").alias("key"),
                                           F.col("color").alias("grp")))
    return [
        _start(counts, "favorite_color_counts", BatchLogSink(f"{out_dir}/counts", publish=_keyed(
            publish, F.col("color"), long_to_bytes(F.col("count")))), checkpoint_dir, "update", every),
        _start(rejected, "favorite_color_rejects",
               _once(f"{out_dir}/rejects"), checkpoint_dir, every=every),
    ]


_COLOR_COUNTS = ("color STRING, count BIGINT", ["color"], ["batch"])


def read_color_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current counts table: latest published count per color."""
    schema, keys, order = _COLOR_COUNTS
    latest = read_latest(spark, f"{out_dir}/counts", schema, keys, order)
    return latest.select("color", F.col("count").cast("bigint").alias("count"))


def compact_color_counts(spark: SparkSession, out_dir: str) -> int | None:
    """Fold the published color count updates into a snapshot."""
    return compact_batch_log(spark, f"{out_dir}/counts", *_COLOR_COUNTS)


# ------------------------------------------------------------------- upserts

def start_upsert_color_counts(spark: SparkSession, log: str | DataFrame, out_dir: str,
                              checkpoint_dir: str, files_per_batch: int | None = 1,
                              every: str | None = None) -> list[StreamingQuery]:
    """Keys per current value over an upsert log, with changes and deletes
    retracting the old value."""
    raw = _log_rows(spark, log, files_per_batch)
    rows = raw.where(F.col("key").isNotNull()).select("seq", "key", F.col("value").alias("grp"))
    return [_start(_group_counts(rows), "upsert_color_counts", BatchLogSink(f"{out_dir}/counts"),
                   checkpoint_dir, "update", every)]


def start_latest_values(spark: SparkSession, log: str | DataFrame, out_dir: str, checkpoint_dir: str,
                        files_per_batch: int | None = 1, every: str | None = None) -> list[StreamingQuery]:
    """A current-state table of an upsert log: each micro-batch publishes the
    latest value of every key it holds (null when deleted)."""
    rows = _log_rows(spark, log, files_per_batch).where(F.col("key").isNotNull())
    latest = rows.groupBy("key").agg(F.max_by(F.struct("value"), "seq").alias("last"), F.max("seq").alias("seq"))
    return [_start(latest.select("key", F.col("last.value").alias("val"), "seq"), "latest_values",
                   BatchLogSink(f"{out_dir}/changes"), checkpoint_dir, "update", every)]


_LATEST_VALUES = ("key STRING, val STRING, seq BIGINT", ["key"], ["seq"])


def read_latest_values(spark: SparkSession, out_dir: str) -> DataFrame:
    """``user``, ``color``, ``seq`` of every key with a current value."""
    schema, keys, order = _LATEST_VALUES
    latest = read_latest(spark, f"{out_dir}/changes", schema, keys, order)
    return latest.where(F.col("val").isNotNull()).select(
        F.col("key").alias("user"), F.col("val").alias("color"), "seq")


def compact_latest_values(spark: SparkSession, out_dir: str) -> int | None:
    """Fold the published changes into a snapshot (deletes kept as nulls)."""
    return compact_batch_log(spark, f"{out_dir}/changes", *_LATEST_VALUES)


# -------------------------------------------------------------- transactions

def _first_start(spark: SparkSession, checkpoint_dir: str) -> Column:
    """When the job with this checkpoint folder first started. The time is kept
    there, so records without a time get the same one after every restart."""
    path = f"{checkpoint_dir.rstrip('/')}/first_start"
    fs, kept = hadoop_fs(spark, path)
    if not fs.exists(kept):
        _, new = hadoop_fs(spark, f"{path}-{uuid.uuid4().hex}")
        now = spark.range(1).select(F.unix_millis(balances.job_start())).first()[0]
        stream = fs.create(new, False)
        stream.writeLong(now)
        stream.close()
        fs.rename(new, kept)
    stream = fs.open(kept)
    try:
        return F.timestamp_millis(F.lit(stream.readLong()))
    finally:
        stream.close()


def _decoded_transactions(spark: SparkSession, log: str | DataFrame, checkpoint_dir: str,
                          files_per_batch: int | None, fallback_time: Column | None) -> DataFrame:
    return balances.decode(_log_rows(spark, log, files_per_batch),
                           _first_start(spark, checkpoint_dir) if fallback_time is None else fallback_time, POSITION)


def start_running_balances(spark: SparkSession, log: str | DataFrame, out_dir: str, checkpoint_dir: str,
                           files_per_batch: int | None = 1, sink_wrapper=None,
                           fallback_time: Column | None = None, every: str | None = None,
                           publish: Publish | None = None) -> list[StreamingQuery]:
    """One balance update per accepted transaction, from per-account state
    (count, balance, latest time, last applied offsets). Late transactions
    always count (no watermark). Rejects go to a rejects log. Published records
    hold the balance as a JSON document.

    ``sink_wrapper`` optionally wraps the updates sink (for example to observe
    or interrupt batches)."""
    decoded = _decoded_transactions(spark, log, checkpoint_dir, files_per_batch, fallback_time)
    records = _kinds(decoded, balances.REJECT_REASONS, balances.TX_COLUMNS)
    accepted = F.col("_kind") == "result"
    # What a record doesn't need stays null, as texts are costly to pass to Python.
    records = records.select("seq", *POSITION, F.when(accepted, F.col("name")).alias("name"), "amount", F.unix_micros("time").alias("time_us"),
                             F.when(~accepted, F.col("value")).alias("value"), F.when(~accepted, F.col("reason")).alias("reason"))
    rows = _by_bucket(records, F.coalesce("name", F.col("seq").cast("string"))).applyInPandasWithState(
        st.updates_and_rejects, f"{st.BALANCE_UPDATES}, {st.REJECTS}", st.BALANCE_STATE, "append", GroupStateTimeout.NoTimeout)
    rows = rows.withColumn("_kind", F.when(F.col("name").isNull(), "reject").otherwise("result"))
    columns = [column.split()[0] for column in st.BALANCE_UPDATES.split(", ")]
    document = balances.balance_document(F.col("count"), F.col("balance"), F.timestamp_micros("time_us"))
    return [_start_split(rows, columns, "running_balances", out_dir, checkpoint_dir, "updates", every,
                         dedupe=False, publish=_keyed(publish, F.col("name"), document), sink_wrapper=sink_wrapper)]


def read_running_balances(spark: SparkSession, out_dir: str) -> DataFrame:
    """Published updates: ``seq``, ``name``, ``count``, ``balance``, ``time``."""
    log = read_batch_log(spark, f"{out_dir}/updates", st.BALANCE_UPDATES.replace("long", "BIGINT"))
    return log.select("seq", "name", "count", "balance",
                      F.timestamp_micros("time_us").alias("time"))


_BALANCES = (st.BALANCE_UPDATES.replace("long", "BIGINT"), ["name"], ["count"])


def read_current_balances(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current-state table readable by name: each account's latest update."""
    schema, keys, order = _BALANCES
    latest = read_latest(spark, f"{out_dir}/updates", schema, keys, order)
    return latest.select("name", "count", "balance", F.timestamp_micros("time_us").alias("time"))


def compact_balances(spark: SparkSession, out_dir: str) -> int | None:
    """Fold the published balance updates into a snapshot per account."""
    return compact_batch_log(spark, f"{out_dir}/updates", *_BALANCES)


def start_decoded_transactions(spark: SparkSession, log: str | DataFrame, out_dir: str,
                               checkpoint_dir: str, files_per_batch: int | None = 1,
                               fallback_time: Column | None = None, every: str | None = None
                               ) -> list[StreamingQuery]:
    """Typed transactions (``transactions``) and a quarantine of rejected
    records with their reason (``rejects``), each record written once."""
    decoded = _decoded_transactions(spark, log, checkpoint_dir, files_per_batch, fallback_time)
    return [_start_split(_kinds(decoded, balances.REJECT_REASONS, balances.TX_COLUMNS), balances.TX_COLUMNS,
                         "decoded_transactions", out_dir, checkpoint_dir, "transactions", every)]


def start_export_transactions(spark: SparkSession, log: str | DataFrame, out_dir: str,
                              checkpoint_dir: str, files_per_batch: int | None = 1,
                              fallback_time: Column | None = None, every: str | None = None,
                              publish: Publish | None = None) -> list[StreamingQuery]:
    """Accepted transactions published as keyed JSON records (``seq``,
    ``key``, ``value``); bad records quarantined with a reason."""
    decoded = _decoded_transactions(spark, log, checkpoint_dir, files_per_batch, fallback_time)
    rows = _kinds(decoded, balances.REJECT_REASONS, [*balances.TX_COLUMNS, "time_text"])
    shown_time = F.when(F.col("time_ok"), instant_text(F.col("time"))).otherwise(F.col("time_text"))
    document = balances.transaction_document(F.col("name"), F.col("amount"), shown_time)
    records = rows.select("seq", *POSITION, F.col("name").alias("key"), "reason", "_kind", F.when(
        F.col("_kind") == "result", document).otherwise(F.col("value")).alias("value"))
    return [_start_split(records, ["seq", "key", "value"], "export_transactions", out_dir, checkpoint_dir, "records",
                         every, publish=_keyed(publish, F.col("key"), F.col("value")))]
