"""Land the records of several topics in one raw table, each once, in any order.

A topic can deliver a record again, or behind records with greater offsets. So for
each partition, the stream's state keeps which offsets have been seen, as ranges: once a
block of offsets is complete, that is a single range. The blocks of a partition are dealt over
a fixed number of states, so neither a busy partition nor one with gaps between its
offsets makes them uneven or many. Progress, state and output are committed together by the
stream's checkpoint and Spark's file sink.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kelp.session import state_partitions

BLOCK_BITS = 12  # 2**12 offsets have their state together
SHARES = 16  # states of a partition
LANDED = "topic string, seq bigint, log_partition int, log_offset bigint, log_ts timestamp, key string, value string"
_COLUMNS = [part.split()[0] for part in LANDED.split(", ")]


def covered(offsets: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which ``offsets`` lie in the ascending ranges from ``first`` to ``last``."""
    at = np.searchsorted(first, offsets, "right") - 1
    return (at >= 0) & (offsets <= np.append(last, -1)[at])


def with_offsets(first: np.ndarray, last: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges with ``offsets`` added, which aren't in them yet; neighbours become one range."""
    first, last = np.concatenate([first, offsets]), np.concatenate([last, offsets])
    order = np.argsort(first)
    first, last = first[order], last[order]
    starts = np.append(True, first[1:] != last[:-1] + 1)[: len(first)]
    return first[starts], last[np.append(starts[1:], True)[: len(first)]]


def _unseen(_, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    first, last = np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(2, -1)
    for frame in frames:
        frame = frame.drop_duplicates("log_offset")
        frame = frame[~covered(frame["log_offset"].to_numpy(), first, last)]
        if len(frame):
            first, last = with_offsets(first, last, frame["log_offset"].to_numpy())
            yield frame[_COLUMNS]
    state.update((np.concatenate([first, last]).tobytes(),))


def start_landing(records: DataFrame, out_dir: str, checkpoint_dir: str, every: str | None = None) -> StreamingQuery:
    """Land ``records``, a stream of a broker's records: ``topic``, ``partition``,
    ``offset``, ``timestamp``, ``key`` and ``value`` (bytes) and ``seq``.

    Nothing is decoded or dropped: keys and values become text again, null and empty
    ones too. Processes what is there and stops, or with ``every`` (such as "10
    seconds") keeps running. With the same folders, a later start goes on where the
    last one ended.
    """
    rows = records.select(
        "topic", F.col("seq").cast("bigint").alias("seq"), F.col("partition").cast("int").alias("log_partition"),
        F.col("offset").cast("bigint").alias("log_offset"), F.col("timestamp").alias("log_ts"),
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    share = F.pmod(F.xxhash64(F.shiftright("log_offset", BLOCK_BITS)), F.lit(SHARES))
    landed = rows.withColumn("share", share).groupBy("topic", "log_partition", "share").applyInPandasWithState(
        _unseen, LANDED, "ranges binary", "append", GroupStateTimeout.NoTimeout)
    writer = landed.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint_dir)
    with state_partitions(records.sparkSession):
        return writer.trigger(processingTime=every).start() if every else writer.trigger(availableNow=True).start()


def read_landed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The raw table: one row per record of each topic."""
    return spark.read.schema(LANDED).parquet(out_dir)
