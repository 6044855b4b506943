"""Session helpers: a configured session for scripts and tests, and work folders.

Jobs that write intermediate tables, state or checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be
shared by all executors (HDFS, S3, a network mount); a machine-local temporary
folder would lose data when an executor goes away.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(
    cores: int = 8,
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "kelp",
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a local session configured the way the jobs expect.

    UTC session time, adaptive query execution with skew-join splitting,
    Arrow transfer for pandas functions, and no web UI.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, or else the session's
    warehouse folder, where its tables go. On a cluster both must be shared.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/kelp/{job}/{uuid.uuid4().hex}"


@contextmanager
def state_partitions(spark: SparkSession, per_core: int = 2) -> Iterator[None]:
    """Have streams that start herein keep their state in at most ``per_core`` partitions a core.

    Each micro-batch opens and commits the state of every partition, which takes about a second
    however little is in it. Shuffles of tables need more partitions as tables grow, but
    a stream's shuffles are as large as a micro-batch. A stream that goes on from a checkpoint
    keeps the number it began with.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), per_core * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)
