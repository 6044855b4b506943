"""Reading keyed message logs.

A log is a table of records as a consumer receives them: ``seq`` (arrival
order), the topic partition and offset, the producer's record time, and the
record's ``key`` and ``value`` as text. It is read with a declared schema, so
nothing is inferred and the parquet scan reads only the columns a job uses.

The same logs can come from Kafka: :func:`kafka_read_options` gives the
options and :func:`from_kafka_records` maps Kafka's columns onto the log
columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = (
    "seq BIGINT, log_partition INT, log_offset BIGINT, log_ts TIMESTAMP, "
    "key STRING, value STRING"
)
LOG_COLUMNS = ["seq", "log_partition", "log_offset", "log_ts", "key", "value"]


def table_path(tables_dir: str, name: str) -> str:
    """Path of log table ``name`` in a folder of parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_log(spark: SparkSession, path: str, spread: bool = True) -> DataFrame:
    """Read a log table (parquet) with the declared log schema.

    With ``spread``, a log whose scan yields fewer partitions than the
    session has cores (one large row group, say) is dealt round-robin over
    the cores, so that per-record decoding is not left to one task. Logs of
    many files already scan in parallel and are left as they are.
    """
    df = spark.read.schema(LOG_SCHEMA).parquet(path)
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df


def read_log_stream(
    spark: SparkSession, log_dir: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Read a folder of log segment files as a stream, oldest file first.

    Segments written by :func:`kelp.sources.write_log_segments` hold ascending
    ``seq`` ranges, so reading one file per micro-batch delivers the log in
    ``seq`` order. ``files_per_batch=None`` takes whatever is there per batch.
    """
    reader = spark.readStream.schema(LOG_SCHEMA).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(log_dir)


def kafka_read_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Options for ``spark.read(Stream).format("kafka")`` that read a topic from
    its first record, as the log jobs expect."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "failOnDataLoss": "true",
    }


def kafka_write_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Options for writing keyed records (``key``, ``value`` columns) to Kafka
    with an idempotent producer that waits for all replicas."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "topic": topic,
        "kafka.acks": "all",
        "kafka.retries": "3",
        "kafka.enable.idempotence": "true",
    }


def kafka_publisher(bootstrap_servers: str, topic: str) -> Callable[[DataFrame], None]:
    """A function that sends keyed records (``key``, ``value``) to a topic, for the
    ``publish`` parameter of the streaming jobs. Each record arrives at least once."""
    options = kafka_write_options(bootstrap_servers, topic)
    return lambda records: records.write.format("kafka").options(**options).save()


def from_kafka_records(df: DataFrame, seq: Column) -> DataFrame:
    """Map Kafka source columns onto the log columns.

    ``seq`` must order all records and never repeat. Kafka's ``offset`` alone does
    so only in a topic of one partition; otherwise combine it with ``partition``.
    """
    return df.select(
        seq.cast("bigint").alias("seq"),
        F.col("partition").cast("int").alias("log_partition"),
        F.col("offset").cast("bigint").alias("log_offset"),
        F.col("timestamp").alias("log_ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )
