"""Log sources and sinks."""

from kelp.sources.logs import (
    LOG_COLUMNS,
    LOG_SCHEMA,
    from_kafka_records,
    kafka_publisher,
    kafka_read_options,
    kafka_write_options,
    read_log,
    read_log_stream,
    table_path,
)
from kelp.sources.sinks import (
    BatchLogSink,
    compact_batch_log,
    keyed_record,
    read_batch_log,
    read_latest,
    write_log_segments,
)

__all__ = [
    "LOG_COLUMNS",
    "LOG_SCHEMA",
    "BatchLogSink",
    "compact_batch_log",
    "from_kafka_records",
    "kafka_publisher",
    "kafka_read_options",
    "kafka_write_options",
    "keyed_record",
    "read_batch_log",
    "read_latest",
    "read_log",
    "read_log_stream",
    "table_path",
    "write_log_segments",
]
