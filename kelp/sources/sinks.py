"""Writing logs and keyed records.

- :func:`write_log_segments` publishes a table as a folder of log segments in
  ascending ``seq`` ranges, the file form of a topic that a stream can replay
  in order.
- :func:`keyed_record` shapes rows as ``(key, value)`` records for a keyed log
  such as Kafka.
- :class:`BatchLogSink` is an exactly-once ``foreachBatch`` sink: each
  micro-batch is written to its own folder, a retried batch replaces what an
  interrupted write left, and only batches with a commit marker are visible to
  :func:`read_batch_log`.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMITS = "_commits"


def keyed_record(key: Column, value: Column, *extra: Column) -> list[Column]:
    """Columns of a keyed record: ``key`` and ``value`` first, then ``extra``
    (for example ``seq``, so that the log keeps its order)."""
    return [key.alias("key"), value.alias("value"), *extra]


def write_log_segments(
    df: DataFrame, out_dir: str, segments: int, seq_col: str = "seq", files: int = 1
) -> list[int]:
    """Write ``df`` as ``segments`` parquet files of ascending ``seq`` ranges.

    Range bounds come from approximate quantiles of ``seq`` (computed by Spark,
    a handful of numbers reach the driver). Each segment is one append, so the
    files' modification times ascend with their ranges and a file stream reads
    them in log order. Returns the upper bounds used.

    With ``files`` above 1 a segment is dealt over up to that many files, so that large
    ones are written and read in parallel. A stream must then take a segment's files
    together: write one segment at a time, and read it with ``files_per_batch=None``.
    """
    probs = [i / segments for i in range(1, segments)]
    bounds = sorted(set(int(b) for b in df.approxQuantile(seq_col, probs, 0.0001))) if probs else []
    lows: list[int | None] = [None, *bounds]
    highs: list[int | None] = [*bounds, None]
    seq = F.col(seq_col)
    for lo, hi in zip(lows, highs):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (seq > F.lit(lo))
        if hi is not None:
            cond = cond & (seq <= F.lit(hi))
        part = df.where(cond)
        part = (part.repartition(files, seq_col) if files > 1 else part.repartition(1)).sortWithinPartitions(seq_col)
        part.write.mode("append").parquet(out_dir)
    return bounds


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def _committed_batches(spark: SparkSession, out_dir: str) -> list[int]:
    """Ids of the batches whose write completed, in ascending order."""
    fs, root = hadoop_fs(spark, f"{out_dir.rstrip('/')}/{_COMMITS}")
    if not fs.exists(root):
        return []
    return sorted(int(st.getPath().getName()) for st in fs.listStatus(root)
                  if st.getPath().getName().isdigit())


def _is_committed(spark: SparkSession, out_dir: str, batch_id: int) -> bool:
    fs, path = hadoop_fs(spark, f"{out_dir}/{_COMMITS}/{batch_id}")
    return fs.exists(path)


def _read_marker(spark: SparkSession, out_dir: str, batch_id: int) -> dict[str, int]:
    fs, path = hadoop_fs(spark, f"{out_dir}/{_COMMITS}/{batch_id}")
    stream = fs.open(path)
    try:
        text = stream.readUTF()
    finally:
        stream.close()
    return json.loads(text)


class BatchLogSink:
    """Exactly-once ``foreachBatch`` sink writing one folder per micro-batch.

    ``transform`` (optional) maps the micro-batch before writing. With
    ``seq_high_water`` the sink also drops records whose ``seq`` is at or below
    the greatest ``seq`` written by an earlier batch, and repeated copies
    within a batch, which makes a replayed delivery add nothing when the
    source delivers the log in ``seq`` order. For a log of several partitions, name
    their column in ``partition_col`` and the offset in ``seq_col``: then the greatest
    offset of each partition counts, as only these arrive in order.

    A batch's commit marker is written after its data and holds the greatest
    ``seq`` written so far, by partition if there are several; readers only see batches that have one. A committed
    batch is never written again, so readers never see half of it. Batch ids
    ascend by one, as Spark gives them, and a folder belongs to one checkpoint.

    ``publish`` (optional) is called with the rows of each batch once they are
    written, to send them elsewhere as well. If the job stops before the batch is
    committed, it is called again with the same batch.
    """

    def __init__(self, out_dir: str, transform=None, seq_high_water: bool = False,
                 seq_col: str = "seq", publish: Callable[[DataFrame], None] | None = None,
                 partition_col: str | None = None):
        self.out_dir = out_dir.rstrip("/")
        self.transform = transform
        self.seq_high_water = seq_high_water
        self.seq_col = seq_col
        self.partition_col = partition_col
        self.publish = publish

    def batch_dir(self, batch_id: int) -> str:
        return f"{self.out_dir}/batch={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        if _is_committed(spark, self.out_dir, batch_id):
            df.write.format("noop").mode("overwrite").save()  # the query's state must still see the batch
            return
        out = self.transform(df, batch_id) if self.transform else df
        previous: dict[str, int] = {}
        if self.seq_high_water:
            if _is_committed(spark, self.out_dir, batch_id - 1):
                previous = _read_marker(spark, self.out_dir, batch_id - 1)
            if previous:
                known = F.create_map(*(F.lit(x) for item in previous.items() for x in item))
                out = out.where(F.coalesce(F.col(self.seq_col) > F.try_element_at(known, self._partition()), F.lit(True)))
            out = out.distinct()
        path = self.batch_dir(batch_id)
        out.write.mode("overwrite").parquet(path)
        high = previous
        if self.seq_high_water:
            own = spark.read.parquet(path).groupBy(self._partition()).agg(F.max(self.seq_col)).collect()
            high = previous | {part: seq for part, seq in own if seq is not None}
        if self.publish:
            self.publish(spark.read.parquet(path))
        self._commit(spark, batch_id, high)

    __call__ = write

    def _partition(self) -> Column:
        return F.col(self.partition_col).cast("string") if self.partition_col else F.lit("")

    def _commit(self, spark: SparkSession, batch_id: int, high: dict[str, int]) -> None:
        fs, marker = hadoop_fs(spark, f"{self.out_dir}/{_COMMITS}/{batch_id}")
        stream = fs.create(marker, True)
        try:
            stream.writeUTF(json.dumps(high))
        finally:
            stream.close()


def read_batch_log(spark: SparkSession, out_dir: str, schema: str | None = None) -> DataFrame:
    """Read the committed batches of a :class:`BatchLogSink` folder, with a
    ``batch`` column holding each row's micro-batch id."""
    out_dir = out_dir.rstrip("/")
    batches = sorted(_committed_batches(spark, out_dir))
    reader = spark.read.option("basePath", out_dir)
    if schema:
        reader = reader.schema(schema + ", batch BIGINT")
    if not batches:
        if schema is None:
            raise ValueError(f"no committed batches in {out_dir}")
        return spark.createDataFrame([], schema + ", batch BIGINT")
    df = reader.parquet(*[f"{out_dir}/batch={b}" for b in batches])
    return df.withColumn("batch", F.col("batch").cast("bigint"))


_SNAPSHOTS = "_snapshots"


def _snapshot_markers(spark: SparkSession, out_dir: str) -> dict[int, str]:
    """Completed snapshots: last batch id included -> snapshot folder name."""
    fs, root = hadoop_fs(spark, f"{out_dir}/{_SNAPSHOTS}/_done")
    if not fs.exists(root):
        return {}
    found = {}
    for st in fs.listStatus(root):
        upto, _, folder = st.getPath().getName().partition("~")
        if upto.isdigit() and folder:
            found[int(upto)] = folder
    return found


def read_latest(spark: SparkSession, out_dir: str, schema: str, keys: list[str],
                order: list[str]) -> DataFrame:
    """Latest row per key of a :class:`BatchLogSink` folder.

    Reads the newest compacted snapshot (see :func:`compact_batch_log`) and
    only the batches committed after it, so the cost follows the number of
    keys and recent updates rather than the whole history. ``order`` ranks a
    key's rows (``batch`` is available; later batches win)."""
    out_dir = out_dir.rstrip("/")
    snaps = _snapshot_markers(spark, out_dir)
    upto = max(snaps) if snaps else -1
    later = [b for b in _committed_batches(spark, out_dir) if b > upto]
    cols = [c.strip().split(" ")[0] for c in schema.split(",")] + ["batch"]
    parts = []
    if snaps:
        parts.append(spark.read.schema(schema + ", batch BIGINT").parquet(
            f"{out_dir}/{_SNAPSHOTS}/{snaps[upto]}"))
    if later:
        parts.append(spark.read.schema(schema).option("basePath", out_dir)
                     .parquet(*[f"{out_dir}/batch={b}" for b in later])
                     .withColumn("batch", F.col("batch").cast("bigint")))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    values = [c for c in cols if c not in keys]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.struct(*order)).alias("_last"))
    return latest.select(*keys, *[F.col("_last")[c].alias(c) for c in values if c != "batch"])


def compact_batch_log(spark: SparkSession, out_dir: str, schema: str, keys: list[str],
                      order: list[str]) -> int | None:
    """Fold the committed batches of a :class:`BatchLogSink` folder into a
    snapshot of the latest row per key; later reads start from it. Returns
    the last batch id included (None when nothing is committed). Safe to run
    while the stream runs: only committed batches are folded in, and a
    snapshot becomes visible once its marker is written."""
    import uuid

    out_dir = out_dir.rstrip("/")
    batches = _committed_batches(spark, out_dir)
    if not batches:
        return None
    upto = batches[-1]
    if upto in _snapshot_markers(spark, out_dir):
        return upto
    latest = read_latest(spark, out_dir, schema, keys, order).withColumn(
        "batch", F.lit(upto).cast("bigint"))
    folder = f"upto={upto}-{uuid.uuid4().hex}"
    latest.write.parquet(f"{out_dir}/{_SNAPSHOTS}/{folder}")
    fs, marker = hadoop_fs(spark, f"{out_dir}/{_SNAPSHOTS}/_done/{upto}~{folder}")
    fs.create(marker, False).close()
    return upto


class SplitSink:
    """``foreachBatch`` sink that writes one micro-batch to several
    :class:`BatchLogSink` folders, by a discriminating column.

    The micro-batch is persisted once (its size is bounded by the trigger),
    so a stream that yields both results and rejects reads and decodes its
    source once and updates any state once per batch.
    """

    def __init__(self, kind_col: str, outputs: dict[str, tuple[list[str], BatchLogSink]]):
        self.kind_col = kind_col
        self.outputs = outputs

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            for kind, (columns, sink) in self.outputs.items():
                sink.write(df.where(F.col(self.kind_col) == kind).select(*columns), batch_id)
        finally:
            df.unpersist()
