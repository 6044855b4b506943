"""The table a keyed log stands for: the latest record per key.

Aggregations here combine map-side before the shuffle (``max``/``max_by``), so
a key holding a large share of the log is reduced to one row per map task
before it reaches its reducer. Repeated copies of a record need no special
handling: they carry the same ``seq`` and value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: str = "seq",
                   values: tuple[str, ...] = ("value",)) -> DataFrame:
    """One row per non-null ``key``: ``key``, the greatest ``order`` and the
    ``values`` of that record. A null value (a delete) is kept as null."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(order).alias(order), *[F.max_by(v, order).alias(v) for v in values])
    )


def current_table(df: DataFrame, key: str, order: str = "seq",
                  value: str = "value") -> DataFrame:
    """Keys with a current value: the latest record per key, unless it deletes
    the key (a null ``value``)."""
    return latest_per_key(df, key, order, (value,)).where(F.col(value).isNotNull())


def compact(df: DataFrame, key: str, order: str = "seq") -> DataFrame:
    """Compact a log to the last record per key, every column unchanged and
    delete markers (null values) kept."""
    cols = df.columns
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*cols), order).alias("_last"))
        .select(*[F.col("_last")[c].alias(c) for c in cols])
    )


def last_non_null(value: str, order: str = "seq"):
    """Aggregate: the ``value`` of the latest record whose ``value`` is not null."""
    return F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order)))
