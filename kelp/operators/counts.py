"""Counting: records per key, and rows per group of a table that changes.

A table regrouped and counted (how many users hold each color now) must
retract a row from its old group when it moves. In batch the current table
is known, so the count is a plain aggregate; groups that lost all their rows
stay with 0 by adding every group ever seen with weight 0. The changelog of
such a count is built from signed rows (see :func:`signed_moves`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keyed_count(df: DataFrame, key: str, value: str | None = "value") -> DataFrame:
    """Records per key, skipping null keys (and null values when ``value`` is
    given). Partial counts combine map-side."""
    cond = F.col(key).isNotNull()
    if value is not None:
        cond = cond & F.col(value).isNotNull()
    return df.where(cond).groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def count_current(current: DataFrame, group: str, ever: DataFrame) -> DataFrame:
    """Rows of ``current`` per ``group``, with 0 for the groups in ``ever``
    (any frame with a ``group`` column) that hold no current row."""
    weighted = current.select(F.col(group), F.lit(1).alias("_w")).unionByName(
        ever.select(F.col(group), F.lit(0).alias("_w"))
    )
    return weighted.groupBy(group).agg(F.sum("_w").cast("bigint").alias("count"))


def signed_moves(old: Column, new: Column) -> Column:
    """Signed rows for one change of a row's group, as an array to explode.

    ``old`` null (first appearance): one row (step 0, new, +1). ``new`` null
    (a delete): one row (step 0, old, -1). Otherwise two rows: (step 0, old,
    -1) then (step 1, new, +1), even when old and new are equal.
    """
    def row(step: int, group: Column, delta: int) -> Column:
        return F.struct(F.lit(step).alias("step"), group.alias("group"), F.lit(delta).alias("delta"))

    return (
        F.when(old.isNull() & new.isNull(), F.array().cast(
            "array<struct<step:int,group:string,delta:int>>"))
        .when(old.isNull(), F.array(row(0, new, 1)))
        .when(new.isNull(), F.array(row(0, old, -1)))
        .otherwise(F.array(row(0, old, -1), row(1, new, 1)))
    )
