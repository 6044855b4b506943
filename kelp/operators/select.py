"""Filtering rows by a condition computed in an expensive projection.

The optimizer pushes a filter below the projection that defines its columns
and inlines their expressions, so a filter on a decoded status would parse
each JSON payload once per reference. Emitting the kept rows through a
generator keeps the decoding in one projection, evaluated once per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, cond: Column, columns: list[str]) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, projected to ``columns``."""
    return df.select(F.inline(F.when(cond, F.array(F.struct(*columns)))))


def fail_on_rejects(df: DataFrame, reason: str = "reason", seq: str = "seq") -> DataFrame:
    """Raise on the first rejected record instead of setting it aside (for
    pipelines that must stop on bad input). ``df`` holds the rejects."""
    check = F.when(
        F.col(reason).isNotNull(),
        F.raise_error(F.concat(F.lit("rejected record seq="), F.col(seq).cast("string"),
                               F.lit(": "), F.col(reason))),
    )
    return df.select(check.alias("_check")).where(F.col("_check").isNotNull())
