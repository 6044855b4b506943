"""Bounded-memory estimates: distinct counts, frequent items and quantiles."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelp.session import checkpoint_root


def distinct_estimate(df: DataFrame, group: str, item: str, out: str,
                      rsd: float = 0.01, with_total: bool = False) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``item`` per ``group`` (relative
    standard deviation ``rsd``); ``with_total`` adds a row with ``group`` null
    for the whole input. Sketches merge map-side, so the shuffle carries one
    sketch per group and map task."""
    est = F.approx_count_distinct(item, rsd).cast("double").alias(out)
    grouped = df.rollup(group) if with_total else df.groupBy(group)
    return grouped.agg(est)


def _misra_gries(counters: int):
    """Per-partition Misra-Gries summary over Arrow batches of items.

    Memory stays bounded by ``counters`` plus one batch. Each estimate falls
    short of the item's count in the partition by at most N_p/(counters+1).
    The last row (item null) carries the partition's item total.
    """

    def run(batches):
        import pandas as pd

        summary = pd.Series(dtype="float64")
        total = 0
        for pdf in batches:
            items = pdf["item"]
            total += len(items)
            summary = summary.add(items.value_counts().astype("float64"), fill_value=0.0)
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({
            "item": list(summary.index) + [None],
            "count": list(summary.to_numpy()) + [0.0],
            "total": [0] * len(summary) + [total],
        })

    return run


def frequent_items(df: DataFrame, item: str, share: float, error: float,
                   checkpoint: bool = True) -> DataFrame:
    """Items whose share of all rows is at least ``share``, with estimates.

    Every item with count >= share*N appears, no item below (share-error)*N
    appears, and each estimate is within error*N of the count (N = number of
    non-null items). Partitions build Misra-Gries summaries with
    ceil(1/error) counters; the summaries (a bounded number of rows per
    partition) are summed by item and filtered. The summaries are checkpointed
    to the shared checkpoint folder so that N and the estimates come from one
    pass over the input.
    """
    counters = math.ceil(1.0 / error)
    summaries = df.select(F.col(item).cast("string").alias("item")).where(
        F.col("item").isNotNull()
    ).mapInPandas(_misra_gries(counters), "item string, count double, total bigint")
    if checkpoint:
        try:
            checkpoint_root(df.sparkSession)
            summaries = summaries.checkpoint(eager=True)
        except RuntimeError:
            pass  # no shared checkpoint folder: the summaries are computed twice
    n = summaries.agg(F.sum("total")).first()[0] or 0
    return (
        summaries.where(F.col("item").isNotNull())
        .groupBy("item")
        .agg(F.sum("count").alias("estimate"))
        .where(F.col("estimate") >= F.lit((share - error) * n))
        .withColumnRenamed("item", item)
    )


def quantiles(df: DataFrame, column: str, probs: list[float],
              accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``column``: one row per ``p`` with a ``value``
    whose rank is within N/accuracy of ceil(p*N). Summaries merge map-side."""
    est = df.agg(F.percentile_approx(column, [float(p) for p in probs], accuracy).alias("v"))
    return est.select(
        F.posexplode("v").alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"),
        F.col("value").cast("double").alias("value"),
    )
