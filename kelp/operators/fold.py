"""Ordered fold per key with a caller's initial value and step function.

``acc = step(acc, record)`` starting from ``init``, over each key's records in
order. The fold runs in two levels so that no key is gathered whole in one
task: records are folded in order within each (key, seq-range) group, whose
size is bounded, and the partial results are then folded in range order with
``combine(acc_so_far, acc_of_next_range)``. ``combine`` must satisfy
``combine(a, fold(init, xs)) == fold(a, xs)``; that holds for counts, sums,
extremes and "latest" values. A step with no such ``combine`` needs each key
folded in one piece; that has to be asked for with ``whole_keys=True`` and is
only safe when every key is known to be small.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelp.operators.scan import _bucket_of

RANGE_WIDTH = 1 << 22  # seq values, and so at most as many records in one array


def keyed_fold(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    fields: list[str],
    init: Column,
    step: Callable[[Column, Column], Column],
    combine: Callable[[Column, Column], Column] | None = None,
    *,
    width: int = RANGE_WIDTH,
    whole_keys: bool = False,
) -> DataFrame:
    """Fold each key's records (struct of ``order`` then ``fields``) in order.

    Returns ``keys`` and ``acc``, the folded value.
    """
    record = F.struct(*order, *fields)
    if combine is None:
        if not whole_keys:
            raise ValueError("keyed_fold needs combine, or whole_keys=True for small keys only")
        return df.groupBy(*keys).agg(
            F.aggregate(F.array_sort(F.collect_list(record)), init, step).alias("acc")
        )
    grouped = (
        df.withColumn("_range", _bucket_of(F.col(order[0]), width))
        .groupBy(*keys, "_range")
        .agg(F.aggregate(F.array_sort(F.collect_list(record)), init, step).alias("_part"))
    )
    return grouped.groupBy(*keys).agg(
        F.aggregate(
            F.array_sort(F.collect_list(F.struct("_range", "_part"))),
            init,
            lambda acc, x: combine(acc, x["_part"]),
        ).alias("acc")
    )
