"""What an account did in the time before each of its transactions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 1440  # that a span of time is cut into


def recent_activity(transactions: DataFrame, span: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """``seq``, ``name``, ``time``, ``transactions``, ``amount`` for each of
    ``transactions`` (one per ``seq``): number and sum of the account's transactions
    dated later than ``span`` before it and not later than it, itself included.

    Arrival order plays no part, and transactions of the same time count for each
    other. Time is cut into cells of a 1440th of ``span``. The cells that a span covers
    whole add their totals; only its first and its last cell are looked at row by row.
    So no task holds more of an account than one cell, and nothing is subtracted from sums.
    ``span`` must be a multiple of 1440 microseconds.
    """
    micros = span // dt.timedelta(microseconds=1)
    if micros <= 0 or micros % CELLS:
        raise ValueError(f"span must be a positive multiple of {CELLS} microseconds")
    width = F.lit(micros // CELLS).cast("bigint")
    at = F.unix_micros("time")
    rows = transactions.select("name", at.alias("at"), "seq", "time", "amount", F.lit(1).cast("bigint").alias("n"))
    # Each transaction also asks the cell where its span begins for what is dated later.
    starts = transactions.select("name", (at - micros).alias("at"), "seq", F.lit(None).cast("timestamp").alias("time"),
                                 F.lit(None).cast("double").alias("amount"), F.lit(0).cast("bigint").alias("n"))
    cell = F.call_function("div", F.col("at") - F.pmod(F.col("at"), width), width)
    both = rows.union(starts).withColumn("cell", F.coalesce(cell, F.lit(0).cast("bigint"))).repartition("name", "cell")

    totals = both.groupBy("name", "cell").agg(F.sum("n").alias("cell_n"), F.sum("amount").alias("cell_amount"))
    between = Window.partitionBy("name").orderBy("cell").rangeBetween(1 - CELLS, -1)
    totals = totals.select("name", "cell", F.sum("cell_n").over(between).alias("cell_n"), F.sum("cell_amount").over(between).alias("cell_amount"))

    inside = Window.partitionBy("name", "cell").orderBy("at")
    upto, later = inside.rangeBetween(Window.unboundedPreceding, 0), inside.rangeBetween(1, Window.unboundedFollowing)
    own = F.col("n") == 1

    def part(column: str, whole: str):
        return F.when(own, F.sum(column).over(upto) + F.coalesce(whole, F.lit(0))).otherwise(F.coalesce(F.sum(column).over(later), F.lit(0)))

    parts = both.join(totals, ["name", "cell"]).select(
        "seq", "name", "time", part("n", "cell_n").alias("transactions"), part("amount", "cell_amount").alias("amount"))
    return parts.groupBy("seq", "name").agg(F.max("time").alias("time"), F.sum("transactions").alias("transactions"), F.sum("amount").alias("amount"))
