"""Account totals that are equal to the last bit, however the records are split.

Adding doubles rounds at each step, so totals depend on the order. Here each amount
becomes a whole number of units of a power of two, which loses nothing. Units of the
same size are added as integers, in any order and in any number of steps, and only the
final balance is rounded, once.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

FINEST = 1200  # no unit is smaller than 2**-FINEST


def exact_parts(transactions: DataFrame) -> DataFrame:
    """``name``, ``power``, ``units``, ``count``: what an account's transactions
    (``name``, ``amount``; one row each) add up to in units of ``2**-power``.

    This is a plain sum: it works on a stream too, and ``merge_parts`` joins the parts
    of several slices of a log. Amounts that aren't finite are counted but add nothing."""
    amount = F.when(F.abs("amount") < float("inf"), F.col("amount")).otherwise(F.lit(0.0))
    size = F.coalesce(F.floor(F.log2(F.nullif(F.abs(amount), F.lit(0.0)))), F.lit(0))
    # Enough to make a whole number of any double of this size, even if the logarithm is off by one.
    power = (F.lit(53) - size).cast("int")
    first = F.when(power > 600, F.lit(600)).otherwise(power)  # 2**power itself may be too large for a double
    units = (amount * F.pow(F.lit(2.0), first) * F.pow(F.lit(2.0), power - first)).cast("bigint")
    return transactions.select("name", power.alias("power"), units.alias("units")).groupBy("name", "power").agg(
        F.sum(F.col("units").cast("decimal(38,0)")).cast("decimal(38,0)").alias("units"), F.count(F.lit(1)).alias("count"))


def merge_parts(*parts: DataFrame) -> DataFrame:
    """The parts of all records together, from those of slices that share none."""
    every = parts[0]
    for more in parts[1:]:
        every = every.unionByName(more)
    return every.groupBy("name", "power").agg(F.sum("units").cast("decimal(38,0)").alias("units"), F.sum("count").alias("count"))


@F.pandas_udf(DoubleType())
def _rounded(parts: pd.Series) -> pd.Series:
    """The double closest to a sum of units, ties to even. Python divides integers exactly so."""
    def one(rows) -> float:
        total = sum(int(row["units"]) << FINEST - row["power"] for row in rows)
        try:
            return total / (1 << FINEST)
        except OverflowError:
            return float("inf") if total > 0 else float("-inf")
    return parts.map(one)


def exact_balances(parts: DataFrame) -> DataFrame:
    """``name``, ``count``, ``balance`` from the parts of each account, of which there are
    at most as many as doubles have sizes. A balance of zero is never negative."""
    whole = parts.groupBy("name").agg(F.sum("count").alias("count"), F.collect_list(F.struct("power", "units")).alias("parts"))
    return whole.select("name", "count", _rounded("parts").alias("balance"))
