"""Checks of account balances: what was known when, what was taken back, what was counted twice.

All take typed transactions with one row per ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kelp.functions import utc_day
from kelp.operators import RANGE_WIDTH, Running, keyed_running


def balances_as_known(transactions: DataFrame, width: int = RANGE_WIDTH) -> DataFrame:
    """``seq``, ``name``, ``day``, ``count``, ``balance`` for each of ``transactions``
    (``seq``, ``name``, ``amount``, ``time``): the account's transactions that had arrived
    by then and are dated up to that UTC day.

    Two orders count here, arrival and date. An account's days are numbered and halved
    again and again. At each level, a transaction in the later half of a block
    takes what has arrived so far in the earlier half, and last what has arrived for its own day.
    So each transaction takes part in as many running sums as its account's number of
    days has binary digits, and no task holds more of one than a range of ``seq``.
    """
    dated = transactions.select("seq", "name", "amount", utc_day(F.col("time")).alias("day"))
    days = dated.select("name", "day").distinct()
    numbered = days.select("name", "day", (F.row_number().over(Window.partitionBy("name").orderBy("day")) - 1).alias("number"),
                           F.count("*").over(Window.partitionBy("name")).alias("days"))
    levels = F.when(F.col("days") > 1, F.length(F.bin(F.col("days") - 1))).otherwise(0)
    rows = dated.join(numbered, ["name", "day"]).select("*", F.explode(F.sequence(F.lit(0), levels)).alias("level"))
    own_day = F.col("level") == 0

    def halved(times):
        return F.call_function("shiftright", F.col("number"), times)

    later = halved(F.greatest(F.col("level") - 1, F.lit(0))) % 2 == 1
    gives = own_day | ~later
    rows = rows.select("seq", "name", "day", "level", halved(F.col("level")).alias("block"), (own_day | later).alias("takes"),
                       gives.cast("bigint").alias("one"), F.when(gives, F.col("amount")).otherwise(0.0).alias("amount"))
    sums = keyed_running(rows, ["name", "level", "block"], ["seq"], {"count": Running("sum", "one"), "balance": Running("sum", "amount")}, width=width)
    return sums.where("takes").groupBy("seq", "name", "day").agg(F.sum("count").alias("count"), F.sum("balance").alias("balance"))


def match_reversals(transactions: DataFrame, width: int = RANGE_WIDTH) -> DataFrame:
    """``seq``, ``name``, ``amount``, ``original_seq`` for each of ``transactions`` with an
    amount below 0: the latest earlier deposit of exactly that amount which no
    withdrawal before has taken back, or null.

    Deposits and withdrawals of an amount pair up like brackets. Their running balance
    gives the depth of each, and a withdrawal belongs to the deposit right before it at its
    depth. Both steps are running values over ranges of ``seq``, so a busy account doesn't fill one task.
    """
    step = F.signum("amount").cast("bigint")
    rows = transactions.where("amount != 0").select("seq", "name", "amount", F.abs("amount").alias("size"), step.alias("step"))
    depth = keyed_running(rows, ["name", "size"], ["seq"], {"depth": Running("sum", "step")}, width=width)
    depth = depth.withColumn("depth", F.col("depth") + F.when(F.col("step") < 0, 1).otherwise(0)).withColumn(
        "deposit", F.when(F.col("step") > 0, F.col("seq")).otherwise(-1))
    found = keyed_running(depth, ["name", "size", "depth"], ["seq"], {"last": Running("prev", "deposit")}, width=width)
    return found.where("step < 0").select("seq", "name", "amount", F.when(F.col("last") >= 0, F.col("last")).alias("original_seq"))


def resend_corrections(transactions: DataFrame) -> DataFrame:
    """``name``, ``resends``, ``resent_amount``, ``balance``, ``corrected_balance`` of accounts
    for which a payload was sent again under a new ``seq``.

    ``transactions`` has ``name``, ``amount`` and ``payload``, a digest of the record's text.
    Equal payloads have the same name and amount, so each is counted once and no row is
    compared with others.
    """
    sent = transactions.groupBy("payload", "name").agg(F.count("*").alias("n"), F.first("amount").alias("amount"))
    again = F.col("n") - 1
    return sent.groupBy("name").agg(
        F.sum(again).alias("resends"), F.sum(F.when(again > 0, again * F.col("amount")).otherwise(0.0)).alias("resent_amount"),
        F.sum(F.col("n") * F.col("amount")).alias("balance"), F.sum("amount").alias("corrected_balance")).where("resends > 0")
