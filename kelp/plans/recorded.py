"""Colors that users voted for beside those that another system has on record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelp.operators import Running, keyed_running
from kelp.plans.upserts import LATEST_BY_KEY_SQL
from kelp.plans.votes import CURRENT_USER_COLORS_SQL

TIME_RANGE = 300_000_000  # microseconds: a user's votes and records of five minutes form one group


def reconcile_user_colors(voted: DataFrame, recorded: DataFrame) -> DataFrame:
    """``user``, ``voted_color``, ``recorded_color``, ``status`` for each user of ``voted``
    (``user``, ``color``) or ``recorded`` (the same), which have one row per user.

    ``status`` is ``same``, ``different``, ``vote_only`` or ``record_only``.
    Colors and users are compared as written."""
    both = voted.select("user", F.col("color").alias("voted_color")).join(
        recorded.select("user", F.col("color").alias("recorded_color")), "user", "full")
    status = (F.when(F.col("recorded_color").isNull(), "vote_only").when(F.col("voted_color").isNull(), "record_only")
              .when(F.col("voted_color") == F.col("recorded_color"), "same").otherwise("different"))
    return both.withColumn("status", status)


RECONCILE_USER_COLORS_SQL = f"""
SELECT coalesce(v."user", r."user") AS "user", v.color AS voted_color, r.color AS recorded_color,
       CASE WHEN r."user" IS NULL THEN 'vote_only' WHEN v."user" IS NULL THEN 'record_only'
            WHEN v.color = r.color THEN 'same' ELSE 'different' END AS status
FROM ({CURRENT_USER_COLORS_SQL}) v FULL JOIN ({LATEST_BY_KEY_SQL}) r ON v."user" = r."user"
"""


def votes_with_recorded_color(votes: DataFrame, records: DataFrame, width: int = TIME_RANGE) -> DataFrame:
    """``seq``, ``user``, ``voted_color``, ``recorded_color``, ``recorded_seq`` for each of
    ``votes`` (``seq``, ``log_ts``, ``user``, ``color``; one per ``seq``).

    The recorded color is the one with the greatest ``seq`` among the user's ``records``
    (an upsert log) with a record time up to the vote's. A delete gives its ``seq`` and no color;
    both are null without such a record, and for a vote without a time. The logs are merged in time order and the latest record
    is carried along, in ranges of ``width`` microseconds, so a user with very many votes doesn't fill one task.
    """
    record = F.struct("seq", "value")
    at = F.unix_micros("log_ts").alias("at")
    first = F.coalesce(F.unix_micros("log_ts"), F.lit(-1 << 62)).alias("at")
    asked = votes.select("user", first, F.lit(1).alias("vote"), "seq", "color", F.lit(None).cast("struct<seq: bigint, value: string>").alias("record"))
    known = records.where("key is not null").select(F.col("key").alias("user"), at, F.lit(0).alias("vote"), "seq", F.lit(None).cast("string").alias("color"),
                                                    record.alias("record")).distinct()
    merged = keyed_running(asked.union(known), ["user"], ["at", "vote", "seq"], {"last": Running("max", "record")}, width=width)
    return merged.where("vote = 1").select("seq", "user", F.col("color").alias("voted_color"), F.col("last.value").alias("recorded_color"),
                                           F.col("last.seq").alias("recorded_seq"))
