"""Tables over an upsert log: a record sets a key's value, a null value
deletes the key, and a null key carries nothing. Keys and values are taken as
written (no trimming or case folding; the empty string is a value)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelp.operators import Running, compact, count_current, current_table, keyed_running, last_non_null


def latest_by_key(log: DataFrame) -> DataFrame:
    """``user``, ``color``, ``seq``: each key's current value; deleted keys
    and keys only ever seen with null values are absent."""
    return current_table(log.select("seq", "key", "value"), "key").select(
        F.col("key").alias("user"), F.col("value").alias("color"), "seq"
    )


def upsert_color_counts(log: DataFrame) -> DataFrame:
    """``color``, ``count`` of keys whose current value it is; every value ever
    set under a non-null key appears, with 0 once all its keys moved or were
    deleted."""
    rows = log.select("seq", "key", "value").where(F.col("key").isNotNull())
    current = current_table(rows, "key").select(F.col("value").alias("color"))
    ever = rows.where(F.col("value").isNotNull()).select(F.col("value").alias("color"))
    return count_current(current, "color", ever)


def compact_upsert_log(log: DataFrame) -> DataFrame:
    """The last record per key with all its columns; deletes kept as markers."""
    return compact(log, "key")


def deleted_users(log: DataFrame) -> DataFrame:
    """Keys whose latest record is a delete: ``user``, ``deleted_seq`` and
    ``last_color`` (latest earlier non-null value, or null)."""
    per_key = (
        log.where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.max("seq").alias("deleted_seq"),
            F.max_by("value", "seq").alias("_last"),
            last_non_null("value").alias("last_color"),
        )
    )
    return per_key.where(F.col("_last").isNull()).select(
        F.col("key").alias("user"), "deleted_seq", "last_color"
    )


def user_color_history(log: DataFrame) -> DataFrame:
    """``user``, ``color``, ``from_seq``, ``to_seq``, ``from_ts``, ``to_ts``: each
    unbroken run of records that set the same color, until the user's next record
    with another color or a delete (null if there is none). A color set again after
    a delete starts a new row.

    A record's predecessor is found within its range of the log or carried over from
    earlier ranges, and so is the next change, so a busy user is spread over tasks."""
    rows = log.select("seq", "key", "value", "log_ts").withColumn("_state", F.struct(F.col("value").isNull(), F.coalesce("value", F.lit(""))))
    rows = keyed_running(rows, ["key"], ["seq"], {"_before": Running("prev", "_state")}, distinct_rows=True)
    changes = rows.where(F.col("_before").isNull() | (F.col("_before") != F.col("_state"))).select(
        "key", "value", "seq", "log_ts", (-F.col("seq")).alias("_back"), F.struct("seq", "log_ts").alias("_at"))
    ended = keyed_running(changes, ["key"], ["_back"], {"_next": Running("prev", "_at")})
    return ended.where(F.col("value").isNotNull()).select(
        F.col("key").alias("user"), F.col("value").alias("color"), F.col("seq").alias("from_seq"), F.col("_next.seq").alias("to_seq"),
        F.col("log_ts").alias("from_ts"), F.col("_next.log_ts").alias("to_ts"))


# DuckDB statements of what the jobs above return (used by the tests).

_UPSERTS = """
WITH latest AS (
  SELECT * FROM color_upserts WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1
)
"""


LATEST_BY_KEY_SQL = (
    _UPSERTS + 'SELECT key AS "user", value AS color, seq FROM latest WHERE value IS NOT NULL'
)


UPSERT_COLOR_COUNTS_SQL = _UPSERTS + """
SELECT c.color, CAST(count(l.key) AS BIGINT) AS count
FROM (SELECT DISTINCT value AS color FROM color_upserts WHERE key IS NOT NULL AND value IS NOT NULL) c
LEFT JOIN latest l ON l.value = c.color
GROUP BY c.color
"""


COMPACT_UPSERT_LOG_SQL = (
    _UPSERTS + "SELECT seq, log_partition, log_offset, log_ts, key, value FROM latest"
)


DELETED_USERS_SQL = _UPSERTS + """
SELECT l.key AS "user", l.seq AS deleted_seq,
       (SELECT arg_max(u.value, u.seq) FROM color_upserts u
        WHERE u.key = l.key AND u.value IS NOT NULL) AS last_color
FROM latest l WHERE l.value IS NULL
"""


USER_COLOR_HISTORY_SQL = """
WITH records AS (
  SELECT DISTINCT seq, key, value, log_ts FROM color_upserts WHERE key IS NOT NULL
), changes AS (
  SELECT * FROM records WINDOW per_key AS (PARTITION BY key ORDER BY seq)
  QUALIFY row_number() OVER per_key = 1 OR value IS DISTINCT FROM lag(value) OVER per_key
), ended AS (
  SELECT *, lead(seq) OVER per_key AS to_seq, lead(log_ts) OVER per_key AS to_ts FROM changes WINDOW per_key AS (PARTITION BY key ORDER BY seq)
)
SELECT key AS "user", value AS color, seq AS from_seq, to_seq, log_ts AS from_ts, to_ts
FROM ended WHERE value IS NOT NULL
"""
