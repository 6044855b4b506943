"""Account balances over a log of JSON transactions.

An accepted transaction (see :mod:`kelp.functions.transactions`) belongs to
the account named in its payload, case-sensitive and untrimmed; the record
key is ignored. Repeated deliveries of one ``seq`` count once; re-sends under
a new ``seq`` and negative amounts count. For a set of an account's
transactions: count = their number, balance = their amounts added in ``seq``
order (unrounded), time = the later of the epoch and their latest time, so a
late transaction never moves it back. A time that is not a strict instant is
replaced by ``fallback_time`` (default: when the job was built).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kelp.functions import double_text, instant_text, round_half_even, utc_day
from kelp.functions.times import epoch
from kelp.functions.transactions import (
    ACCEPTED,
    REJECT_REASONS,
    parse_payload,
    payload_columns,
    payload_fields,
)
from kelp.operators import (
    Running,
    RANGE_WIDTH,
    distinct_estimate,
    fail_on_rejects,
    keep_where,
    keyed_fold,
    keyed_running,
    one_per_seq,
    quantiles,
)
from kelp.plans.sql_text import fold_sql

TX_COLUMNS = ["seq", "name", "amount", "time", "time_ok"]
DEFAULT_QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.9, 0.99)


def job_start() -> Column:
    """The fallback time: now, cut to milliseconds, fixed when the plan is built."""
    now = dt.datetime.now(dt.timezone.utc)
    return F.lit(now.replace(microsecond=now.microsecond // 1000 * 1000))


def decode(log: DataFrame, fallback_time: Column | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every record with its outcome: ``seq``, ``key``, ``log_ts``, ``value``,
    ``status``, ``name``, ``amount``, ``time``, ``time_ok``, ``time_text``,
    ``time_is_text``, ``is_object``, and the log's columns ``extra``. Parses each payload once."""
    fallback = fallback_time if fallback_time is not None else job_start()
    kept = ["seq", "key", "log_ts", "value", *extra]
    parsed = log.select(*kept, parse_payload(F.col("value")).alias("_p"))
    fields = parsed.select(*kept, F.struct(*(c.alias(n) for n, c in payload_fields(F.col("value"), F.col("_p")).items())).alias("_f"))
    cols = payload_columns(F.col("value"), F.col("_f"), fallback)
    return fields.select(*kept, F.col("_f.is_object").alias("is_object"), *[c.alias(n) for n, c in cols.items()])


def accepted(log: DataFrame, fallback_time: Column | None = None,
             extra: tuple[str, ...] = ()) -> DataFrame:
    """Accepted transactions (``TX_COLUMNS`` plus ``extra``), repeated
    deliveries still present."""
    return keep_where(decode(log, fallback_time), F.col("status") == ACCEPTED,
                      [*TX_COLUMNS, *extra])


def decode_transactions(log: DataFrame, fallback_time: Column | None = None,
                        on_error: str = "reject") -> DataFrame:
    """One typed row per accepted record: ``seq``, ``name``, ``amount``,
    ``time``, ``time_ok``. With ``on_error="fail"`` the job raises on the
    first record that would be rejected instead (checked before decoding
    results are returned)."""
    if on_error == "fail":
        fail_on_rejects(rejected_transactions(log)).collect()
    elif on_error != "reject":
        raise ValueError(f"on_error must be 'reject' or 'fail', not {on_error!r}")
    return one_per_seq(accepted(log, fallback_time))


def rejected_transactions(log: DataFrame) -> DataFrame:
    """One row per rejected record: ``seq``, ``value``, ``reason``."""
    d = decode(log, F.lit(None).cast("timestamp")).withColumnRenamed("status", "reason")
    return keep_where(d, F.col("reason").isin(*REJECT_REASONS), ["seq", "value", "reason"]).distinct()


def _floor_epoch(t: Column) -> Column:
    return F.greatest(t, epoch())


def account_balances(log: DataFrame, fallback_time: Column | None = None) -> DataFrame:
    """``name``, ``count``, ``balance``, ``time`` per account over the log.

    Copies are dropped on the narrow decoded rows, then a hash aggregate by
    name combines map-side. Balances are sums in parallel, equal to the
    sequential sum up to the last bits."""
    return aggregate_balances(decode_transactions(log, fallback_time))


def aggregate_balances(tx: DataFrame) -> DataFrame:
    """Balances from typed transactions, one row per ``seq`` (``name``,
    ``amount``, ``time``): a hash aggregate by name that combines map-side."""
    return tx.groupBy("name").agg(
        F.count(F.lit(1)).alias("count"),
        F.sum("amount").alias("balance"),
        _floor_epoch(F.max("time")).alias("time"),
    )


def typed_records(log: DataFrame, fallback_time: Column | None = None) -> DataFrame:
    """Every record decoded once into narrow typed columns with its
    ``status``; the raw payload is kept only for rejected records. Written
    partitioned by ``status``, it serves the rejects table and every balance
    job without parsing the payloads again."""
    d = decode(log, fallback_time)
    return d.select(
        "seq", "key", "log_ts", "status", "name", "amount", "time", "time_ok",
        F.when(F.col("status").isin(*REJECT_REASONS), F.col("value")).alias("value"),
    )


def balances_as_of(log: DataFrame, cut: int, fallback_time: Column | None = None) -> DataFrame:
    """Balances over the records with ``seq <= cut``."""
    return account_balances(log.where(F.col("seq") <= F.lit(cut)), fallback_time)


def running_balances(log: DataFrame, fallback_time: Column | None = None,
                     width: int = RANGE_WIDTH) -> DataFrame:
    """One row per accepted transaction: ``seq``, ``name`` and the account's
    ``count``, ``balance`` and ``time`` up to and including it.

    A running scan per account split into seq ranges (see
    :mod:`kelp.operators.scan`); copies are dropped inside its shuffle."""
    tx = accepted(log, fallback_time).select("seq", "name", "amount", "time")
    out = keyed_running(
        tx, ["name"], ["seq"],
        {"count": Running("count"), "balance": Running("sum", "amount"),
         "latest": Running("max", "time")},
        distinct_rows=True, width=width,
    )
    return out.select("seq", "name", F.col("count").cast("bigint").alias("count"), "balance",
                      _floor_epoch(F.col("latest")).alias("time"))


def daily_closing_balances(log: DataFrame, fallback_time: Column | None = None) -> DataFrame:
    """Each account's balance at the end of every UTC day on which it had an
    accepted transaction: ``name``, ``day``, ``count``, ``balance``, ``time`` over
    all transactions with a record time up to that day, whenever they arrived.

    Days are summed first, so the running totals are over one row per account
    and day."""
    tx = one_per_seq(accepted(log, fallback_time, extra=("log_ts",))).withColumn("day", utc_day(F.col("log_ts")))
    days = tx.groupBy("name", "day").agg(F.count(F.lit(1)).alias("count"), F.sum("amount").alias("balance"),
                                         F.max("time").alias("time"))
    upto = Window.partitionBy("name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("name", "day", F.sum("count").over(upto).alias("count"), F.sum("balance").over(upto).alias("balance"),
                       _floor_epoch(F.max("time").over(upto)).alias("time"))


def balance_document(count: Column, balance: Column, time: Column) -> Column:
    """``{"count":C,"balance":B,"time":"T"}`` with no spaces."""
    return F.concat(
        F.lit('{"count":'), count.cast("string"),
        F.lit(',"balance":'), double_text(balance),
        F.lit(',"time":"'), instant_text(time), F.lit('"}'),
    )


def balance_changelog_json(log: DataFrame, fallback_time: Column | None = None,
                           width: int = RANGE_WIDTH) -> DataFrame:
    """Running balances as keyed JSON records: ``seq``, ``key`` (name),
    ``value``."""
    return balance_records(running_balances(log, fallback_time, width))


def balance_records(updates: DataFrame) -> DataFrame:
    """Rows of :func:`running_balances` as keyed JSON records."""
    return updates.select("seq", F.col("name").alias("key"),
                          balance_document(F.col("count"), F.col("balance"), F.col("time")).alias("value"))


def account_balances_json(log: DataFrame, fallback_time: Column | None = None,
                          width: int = RANGE_WIDTH) -> DataFrame:
    """The compacted accounts log: the last balance document per name."""
    changelog = balance_changelog_json(log, fallback_time, width)
    return changelog.groupBy("key").agg(F.max_by("value", "seq").alias("value"))


def late_transactions(log: DataFrame, fallback_time: Column | None = None,
                      width: int = RANGE_WIDTH) -> DataFrame:
    """Accepted transactions dated before the account's stored time (the
    later of the epoch and the latest earlier time): ``seq``, ``name``,
    ``time``, ``stored_time``."""
    tx = accepted(log, fallback_time).select("seq", "name", "time")
    out = keyed_running(tx, ["name"], ["seq"], {"before": Running("max", "time", before=True)},
                        distinct_rows=True, width=width)
    stored = F.coalesce(_floor_epoch(F.col("before")), epoch())
    return out.select("seq", "name", "time", stored.alias("stored_time")).where(
        F.col("time") < F.col("stored_time")
    )


def lowest_running_balance(log: DataFrame, fallback_time: Column | None = None,
                           width: int = RANGE_WIDTH) -> DataFrame:
    """``name``, ``lowest`` running balance, ``lowest_seq`` (first reached),
    ``final`` balance and ``overdrawn``."""
    rb = running_balances(log, fallback_time, width)
    return rb.groupBy("name").agg(
        F.min("balance").alias("lowest"),
        F.min_by("seq", F.struct("balance", "seq")).alias("lowest_seq"),
        F.max_by("balance", "seq").alias("final"),
    ).withColumn("overdrawn", F.col("lowest") < 0)


def _json_string(c: Column) -> Column:
    """``c`` as a JSON string literal, quotes included."""
    doc = F.to_json(F.struct(c.alias("v")))
    return F.substring(doc, F.lit(6), F.length(doc) - F.lit(6))


def transaction_document(name: Column, amount: Column, time_text: Column) -> Column:
    """``{"name":N,"amount":A,"time":"T"}`` with the amount rounded to 2 places."""
    return F.concat(
        F.lit('{"name":'), _json_string(name),
        F.lit(',"amount":'), double_text(round_half_even(amount)),
        F.lit(',"time":'), _json_string(time_text), F.lit("}"),
    )


def export_transactions(log: DataFrame, fallback_time: Column | None = None) -> DataFrame:
    """Accepted transactions as keyed records: ``seq``, ``key`` (name) and the
    JSON ``value``; the time is printed canonically when strict, else kept as
    written."""
    return transaction_records(exported_transactions(log, fallback_time))


def exported_transactions(log: DataFrame, fallback_time: Column | None = None) -> DataFrame:
    """Accepted transactions with the text of their time, one row per ``seq``."""
    return one_per_seq(accepted(log, fallback_time, extra=("time_text",)))


def transaction_records(tx: DataFrame) -> DataFrame:
    """Rows of :func:`exported_transactions` as keyed JSON records."""
    shown_time = F.when(F.col("time_ok"), instant_text(F.col("time"))).otherwise(F.col("time_text"))
    return tx.select("seq", F.col("name").alias("key"),
                     transaction_document(F.col("name"), F.col("amount"), shown_time).alias("value"))


def round_amounts(log: DataFrame, fallback_time: Column | None = None) -> DataFrame:
    """``seq``, ``amount``, ``rounded`` (2 places, half-even on the binary value)."""
    tx = decode_transactions(log, fallback_time)
    return tx.select("seq", "amount", round_half_even(F.col("amount")).alias("rounded"))


def normalize_times(log: DataFrame) -> DataFrame:
    """Records whose payload is an object with a text time: ``seq``,
    ``time_text``, ``time_ok``, ``instant`` (ms) and ``printed``."""
    d = decode(log, F.lit(None).cast("timestamp"))
    kept = keep_where(d, F.col("is_object") & F.col("time_is_text"),
                      ["seq", "time_text", "time_ok", "time"])
    return kept.select(
        "seq", "time_text", "time_ok",
        F.when(F.col("time_ok"), F.col("time")).alias("instant"),
        F.when(F.col("time_ok"), instant_text(F.col("time"))).alias("printed"),
    ).distinct()


def account_activity_by_day(log: DataFrame, fallback_time: Column | None = None) -> DataFrame:
    """Per account and UTC day of strict times (pre-1970 on 1970-01-01):
    ``transactions``, ``money_in``, ``money_out``, ``net``."""
    tx = decode_transactions(log, fallback_time).where(F.col("time_ok"))
    amount = F.col("amount")
    return tx.groupBy("name", utc_day(_floor_epoch(F.col("time"))).alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0.0)).alias("money_in"),
        F.coalesce(F.sum(F.when(amount < 0, amount)), F.lit(0.0)).alias("money_out"),
        F.sum(amount).alias("net"),
    )


def top_accounts_by_activity(log: DataFrame, k: int = 20,
                             fallback_time: Column | None = None) -> DataFrame:
    """The ``k`` accounts with the most accepted transactions (ties by name):
    ``rank``, ``name``, ``count``, ``balance``."""
    order = [F.col("count").desc(), F.col("name").asc()]
    top = account_balances(log, fallback_time).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "name", "count", "balance")


def name_case_variants(log: DataFrame, fallback_time: Column | None = None) -> DataFrame:
    """Names whose folded form (trimmed of spaces, case-folded) is shared with
    another name: ``folded``, ``name``, ``transactions``."""
    per_name = decode_transactions(log, fallback_time).groupBy("name").agg(
        F.count(F.lit(1)).alias("transactions")
    ).withColumn("folded", F.lower(F.trim(F.col("name"))))
    names = F.count(F.lit(1)).over(Window.partitionBy("folded"))
    return per_name.withColumn("_names", names).where(F.col("_names") > 1).select(
        "folded", "name", "transactions"
    )


def key_payload_mismatch(log: DataFrame, fallback_time: Column | None = None) -> DataFrame:
    """Accepted transactions whose record key is null or differs from the
    payload name: ``seq``, ``key``, ``name``."""
    tx = one_per_seq(accepted(log, fallback_time, extra=("key",)).select("seq", "key", "name"))
    return tx.where(F.col("key").isNull() | (F.col("key") != F.col("name")))


def approx_distinct_accounts(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts with an accepted transaction per UTC day of
    the record time."""
    tx = accepted(log, F.lit(None).cast("timestamp"), extra=("log_ts",)).select(
        utc_day(F.col("log_ts")).alias("day"), "name"
    )
    return distinct_estimate(tx, "day", "name", "accounts", rsd=rsd)


def approx_balance_quantiles(log: DataFrame, probs: tuple[float, ...] = DEFAULT_QUANTILES,
                             fallback_time: Column | None = None) -> DataFrame:
    """Approximate quantiles ``p`` -> ``value`` of the final account balances."""
    return quantiles(account_balances(log, fallback_time), "balance", list(probs))


def repeated_payloads(log: DataFrame, fallback_time: Column | None = None) -> DataFrame:
    """Records whose exact payload text appeared under a smaller ``seq``:
    ``seq``, ``first_seq``, ``accepted``.

    Payload text is bulky and rarely repeats, so repeats are first found on a
    96-bit fingerprint (two independent hashes) over narrow rows; only the
    records whose fingerprint occurs under more than one ``seq`` carry their
    text on, and the text itself decides equality among them. Adaptive
    execution splits a payload that repeats very often."""
    d = decode(log, fallback_time).withColumn("accepted", F.col("status") == ACCEPTED)
    records = keep_where(d, F.col("value").isNotNull(), ["seq", "value", "accepted"]).withColumns(
        {"_h1": F.xxhash64("value"), "_h2": F.hash("value")})
    fingerprints = (
        records.select("seq", "_h1", "_h2").distinct()
        .groupBy("_h1", "_h2").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1).select("_h1", "_h2")
    )
    candidates = records.join(fingerprints, ["_h1", "_h2"], "left_semi").select(
        "seq", "value", "accepted").distinct()
    first = candidates.groupBy("value").agg(F.min("seq").alias("first_seq"))
    return candidates.join(first, "value").where(F.col("seq") > F.col("first_seq")).select(
        "seq", "first_seq", "accepted"
    )


def _balance_step(acc: Column, tx: Column) -> Column:
    return F.struct(
        (acc["count"] + F.lit(1)).alias("count"),
        (acc["balance"] + tx["amount"]).alias("balance"),
        F.greatest(acc["time"], tx["time"]).alias("time"),
    )


def _balance_combine(acc: Column, part: Column) -> Column:
    return F.struct(
        (acc["count"] + part["count"]).alias("count"),
        (acc["balance"] + part["balance"]).alias("balance"),
        F.greatest(acc["time"], part["time"]).alias("time"),
    )


def balance_fold(log: DataFrame, fallback_time: Column | None = None,
                 width: int = 1 << 25) -> DataFrame:
    """Balances through the generic ordered fold: the account aggregator
    (count + 1, balance + amount, later time) started from (0, 0.0, epoch)."""
    tx = decode_transactions(log, fallback_time)
    init = F.struct(F.lit(0).cast("bigint").alias("count"), F.lit(0.0).alias("balance"),
                    epoch().alias("time"))
    folded = keyed_fold(tx, ["name"], ["seq"], ["amount", "time"], init,
                        _balance_step, _balance_combine, width=width)
    return folded.select("name", F.col("acc.count").alias("count"),
                         F.col("acc.balance").alias("balance"), F.col("acc.time").alias("time"))


def merge_balances(balances: DataFrame, merged_seq: int | None, log: DataFrame,
                   fallback_time: Column | None = None) -> DataFrame:
    """Merge the records after ``merged_seq`` into a balances table (``name``,
    ``count``, ``balance``, ``time``): existing names add their new count and
    balance and take the later time, new names are inserted. Records at or
    below ``merged_seq`` are ignored, so merging a slice twice changes
    nothing. One shuffle join on name (one row per name on each side)."""
    slice_ = log if merged_seq is None else log.where(F.col("seq") > F.lit(merged_seq))
    delta = account_balances(slice_, fallback_time).select(
        "name", F.col("count").alias("d_count"), F.col("balance").alias("d_balance"),
        F.col("time").alias("d_time"))
    joined = balances.join(delta, "name", "full_outer")
    return joined.select(
        "name",
        (F.coalesce(F.col("count"), F.lit(0)) + F.coalesce(F.col("d_count"), F.lit(0))).cast("bigint").alias("count"),
        F.when(F.col("balance").isNull(), F.col("d_balance"))
        .when(F.col("d_balance").isNull(), F.col("balance"))
        .otherwise(F.col("balance") + F.col("d_balance")).alias("balance"),
        F.greatest(F.col("time"), F.col("d_time")).alias("time"),
    )


# DuckDB statements of what several jobs above return (used by the tests).
# Each payload's fields are read with json_each, keeping the last occurrence
# of a repeated field, and classified by the same rules as the decoder.
DECODED_TRANSACTIONS_CTE = """
WITH raw AS (
  SELECT DISTINCT seq, key, value FROM bank_transactions
), obj AS (
  SELECT *, CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
  FROM raw
), fields AS (
  SELECT o.seq, e.key AS field, e.type AS jtype, e.value AS jvalue
  FROM obj o, json_each(CASE WHEN o.is_object THEN o.value ELSE '{}' END) e
  WHERE e.key IN ('name', 'amount', 'time')
  QUALIFY row_number() OVER (PARTITION BY o.seq, e.key ORDER BY e.id DESC) = 1
), wide AS (
  SELECT o.seq, o.key, o.value, o.is_object,
         max(CASE WHEN field = 'name' THEN jtype END) AS name_type,
         max(CASE WHEN field = 'name' THEN jvalue END) AS name_json,
         max(CASE WHEN field = 'amount' THEN jtype END) AS amount_type,
         max(CASE WHEN field = 'amount' THEN jvalue END) AS amount_json,
         max(CASE WHEN field = 'time' THEN jtype END) AS time_type
  FROM obj o LEFT JOIN fields f ON f.seq = o.seq
  GROUP BY o.seq, o.key, o.value, o.is_object
), typed AS (
  SELECT *,
         CASE WHEN name_type = 'VARCHAR' THEN name_json ->> '$' ELSE CAST(name_json AS VARCHAR) END AS name,
         CASE WHEN amount_type = 'VARCHAR' THEN TRY_CAST(trim(amount_json ->> '$') AS DOUBLE)
              WHEN amount_type IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN TRY_CAST(CAST(amount_json AS VARCHAR) AS DOUBLE)
         END AS amount
  FROM wide
), decoded AS (
  SELECT *,
         CASE WHEN value IS NULL THEN 'dropped'
              WHEN NOT is_object THEN 'malformed_json'
              WHEN name_type IS NULL OR (name_type = 'VARCHAR' AND name = '') THEN 'dropped'
              WHEN name_type IN ('NULL', 'OBJECT', 'ARRAY') THEN 'bad_name'
              WHEN amount IS NULL THEN 'bad_amount'
              WHEN time_type IS NULL OR time_type = 'NULL' THEN 'missing_time'
              ELSE 'accepted' END AS status
  FROM typed
)
"""

REJECTED_TRANSACTIONS_SQL = DECODED_TRANSACTIONS_CTE + """
SELECT seq, value, status AS reason FROM decoded
WHERE status IN ('malformed_json', 'bad_name', 'bad_amount', 'missing_time')
"""

KEY_PAYLOAD_MISMATCH_SQL = DECODED_TRANSACTIONS_CTE + """
SELECT seq, key, name FROM decoded
WHERE status = 'accepted' AND (key IS NULL OR key <> name)
"""

NAME_CASE_VARIANTS_SQL = DECODED_TRANSACTIONS_CTE + f"""
, per_name AS (
  SELECT name, CAST(count(*) AS BIGINT) AS transactions, {fold_sql("trim(name, ' ')")} AS folded
  FROM decoded WHERE status = 'accepted' GROUP BY name
)
SELECT folded, name, transactions FROM per_name
QUALIFY count(*) OVER (PARTITION BY folded) > 1
"""

REPEATED_PAYLOADS_SQL = DECODED_TRANSACTIONS_CTE + """
SELECT seq, first_seq, accepted FROM (
  SELECT seq, status = 'accepted' AS accepted, min(seq) OVER (PARTITION BY value) AS first_seq
  FROM decoded WHERE value IS NOT NULL
) WHERE seq > first_seq
"""
