"""Entry functions of the account-balance jobs over ``bank_transactions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelp.jobs.common import BANK_TRANSACTIONS, log, middle_seq, output_dir
from kelp.operators import one_per_seq
from kelp.plans import activity, audits, balances, exact


def _tx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log(spark, tables_dir, BANK_TRANSACTIONS)


def decode_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.balances.decode_transactions` over the ``bank_transactions`` log of ``tables_dir``."""
    return balances.decode_transactions(_tx(spark, tables_dir))


def rejected_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.balances.rejected_transactions` over the ``bank_transactions`` log of ``tables_dir``."""
    return balances.rejected_transactions(_tx(spark, tables_dir))


def account_balances(spark: SparkSession, tables_dir: str,
                     out_dir: str | None = None) -> DataFrame:
    """Balances per account. When a folder is available, the log is decoded
    once into a typed table partitioned by outcome; the rejects table and the
    balances table (keyed by name) are written from it, and the balances are
    read back."""
    raw = _tx(spark, tables_dir)
    target = output_dir(spark, "account_balances", out_dir)
    balances.typed_records(raw).write.partitionBy("status").parquet(f"{target}/decoded")
    decoded = spark.read.parquet(f"{target}/decoded")
    rejects = decoded.where(F.col("status").isin(*balances.REJECT_REASONS)).select(
        "seq", "value", F.col("status").alias("reason")).distinct()
    rejects.write.parquet(f"{target}/rejects")
    accepted = decoded.where(F.col("status") == "accepted").select(*balances.TX_COLUMNS)
    result = balances.aggregate_balances(balances.one_per_seq(accepted))
    result.repartition("name").write.parquet(f"{target}/balances")
    return spark.read.parquet(f"{target}/balances")


def running_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.balances.running_balances` over the ``bank_transactions`` log of ``tables_dir``."""
    return balances.running_balances(_tx(spark, tables_dir))


def balance_changelog_json(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Balance updates as keyed JSON records, written as an output log (in
    ``seq`` order) when a folder is available. The order is set before the records
    are formatted, since Spark computes what it sorts by range twice."""
    updates = balances.running_balances(_tx(spark, tables_dir))
    target = output_dir(spark, "balance_changelog_json", out_dir)
    balances.balance_records(updates.repartitionByRange("seq").sortWithinPartitions("seq")).write.parquet(f"{target}/accounts")
    return spark.read.parquet(f"{target}/accounts")


def daily_closing_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.balances.daily_closing_balances` over the ``bank_transactions`` log of ``tables_dir``."""
    return balances.daily_closing_balances(_tx(spark, tables_dir))


def account_balances_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.balances.account_balances_json` over the ``bank_transactions`` log of ``tables_dir``."""
    return balances.account_balances_json(_tx(spark, tables_dir))


def late_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.balances.late_transactions` over the ``bank_transactions`` log of ``tables_dir``."""
    return balances.late_transactions(_tx(spark, tables_dir))


def lowest_running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.balances.lowest_running_balance` over the ``bank_transactions`` log of ``tables_dir``."""
    return balances.lowest_running_balance(_tx(spark, tables_dir))


def export_transactions(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Accepted transactions as keyed JSON records, written in ``seq`` order
    when a folder is available."""
    transactions = balances.exported_transactions(_tx(spark, tables_dir))
    target = output_dir(spark, "export_transactions", out_dir)
    balances.transaction_records(transactions.repartitionByRange("seq").sortWithinPartitions("seq")).write.parquet(f"{target}/transactions")
    return spark.read.parquet(f"{target}/transactions")


def round_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.balances.round_amounts` over the ``bank_transactions`` log of ``tables_dir``."""
    return balances.round_amounts(_tx(spark, tables_dir))


def normalize_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.balances.normalize_times` over the ``bank_transactions`` log of ``tables_dir``."""
    return balances.normalize_times(_tx(spark, tables_dir))


def account_activity_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.balances.account_activity_by_day` over the ``bank_transactions`` log of ``tables_dir``."""
    return balances.account_activity_by_day(_tx(spark, tables_dir))


def balances_as_of(spark: SparkSession, tables_dir: str, cut: int | None = None) -> DataFrame:
    """Run :func:`kelp.plans.balances.balances_as_of` over the ``bank_transactions`` log of ``tables_dir``."""
    raw = _tx(spark, tables_dir)
    return balances.balances_as_of(raw, middle_seq(raw) if cut is None else cut)


def top_accounts_by_activity(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """Run :func:`kelp.plans.balances.top_accounts_by_activity` over the ``bank_transactions`` log of ``tables_dir``."""
    return balances.top_accounts_by_activity(_tx(spark, tables_dir), k)


def name_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.balances.name_case_variants` over the ``bank_transactions`` log of ``tables_dir``."""
    return balances.name_case_variants(_tx(spark, tables_dir))


def key_payload_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.balances.key_payload_mismatch` over the ``bank_transactions`` log of ``tables_dir``."""
    return balances.key_payload_mismatch(_tx(spark, tables_dir))


def approx_distinct_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.balances.approx_distinct_accounts` over the ``bank_transactions`` log of ``tables_dir``."""
    return balances.approx_distinct_accounts(_tx(spark, tables_dir))


def approx_balance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.balances.approx_balance_quantiles` over the ``bank_transactions`` log of ``tables_dir``."""
    return balances.approx_balance_quantiles(_tx(spark, tables_dir))


def repeated_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.balances.repeated_payloads` over the ``bank_transactions`` log of ``tables_dir``."""
    return balances.repeated_payloads(_tx(spark, tables_dir))


def keyed_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account aggregator run through the generic ordered fold."""
    return balances.balance_fold(_tx(spark, tables_dir))


def incremental_balance_merge(spark: SparkSession, balances_dir: str, tables_dir: str,
                              out_dir: str) -> DataFrame:
    """Merge the transactions after a stored balances table's merged ``seq``.

    ``balances_dir`` holds ``balances`` (name, count, balance, time) and
    ``merged_seq`` (one row: merged_seq, and fallback_ms, the time in milliseconds
    that stands in for unreadable ones in every slice). The merged table and its
    new merged ``seq`` are written to ``out_dir`` in the same layout and read back."""
    table = spark.read.parquet(f"{balances_dir}/balances")
    merged_seq, fallback_ms = spark.read.parquet(f"{balances_dir}/merged_seq").select("merged_seq", "fallback_ms").first()
    raw = _tx(spark, tables_dir)
    merged = balances.merge_balances(table, merged_seq, raw, F.timestamp_millis(F.lit(fallback_ms)))
    merged.repartition("name").write.parquet(f"{out_dir}/balances")
    new_seq = raw.agg(F.max("seq")).first()[0]
    known = [s for s in (merged_seq, new_seq) if s is not None]
    top = max(known) if known else None
    spark.createDataFrame([(top, fallback_ms)], "merged_seq BIGINT, fallback_ms BIGINT").write.parquet(
        f"{out_dir}/merged_seq")
    return spark.read.parquet(f"{out_dir}/balances")


def recent_account_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every transaction with a valid time, how many the account made in the 24
    hours before and how much they moved, to check spending limits."""
    transactions = balances.decode_transactions(_tx(spark, tables_dir), F.lit(None).cast("timestamp"))
    return activity.recent_activity(transactions.where("time_ok"))


def exact_account_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's number of transactions and balance, equal to the last bit in every run."""
    return exact.exact_balances(exact.exact_parts(decode_transactions(spark, tables_dir)))


def balances_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every transaction with a valid time, the account's balance dated up to that day
    as it was known when the transaction arrived, for audits."""
    transactions = balances.decode_transactions(_tx(spark, tables_dir), F.lit(None).cast("timestamp"))
    return audits.balances_as_known(transactions.where("time_ok"))


def match_reversals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each withdrawal with the earlier deposit that it takes back, to reconcile corrections."""
    return audits.match_reversals(decode_transactions(spark, tables_dir))


def resend_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each account's balance is off because transactions were sent again."""
    sent = balances.accepted(_tx(spark, tables_dir), extra=("value",))
    return audits.resend_corrections(one_per_seq(sent.select("seq", "name", "amount", F.sha2("value", 256).alias("payload"))))
