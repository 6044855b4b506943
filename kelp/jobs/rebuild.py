"""Rebuild the main tables from all logs in one run, and switch to them together.

Each run writes its tables to a folder of its own. Only if its control totals add up
does it add one row to the table of versions, which is what readers follow. So readers
see all old tables or all new ones, and a failed run leaves the old ones in place.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelp.jobs.common import BANK_TRANSACTIONS, COLOR_UPSERTS, COLOR_VOTES, TEXT_LINES, log, output_dir
from kelp.operators import one_per_seq
from kelp.plans import balances, upserts, votes, words

TABLES = ("word_count", "favorite_color_counts", "latest_by_key", "account_balances", "rejects")
BAD_VOTES = ("null_value", "missing_field")  # other votes that aren't accepted are dropped
VERSIONS = "number bigint, folder string"


class TotalsDoNotAddUp(Exception):
    """A run's control totals disagree; the tables in place were kept."""


def current_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Table ``name`` (one of ``TABLES``) of the newest complete run in ``target``."""
    folder = spark.read.schema(VERSIONS).parquet(f"{target}/versions").agg(F.max_by("folder", "number")).first()[0]
    return spark.read.parquet(f"{target}/{folder}/{name}")


def _totals(source: str, records: DataFrame, accepted: Column, rejected: Column) -> DataFrame:
    """Control totals of one log, from a row per delivery."""
    per_seq = records.select("seq", accepted.alias("a"), rejected.alias("r")).groupBy("seq").agg(
        F.count(F.lit(1)).alias("rows"), F.max("a").alias("a"), F.max("r").alias("r"))

    def total(column: Column) -> Column:
        return F.coalesce(F.sum(column.cast("bigint")), F.lit(0)).cast("bigint")

    return per_seq.agg(
        total(F.col("rows")).alias("rows"), F.count(F.lit(1)).alias("records"), total(F.col("a")).alias("accepted"),
        total(~F.col("a") & ~F.col("r")).alias("dropped"), total(F.col("r")).alias("rejected"),
    ).select(F.lit(source).alias("source"), "*")


def _check(spark: SparkSession, folder: str, totals: DataFrame) -> None:
    """Compare what the tables hold with the totals of the logs."""
    rejects = {r.source: r["count"] for r in spark.read.parquet(f"{folder}/rejects").groupBy("source").count().collect()}
    applied = spark.read.parquet(f"{folder}/account_balances").agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    for t in totals.collect():  # one row per log
        if t.accepted + t.dropped + t.rejected != t.records:
            raise TotalsDoNotAddUp(f"{t.source}: {t.accepted} + {t.dropped} + {t.rejected} records of {t.records}")
        if rejects.get(t.source, 0) != t.rejected:
            raise TotalsDoNotAddUp(f"{t.source}: {rejects.get(t.source, 0)} rejects written, {t.rejected} expected")
        if t.source == BANK_TRANSACTIONS and applied != t.accepted:
            raise TotalsDoNotAddUp(f"balances hold {applied} transactions, {t.accepted} were accepted")


def rebuild_all_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the tables of ``TABLES`` below ``out_dir`` (see ``current_table``).

    Returns one row per log: ``source``, ``rows``, ``records`` (distinct ``seq``) and how
    many of these were ``accepted``, ``dropped`` and ``rejected``. Raises
    ``TotalsDoNotAddUp`` before the switch if they disagree with each other or with
    what was written. A run over the same logs gives equal tables, whatever ran before.
    """
    target = output_dir(spark, "rebuild_all_tables", out_dir)
    run = f"run-{uuid.uuid4().hex}"
    folder = f"{target}/{run}"
    lines, vote_log, upsert_log = (log(spark, tables_dir, name) for name in (TEXT_LINES, COLOR_VOTES, COLOR_UPSERTS))
    balances.typed_records(log(spark, tables_dir, BANK_TRANSACTIONS)).write.parquet(f"{folder}/decoded")  # payloads are parsed once
    decoded = spark.read.parquet(f"{folder}/decoded")
    status = F.col("status")

    words.word_count(lines).write.parquet(f"{folder}/word_count")
    votes.favorite_color_counts(vote_log).write.parquet(f"{folder}/favorite_color_counts")
    upserts.latest_by_key(upsert_log).write.parquet(f"{folder}/latest_by_key")
    accepted = decoded.where(status == "accepted").select(*balances.TX_COLUMNS)
    balances.aggregate_balances(one_per_seq(accepted)).write.parquet(f"{folder}/account_balances")
    bad = {
        TEXT_LINES: words.rejected_lines(lines), COLOR_VOTES: votes.rejected_votes(vote_log),
        BANK_TRANSACTIONS: decoded.where(status.isin(*balances.REJECT_REASONS)).select("seq", "value", status.alias("reason")).distinct(),
    }
    for source, rows in bad.items():
        rows.select(F.lit(source).alias("source"), "seq", "value", "reason").write.mode("append").parquet(f"{folder}/rejects")

    vote_outcome = votes.decode_votes(vote_log)
    totals = [
        _totals(TEXT_LINES, lines, F.col("value").isNotNull(), F.col("value").isNull()),
        _totals(COLOR_VOTES, vote_outcome, F.col("status") == "accepted", F.col("status").isin(*BAD_VOTES)),
        _totals(COLOR_UPSERTS, upsert_log, F.col("key").isNotNull(), F.lit(False)),
        _totals(BANK_TRANSACTIONS, decoded, status == "accepted", status.isin(*balances.REJECT_REASONS)),
    ]
    for part in totals:
        part.write.mode("append").parquet(f"{folder}/totals")
    result = spark.read.parquet(f"{folder}/totals")
    _check(spark, folder, result)

    version = spark.createDataFrame([(time.time_ns(), run)], VERSIONS)
    version.coalesce(1).write.mode("append").parquet(f"{target}/versions")  # one file, so the switch is one rename
    return result
