"""Entry functions of the input-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kelp.jobs.common import BANK_TRANSACTIONS, COLOR_UPSERTS, COLOR_VOTES, TEXT_LINES, log
from kelp.plans import quality


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reject_summary(
        log(spark, tables_dir, TEXT_LINES),
        log(spark, tables_dir, COLOR_VOTES),
        log(spark, tables_dir, BANK_TRANSACTIONS),
    )


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = (COLOR_VOTES, COLOR_UPSERTS, BANK_TRANSACTIONS)
    return quality.duplicate_deliveries({n: log(spark, tables_dir, n) for n in names})
