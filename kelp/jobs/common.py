"""Shared pieces of the entry functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelp.session import work_dir
from kelp.sources import read_log, table_path

TEXT_LINES = "text_lines"
COLOR_VOTES = "color_votes"
COLOR_UPSERTS = "color_upserts"
BANK_TRANSACTIONS = "bank_transactions"


def log(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read log table ``name`` from ``tables_dir`` with the declared schema."""
    return read_log(spark, table_path(tables_dir, name))


def middle_seq(df: DataFrame) -> int:
    """A cut point in the middle of a log: halfway between its least and
    greatest ``seq`` (one aggregate row reaches the driver)."""
    lo, hi = df.agg(F.min("seq"), F.max("seq")).first()
    return 0 if lo is None else (int(lo) + int(hi)) // 2


def output_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    """Where a job writes its tables: ``out_dir`` when given, else a fresh
    folder under the session's shared folder."""
    return out_dir or work_dir(spark, job)
