"""Entry functions of the jobs over the ``color_upserts`` log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kelp.jobs.common import COLOR_UPSERTS, log, output_dir
from kelp.plans import upserts


def latest_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.upserts.latest_by_key` over the ``color_upserts`` log of ``tables_dir``."""
    return upserts.latest_by_key(log(spark, tables_dir, COLOR_UPSERTS))


def upsert_color_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.upserts.upsert_color_counts` over the ``color_upserts`` log of ``tables_dir``."""
    return upserts.upsert_color_counts(log(spark, tables_dir, COLOR_UPSERTS))


def compact_upsert_log(spark: SparkSession, tables_dir: str,
                       out_dir: str | None = None) -> DataFrame:
    """The compacted log, written (one file set per key range) when a folder
    is available and read back."""
    compacted = upserts.compact_upsert_log(log(spark, tables_dir, COLOR_UPSERTS))
    target = output_dir(spark, "compact_upsert_log", out_dir)
    compacted.repartition("key").write.parquet(f"{target}/compacted")
    return spark.read.parquet(f"{target}/compacted")


def deleted_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.upserts.deleted_users` over the ``color_upserts`` log of ``tables_dir``."""
    return upserts.deleted_users(log(spark, tables_dir, COLOR_UPSERTS))


def user_color_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which color each user had, from when until when."""
    return upserts.user_color_history(log(spark, tables_dir, COLOR_UPSERTS))
