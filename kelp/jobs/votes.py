"""Entry functions of the favorite-color jobs over ``color_votes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelp.jobs.common import COLOR_UPSERTS, COLOR_VOTES, log, middle_seq, output_dir
from kelp.plans import recorded, upserts, votes


def _vote_log(spark: SparkSession, tables_dir: str, job: str, out_dir: str | None):
    """The accepted votes, written as an intermediate log keyed by user and
    read back when a folder is available; rejects are written beside it."""
    raw = log(spark, tables_dir, COLOR_VOTES)
    accepted = votes.accepted_votes(raw)
    target = output_dir(spark, job, out_dir)
    votes.rejected_votes(raw).write.parquet(f"{target}/rejects")
    (accepted.select("seq", F.col("user").alias("key"), "user", "color", "log_ts")
     .distinct().hint("rebalance", F.col("key")).write.parquet(f"{target}/vote_log"))
    written = spark.read.parquet(f"{target}/vote_log").select("seq", "log_ts", "user", "color")
    return raw, written, target


def parse_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.votes.parse_votes` over the ``color_votes`` log of ``tables_dir``."""
    return votes.parse_votes(log(spark, tables_dir, COLOR_VOTES))


def rejected_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.votes.rejected_votes` over the ``color_votes`` log of ``tables_dir``."""
    return votes.rejected_votes(log(spark, tables_dir, COLOR_VOTES))


def current_user_colors(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Each user's current color, read from the intermediate vote log."""
    _, vote_log, _ = _vote_log(spark, tables_dir, "current_user_colors", out_dir)
    return votes.current_user_colors(vote_log)


def favorite_color_counts(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Users per current color (zeros kept); the counts table is written next
    to the vote log when a folder is available."""
    raw, vote_log, target = _vote_log(spark, tables_dir, "favorite_color_counts", out_dir)
    counts = votes.favorite_color_counts(raw, votes=vote_log)
    counts.write.parquet(f"{target}/counts")
    return spark.read.parquet(f"{target}/counts")


def favorite_color_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.votes.favorite_color_changelog` over the ``color_votes`` log of ``tables_dir``."""
    return votes.favorite_color_changelog(log(spark, tables_dir, COLOR_VOTES))


def favorite_color_counts_as_of(spark: SparkSession, tables_dir: str,
                                cut: int | None = None) -> DataFrame:
    """Run :func:`kelp.plans.votes.favorite_color_counts_as_of` over the ``color_votes`` log of ``tables_dir``."""
    raw = log(spark, tables_dir, COLOR_VOTES)
    return votes.favorite_color_counts_as_of(raw, middle_seq(raw) if cut is None else cut)


def favorite_color_wire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.votes.favorite_color_wire` over the ``color_votes`` log of ``tables_dir``."""
    return votes.favorite_color_wire(log(spark, tables_dir, COLOR_VOTES))


def color_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.votes.color_share` over the ``color_votes`` log of ``tables_dir``."""
    return votes.color_share(log(spark, tables_dir, COLOR_VOTES))


def vote_changes_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.votes.vote_changes_per_user` over the ``color_votes`` log of ``tables_dir``."""
    return votes.vote_changes_per_user(log(spark, tables_dir, COLOR_VOTES))


def color_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.votes.color_transitions` over the ``color_votes`` log of ``tables_dir``."""
    return votes.color_transitions(log(spark, tables_dir, COLOR_VOTES))


def color_votes_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.votes.color_votes_by_day` over the ``color_votes`` log of ``tables_dir``."""
    return votes.color_votes_by_day(log(spark, tables_dir, COLOR_VOTES))


def approx_distinct_voters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.votes.approx_distinct_voters` over the ``color_votes`` log of ``tables_dir``."""
    return votes.approx_distinct_voters(log(spark, tables_dir, COLOR_VOTES))


def keyed_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.votes.keyed_count_distinct` over the ``color_votes`` log of ``tables_dir``."""
    return votes.keyed_count_distinct(log(spark, tables_dir, COLOR_VOTES))


def reconcile_user_colors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where users' current colors by vote differ from those that the other system has on record."""
    return recorded.reconcile_user_colors(current_user_colors(spark, tables_dir), upserts.latest_by_key(log(spark, tables_dir, COLOR_UPSERTS)))


def votes_with_recorded_color(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vote with the color that the other system had on record for the user at that time."""
    cast = votes.accepted_votes(log(spark, tables_dir, COLOR_VOTES)).distinct()
    return recorded.votes_with_recorded_color(cast, log(spark, tables_dir, COLOR_UPSERTS))
