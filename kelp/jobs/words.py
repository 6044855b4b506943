"""Entry functions of the word-count jobs over ``text_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kelp.jobs.common import TEXT_LINES, log, middle_seq, output_dir
from kelp.plans import words


def word_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts of every word over the whole log. When a folder is available the
    counts table (keyed by word) and the rejects table are written there and
    the counts are read back from storage."""
    lines = log(spark, tables_dir, TEXT_LINES)
    counts = words.word_count(lines)
    target = output_dir(spark, "word_count", out_dir)
    words.rejected_lines(lines).write.parquet(f"{target}/rejects")
    counts.hint("rebalance").write.parquet(f"{target}/counts")
    return spark.read.parquet(f"{target}/counts")


def word_count_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.words.word_count_updates` over the ``text_lines`` log of ``tables_dir``."""
    return words.word_count_updates(log(spark, tables_dir, TEXT_LINES))


def word_count_wire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.words.word_count_wire` over the ``text_lines`` log of ``tables_dir``."""
    return words.word_count_wire(log(spark, tables_dir, TEXT_LINES))


def word_count_as_of(spark: SparkSession, tables_dir: str, cut: int | None = None) -> DataFrame:
    """Run :func:`kelp.plans.words.word_count_as_of` over the ``text_lines`` log of ``tables_dir``."""
    lines = log(spark, tables_dir, TEXT_LINES)
    return words.word_count_as_of(lines, middle_seq(lines) if cut is None else cut)


def word_count_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.words.word_count_by_day` over the ``text_lines`` log of ``tables_dir``."""
    return words.word_count_by_day(log(spark, tables_dir, TEXT_LINES))


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.words.tokenize_lines` over the ``text_lines`` log of ``tables_dir``."""
    return words.tokenize_lines(log(spark, tables_dir, TEXT_LINES))


def lower_case_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.words.lower_case_text` over the ``text_lines`` log of ``tables_dir``."""
    return words.lower_case_text(log(spark, tables_dir, TEXT_LINES))


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """Run :func:`kelp.plans.words.top_words` over the ``text_lines`` log of ``tables_dir``."""
    return words.top_words(log(spark, tables_dir, TEXT_LINES), k)


def top_words_by_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Run :func:`kelp.plans.words.top_words_by_day` over the ``text_lines`` log of ``tables_dir``."""
    return words.top_words_by_day(log(spark, tables_dir, TEXT_LINES), k)


def distinct_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.words.distinct_word_count` over the ``text_lines`` log of ``tables_dir``."""
    return words.distinct_word_count(log(spark, tables_dir, TEXT_LINES))


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.words.rejected_lines` over the ``text_lines`` log of ``tables_dir``."""
    return words.rejected_lines(log(spark, tables_dir, TEXT_LINES))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`kelp.plans.words.approx_distinct_words` over the ``text_lines`` log of ``tables_dir``."""
    return words.approx_distinct_words(log(spark, tables_dir, TEXT_LINES))


def approx_top_words(spark: SparkSession, tables_dir: str, share: float = 0.001,
                     error: float = 0.0001) -> DataFrame:
    """Run :func:`kelp.plans.words.approx_top_words` over the ``text_lines`` log of ``tables_dir``."""
    return words.approx_top_words(log(spark, tables_dir, TEXT_LINES), share, error)


def next_words(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The words that most often follow each word, for search suggestions."""
    return words.next_words(log(spark, tables_dir, TEXT_LINES), k)


def line_keywords(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The words that set each line apart from the others, for tagging and search."""
    return words.line_keywords(log(spark, tables_dir, TEXT_LINES), k)
