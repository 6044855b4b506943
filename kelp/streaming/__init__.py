"""Streaming forms of the jobs: stateful, restartable, exactly-once output."""

from kelp.streaming.jobs import (
    compact_balances,
    compact_color_counts,
    compact_latest_values,
    compact_word_counts,
    read_color_counts,
    read_current_balances,
    read_latest_values,
    read_running_balances,
    read_state,
    read_vote_log,
    read_word_count_changelog,
    read_word_counts,
    run_to_end,
    start_decoded_transactions,
    start_export_transactions,
    start_favorite_color_counts,
    start_latest_values,
    start_running_balances,
    start_upsert_color_counts,
    start_vote_log,
    start_word_count,
)
from kelp.streaming.landing import read_landed, start_landing

__all__ = [
    "compact_balances",
    "compact_color_counts",
    "compact_latest_values",
    "compact_word_counts",
    "read_color_counts",
    "read_current_balances",
    "read_landed",
    "read_latest_values",
    "read_running_balances",
    "read_state",
    "read_vote_log",
    "read_word_count_changelog",
    "read_word_counts",
    "run_to_end",
    "start_decoded_transactions",
    "start_export_transactions",
    "start_favorite_color_counts",
    "start_landing",
    "start_latest_values",
    "start_running_balances",
    "start_upsert_color_counts",
    "start_vote_log",
    "start_word_count",
]
