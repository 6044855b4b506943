"""Keyed operators over logs and tables."""

from kelp.operators.counts import count_current, keyed_count, signed_moves
from kelp.operators.dedupe import one_per_seq
from kelp.operators.fold import keyed_fold
from kelp.operators.latest import compact, current_table, last_non_null, latest_per_key
from kelp.operators.select import fail_on_rejects, keep_where
from kelp.operators.sketches import distinct_estimate, frequent_items, quantiles

__all__ = [
    "compact",
    "count_current",
    "current_table",
    "distinct_estimate",
    "fail_on_rejects",
    "frequent_items",
    "keyed_count",
    "keyed_fold",
    "keep_where",
    "last_non_null",
    "latest_per_key",
    "one_per_seq",
    "quantiles",
    "signed_moves",
]
