"""Shared pieces of the DuckDB statements that state what jobs return.

The statements run over views named after the logs (``text_lines``,
``color_votes``, ``color_upserts``, ``bank_transactions``); the tests compare
each job with its statement. DuckDB's ``lower`` uses simple case mapping, so
``fold_sql`` first applies the two full-mapping rules that differ ('İ'
becomes 'i' plus U+0307; a capital sigma ending a word becomes 'ς').
"""

from __future__ import annotations

# Characters the final-sigma rule skips over (case-ignorable): apostrophes,
# period, colon, middle dot, combining marks, format characters, modifiers
# (the apostrophe doubled, as it sits in a SQL string literal).
CASE_IGNORABLE = "''’.:·\\p{Mn}\\p{Me}\\p{Cf}\\p{Lm}\\p{Sk}"


def fold_sql(x: str) -> str:
    """DuckDB expression folding ``x`` with full Unicode case mapping."""
    ci = CASE_IGNORABLE
    final_sigma = (
        f"'(\\pL[{ci}]*)Σ([{ci}]*)([^\\pL{ci}]|$)', '\\1ς\\2\\3', 'g'"
    )
    return f"lower(regexp_replace(replace({x}, 'İ', 'i̇'), {final_sigma}))"


def utc_day_sql(ts: str) -> str:
    """DuckDB expression for the UTC date of timestamp ``ts``."""
    return f"(DATE '1970-01-01' + CAST(epoch_us({ts}) // 86400000000 AS INTEGER))"
