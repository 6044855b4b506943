"""Fields of delimited text lines, taken as written (no quoting, no trimming)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def field(value: Column, index: int, sep: str = ",") -> Column:
    """The ``index``-th (1-based) field of ``value`` split on the literal ``sep``;
    an empty string when there are fewer fields."""
    return F.split_part(value, F.lit(sep), F.lit(index))


def only_empty_fields_after_first(value: Column, sep: str = ",") -> Column:
    """True when ``value`` holds ``sep`` and every field after the first is empty
    (``ann,``, ``ann,,``, ``,``)."""
    first_cut = F.instr(value, sep)
    tail = F.substr(value, first_cut + 1)
    return (first_cut > 0) & (F.replace(tail, F.lit(sep), F.lit("")) == "")
