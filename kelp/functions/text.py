"""Case folding and tokenizing of text values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_case(value: Column) -> Column:
    """Lower-case with locale-independent Unicode full case mapping.

    Spark's ``lower`` maps 'İ' to 'i' plus U+0307 and a word-final capital
    sigma to 'ς', independent of the JVM's locale. Nulls stay null.
    """
    return F.lower(value)


def tokens(value: Column) -> Column:
    """The ordered tokens of a text value: case-folded, split on U+0020 only.

    An empty value gives one empty token; a value of only spaces gives none;
    otherwise trailing spaces are dropped and every remaining space separates,
    so leading and doubled spaces give empty tokens. Tabs, newlines, no-break
    spaces and punctuation stay inside tokens. A null value gives null (no
    tokens once exploded).
    """
    low = fold_case(value)
    trimmed = F.rtrim(low)  # rtrim removes U+0020 only
    return (
        F.when(low == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
