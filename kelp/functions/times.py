"""Instants: strict ISO-8601 parsing, millisecond truncation, UTC days, printing.

All functions work on epoch arithmetic and do not depend on the session time
zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
EPOCH = "1970-01-01 00:00:00+00:00"

# YYYY-MM-DDTHH:MM:SS, an optional fraction of 1 to 9 digits, then Z.
STRICT_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"


def epoch() -> Column:
    """1970-01-01T00:00:00Z as a timestamp."""
    return F.lit(EPOCH).cast("timestamp")


def is_strict_instant(text: Column) -> Column:
    """True when ``text`` is a strict UTC instant that names a real time."""
    return (
        text.isNotNull()
        & text.rlike(STRICT_INSTANT)
        & text.try_cast("timestamp").isNotNull()
    )


def millis_instant(text: Column) -> Column:
    """Parse a strict instant and cut it to milliseconds: fraction digits past
    the third are dropped, never rounded. Null when ``text`` is not strict."""
    ts = text.try_cast("timestamp")
    return F.when(is_strict_instant(text), F.timestamp_millis(F.unix_millis(ts)))


def _floor_div(x: Column, d: int) -> Column:
    """Integer floor of ``x / d`` (exact for any 64-bit ``x``)."""
    return F.call_function("div", x - F.pmod(x, F.lit(d)), F.lit(d))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(_floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def instant_text(ts: Column) -> Column:
    """Print an instant as YYYY-MM-DDTHH:MM:SS, then .mmm only when the
    milliseconds are not zero, then Z (UTC)."""
    micros = F.unix_micros(ts)
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    millis_of_day = (of_day / 1000).cast("bigint")
    hh = (millis_of_day / 3_600_000).cast("int")
    mm = ((millis_of_day / 60_000) % 60).cast("int")
    ss = ((millis_of_day / 1000) % 60).cast("int")
    ms = (millis_of_day % 1000).cast("int")

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    frac = F.when(ms != 0, F.concat(F.lit("."), F.lpad(ms.cast("string"), 3, "0"))).otherwise(F.lit(""))
    return F.when(
        ts.isNotNull(),
        F.concat(
            F.date_format(utc_day(ts), "yyyy-MM-dd"), F.lit("T"),
            two(hh), F.lit(":"), two(mm), F.lit(":"), two(ss), frac, F.lit("Z"),
        ),
    )
