"""Wire encodings of keyed-log values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def long_to_bytes(n: Column) -> Column:
    """A 64-bit integer as exactly 8 bytes, two's-complement big-endian
    (3 -> 00 00 00 00 00 00 00 03)."""
    return F.unhex(F.lpad(F.hex(n.cast("bigint")), 16, "0"))


def bytes_to_long(b: Column) -> Column:
    """Decode 8 big-endian two's-complement bytes into a 64-bit integer."""
    return F.conv(F.hex(b), 16, -10).cast("bigint")
