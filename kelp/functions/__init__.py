"""Column expressions shared by the jobs. All run inside the JVM."""

from kelp.functions.delimited import field, only_empty_fields_after_first
from kelp.functions.text import fold_case, tokens
from kelp.functions.times import instant_text, is_strict_instant, millis_instant, utc_day
from kelp.functions.wire import bytes_to_long, long_to_bytes

__all__ = [
    "bytes_to_long",
    "field",
    "fold_case",
    "instant_text",
    "is_strict_instant",
    "long_to_bytes",
    "millis_instant",
    "only_empty_fields_after_first",
    "tokens",
    "utc_day",
]
