"""Building small logs for tests."""

from __future__ import annotations

import datetime as dt

from kelp.sources import LOG_SCHEMA

BASE_TS = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)


def make_log(spark, values, keys=None, ts=None, copies=()):
    """A log DataFrame from ``values`` (one record per value, ``seq`` = index).

    ``keys`` and ``ts`` optionally give each record's key and time;
    ``copies`` lists indexes whose record is delivered twice.
    """
    rows = []
    for i, v in enumerate(values):
        key = keys[i] if keys is not None else None
        t = ts[i] if ts is not None else BASE_TS + dt.timedelta(minutes=i)
        rows.append((i, i % 3, 1000 + i, t, key, v))
        if i in copies:
            rows.append((i, i % 3, 1000 + i, t, key, v))
    return spark.createDataFrame(rows, LOG_SCHEMA)
