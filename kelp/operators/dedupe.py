"""One record per ``seq``.

A replayed batch delivers some records twice, as identical rows with the same
``seq``. Because the copies are identical, dropping duplicate rows leaves one
row per ``seq``; this plans as a hash aggregate on the row (no sort), and
callers apply it to the narrow decoded columns rather than to raw payloads.

Grouping normalizes floating-point keys (``-0.0`` becomes ``0.0``), so
double columns take part as their exact text and are read back afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def one_per_seq(df: DataFrame) -> DataFrame:
    """Keep one copy of each record (rows sharing a ``seq`` are copies)."""
    floats = {f.name: f.dataType for f in df.schema.fields
              if isinstance(f.dataType, (DoubleType, FloatType))}
    if not floats:
        return df.distinct()
    as_text = df.select(*[F.col(c).cast("string").alias(c) if c in floats else F.col(c)
                          for c in df.columns]).distinct()
    return as_text.select(*[F.col(c).cast(floats[c]).alias(c) if c in floats else F.col(c)
                            for c in df.columns])
