"""Word counts over a log of text lines.

A line's tokens are its value case-folded and split on U+0020 only (see
:func:`kelp.functions.tokens`); the record key is ignored. Counting is a
hash aggregate that combines map-side, so frequent words are reduced before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kelp.functions import fold_case, long_to_bytes, tokens, utc_day
from kelp.operators import (
    Running,
    distinct_estimate,
    fail_on_rejects,
    frequent_items,
    keyed_running,
)
from kelp.plans.sql_text import fold_sql, utc_day_sql

WORD_RANGE_WIDTH = 1 << 14  # seq values; short, as a line can hold a frequent word many times


def token_rows(log: DataFrame) -> DataFrame:
    """One row per token: ``seq``, ``log_ts``, ``pos`` (0-based) and ``word``."""
    return log.select(
        "seq", "log_ts", F.posexplode(tokens(F.col("value"))).alias("pos", "word")
    )


def tokenize_lines(log: DataFrame) -> DataFrame:
    """``seq``, ``pos``, ``token`` for every token of every line."""
    return token_rows(log).select("seq", F.col("pos").cast("int"), F.col("word").alias("token"))


def lower_case_text(log: DataFrame) -> DataFrame:
    """Each record's value case-folded (``seq``, ``value``); nulls stay null."""
    return log.select("seq", fold_case(F.col("value")).alias("value"))


def rejected_lines(log: DataFrame) -> DataFrame:
    """Records the word count cannot use: null values, reason ``null_value``."""
    return log.where(F.col("value").isNull()).select(
        "seq", "value", F.lit("null_value").alias("reason")
    )


def word_count(log: DataFrame, on_error: str = "reject") -> DataFrame:
    """``word``, ``count``: occurrences of every token over the whole log.
    With ``on_error="fail"`` a null value raises instead of being set aside."""
    if on_error == "fail":
        fail_on_rejects(rejected_lines(log)).collect()
    elif on_error != "reject":
        raise ValueError(f"on_error must be 'reject' or 'fail', not {on_error!r}")
    return token_rows(log).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_as_of(log: DataFrame, cut: int) -> DataFrame:
    """Word counts over the records with ``seq <= cut`` (pushed to the scan)."""
    return word_count(log.where(F.col("seq") <= F.lit(cut)))


def word_count_by_day(log: DataFrame) -> DataFrame:
    """``day``, ``word``, ``count`` per UTC day of the record time."""
    return (
        token_rows(log)
        .groupBy(utc_day(F.col("log_ts")).alias("day"), "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def word_count_wire(log: DataFrame) -> DataFrame:
    """Word counts as keyed records: UTF-8 word key, 8-byte big-endian count."""
    return word_count(log).select(
        F.col("word").alias("key"), long_to_bytes(F.col("count")).alias("value")
    )


def top_words(log: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ties by word; ``rank``, ``word``, ``count``.

    Plans as a per-partition top-k merged on one task (only k rows each)."""
    order = [F.col("count").desc(), F.col("word").asc()]
    top = word_count(log).orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "count"
    )


def top_words_by_day(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each UTC day (ties by word): ``day``,
    ``rank``, ``word``, ``count``. Ranking runs per day over that day's
    counts; a day's vocabulary, not its tokens, reaches one task."""
    counts = word_count_by_day(log)
    order = Window.partitionBy("day").orderBy(F.col("count").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("day", "rank", "word", "count")


def next_words(log: DataFrame, k: int = 3, parts: int = 64) -> DataFrame:
    """The ``k`` words that most often come right after each word in a line, ties by
    the next word: ``word``, ``rank``, ``next_word``, ``count`` and ``share`` of all
    pairs that the word starts.

    Followers are ranked in ``parts`` shares of each word first, and only the best of
    each share are ranked together, so those of a very frequent word never meet in one task."""
    pairs = log.select(tokens(F.col("value")).alias("t")).where(F.size("t") > 1).select(
        F.explode(F.expr("transform(sequence(0, size(t) - 2), i -> struct(t[i] as word, t[i + 1] as next_word))")).alias("p"))
    counts = pairs.groupBy("p.word", "p.next_word").agg(F.count(F.lit(1)).alias("count"))
    counts = counts.withColumn("_part", F.pmod(F.hash("next_word"), F.lit(parts)))
    order = [F.col("count").desc(), F.col("next_word").asc()]
    shares = Window.partitionBy("word", "_part")
    best = counts.select("*", F.row_number().over(shares.orderBy(*order)).alias("_place"), F.sum("count").over(shares).alias("_pairs"))
    total = F.sum(F.when(F.col("_place") == 1, F.col("_pairs"))).over(Window.partitionBy("word"))
    ranked = best.where(F.col("_place") <= k).select(
        "word", F.row_number().over(Window.partitionBy("word").orderBy(*order)).cast("int").alias("rank"),
        "next_word", "count", (F.col("count") / total).alias("share"))
    return ranked.where(F.col("rank") <= k)


def line_keywords(log: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` words that set each line apart from the others: ``seq``, ``rank``,
    ``word`` and ``score``, ties by word.

    The score is the word's occurrences in the line, times the logarithm of the number of
    lines with a token over those that hold the word, to 6 decimals. Lines without tokens give no row.
    The join on words has at most one row per line and word; adaptive execution splits very frequent words."""
    n_lines = log.where(F.size(tokens(F.col("value"))) > 0).agg(F.count_distinct("seq")).first()[0]
    inside = token_rows(log).groupBy("seq", "word").agg(F.count(F.lit(1)).alias("n"))
    lines = inside.groupBy("word").agg(F.count(F.lit(1)).alias("lines"))
    scored = inside.join(lines, "word").withColumn("score", F.round(F.col("n") * F.ln(F.lit(n_lines) / F.col("lines")), 6))
    best = Window.partitionBy("seq").orderBy(F.col("score").desc(), "word")
    return scored.select("seq", F.row_number().over(best).cast("int").alias("rank"), "word", "score").where(F.col("rank") <= k)


def distinct_word_count(log: DataFrame) -> DataFrame:
    """One row: distinct ``words``, all ``tokens``, ``lines`` with a value."""
    per_word = word_count(log).select(
        F.lit(1).alias("w"), F.col("count").alias("t"), F.lit(0).alias("l")
    )
    per_line = log.where(F.col("value").isNotNull()).select(
        F.lit(0).alias("w"), F.lit(0).cast("bigint").alias("t"), F.lit(1).alias("l")
    )
    return per_word.unionByName(per_line).agg(
        F.sum("w").cast("bigint").alias("words"),
        F.coalesce(F.sum("t"), F.lit(0)).cast("bigint").alias("tokens"),
        F.sum("l").cast("bigint").alias("lines"),
    )


def word_count_updates(log: DataFrame, width: int = WORD_RANGE_WIDTH) -> DataFrame:
    """The uncached changelog of the counts table: one row per token in
    (``seq``, ``pos``) order with the word's count up to and including it.

    A running count per word; a frequent word is split into seq ranges (see
    :mod:`kelp.operators.scan`)."""
    rows = token_rows(log).select("seq", F.col("pos").cast("int").alias("pos"), "word")
    out = keyed_running(rows, ["word"], ["seq", "pos"], {"count": Running("count")}, width=width)
    return out.select("seq", "pos", "word", F.col("count").cast("bigint").alias("count"))


def approx_distinct_words(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct tokens per UTC day, plus a row with ``day`` null for
    the whole log."""
    rows = token_rows(log).select(utc_day(F.col("log_ts")).alias("day"), "word")
    return distinct_estimate(rows, "day", "word", "words", rsd=rsd, with_total=True)


def approx_top_words(log: DataFrame, share: float = 0.001, error: float = 0.0001) -> DataFrame:
    """Words above ``share`` of all tokens with estimates within ``error``
    (bounded-memory summaries; see :func:`kelp.operators.frequent_items`)."""
    return frequent_items(token_rows(log).select("word"), "word", share, error)


# DuckDB statements of what the jobs above return (used by the tests).

_TOKENS = f"""
WITH folded AS (
  SELECT seq, log_ts, value, {fold_sql('value')} AS low FROM text_lines WHERE value IS NOT NULL
), split AS (
  SELECT seq, log_ts,
         CASE WHEN low = '' THEN ['']
              WHEN rtrim(low, ' ') = '' THEN CAST([] AS VARCHAR[])
              ELSE string_split(rtrim(low, ' '), ' ') END AS t
  FROM folded
), toks AS (
  SELECT seq, log_ts, unnest(t) AS word, unnest(generate_series(0, len(t) - 1)) AS pos FROM split
)
"""


WORD_COUNT_SQL = _TOKENS + "SELECT word, CAST(count(*) AS BIGINT) AS count FROM toks GROUP BY word"


WORD_COUNT_AS_OF_SQL = (
    _TOKENS
    + "SELECT word, CAST(count(*) AS BIGINT) AS count FROM toks "
    "WHERE seq <= (SELECT (min(seq) + max(seq)) // 2 FROM text_lines) GROUP BY word"
)


WORD_COUNT_BY_DAY_SQL = (
    _TOKENS
    + f"SELECT {utc_day_sql('log_ts')} AS day, word, CAST(count(*) AS BIGINT) AS count "
    "FROM toks GROUP BY ALL"
)


WORD_COUNT_UPDATES_SQL = (
    _TOKENS
    + "SELECT seq, CAST(pos AS INTEGER) AS pos, word, CAST(count(*) OVER (PARTITION BY word "
    "ORDER BY seq, pos ROWS UNBOUNDED PRECEDING) AS BIGINT) AS count FROM toks"
)


WORD_COUNT_WIRE_SQL = (
    _TOKENS
    + "SELECT word AS key, from_hex(lpad(to_hex(count(*)), 16, '0')) AS value FROM toks GROUP BY word"
)


TOKENIZE_LINES_SQL = _TOKENS + "SELECT seq, CAST(pos AS INTEGER) AS pos, word AS token FROM toks"


TOP_WORDS_SQL = (
    _TOKENS
    + ", counts AS (SELECT word, CAST(count(*) AS BIGINT) AS count FROM toks GROUP BY word) "
    "SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count "
    "FROM counts ORDER BY count DESC, word LIMIT 100"
)


TOP_WORDS_BY_DAY_SQL = (
    _TOKENS
    + f""", counts AS (
  SELECT {utc_day_sql('log_ts')} AS day, word, CAST(count(*) AS BIGINT) AS count FROM toks GROUP BY ALL
)
SELECT day, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY count DESC, word) AS rank FROM counts
) WHERE rank <= 10
"""
)


DISTINCT_WORD_COUNT_SQL = (
    _TOKENS
    + "SELECT CAST(count(DISTINCT word) AS BIGINT) AS words, CAST(count(*) AS BIGINT) AS tokens, "
    "(SELECT CAST(count(value) AS BIGINT) FROM text_lines) AS lines FROM toks"
)


LOWER_CASE_TEXT_SQL = f"SELECT seq, {fold_sql('value')} AS value FROM text_lines"


REJECTED_LINES_SQL = (
    "SELECT seq, value, 'null_value' AS reason FROM text_lines WHERE value IS NULL"
)


NEXT_WORDS_SQL = (
    _TOKENS
    + """, pairs AS (
  SELECT word, lead(word) OVER (PARTITION BY seq ORDER BY pos) AS next_word FROM toks
), counts AS (
  SELECT word, next_word, CAST(count(*) AS BIGINT) AS count FROM pairs WHERE next_word IS NOT NULL GROUP BY ALL
)
SELECT word, CAST(row_number() OVER (PARTITION BY word ORDER BY count DESC, next_word) AS INTEGER) AS rank, next_word, count,
       count / sum(count) OVER (PARTITION BY word) AS share
FROM counts QUALIFY rank <= 3
"""
)
