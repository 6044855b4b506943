"""Current-preference counts over a log of ``user,color`` votes.

Decoding: a value without a comma is dropped; a null value, or one whose
fields after the first are all empty (``ann,``, ``,``, ``ann,,``), is
rejected; otherwise user = field 1 and color = field 2, both case-folded and
untrimmed, extra fields ignored. A vote is accepted only for an allowed
color; the empty user is valid. A user's current color is that of their
accepted vote with the greatest ``seq`` (switching to a disallowed color
leaves the earlier vote in place). Counts per color retract a user from the
old color when they move, and a color whose users all left stays at 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kelp.functions import field, fold_case, long_to_bytes, only_empty_fields_after_first, utc_day
from kelp.operators import (
    Running,
    RANGE_WIDTH,
    count_current,
    distinct_estimate,
    fail_on_rejects,
    keyed_running,
    signed_moves,
)
from kelp.plans.sql_text import fold_sql, utc_day_sql

ALLOWED_COLORS = ("red", "green", "blue")


def decode_votes(log: DataFrame, allowed: tuple[str, ...] = ALLOWED_COLORS) -> DataFrame:
    """Every record with ``status`` (``accepted``, ``no_comma``,
    ``disallowed_color``, ``null_value``, ``missing_field``), ``user`` and
    ``color``. Extra columns of ``log`` are kept."""
    v = F.col("value")
    user = fold_case(field(v, 1))
    color = fold_case(field(v, 2))
    status = (
        F.when(v.isNull(), F.lit("null_value"))
        .when(~v.contains(","), F.lit("no_comma"))
        .when(only_empty_fields_after_first(v), F.lit("missing_field"))
        .when(~color.isin(*allowed), F.lit("disallowed_color"))
        .otherwise(F.lit("accepted"))
    )
    return log.withColumns({"status": status, "user": user, "color": color})


def accepted_votes(log: DataFrame, allowed: tuple[str, ...] = ALLOWED_COLORS) -> DataFrame:
    """Accepted votes (``seq``, ``log_ts``, ``user``, ``color``); repeated
    deliveries are still present."""
    return decode_votes(log.select("seq", "log_ts", "value"), allowed).where(
        F.col("status") == "accepted"
    ).select("seq", "log_ts", "user", "color")


def parse_votes(log: DataFrame, allowed: tuple[str, ...] = ALLOWED_COLORS,
                on_error: str = "reject") -> DataFrame:
    """One row per accepted record: ``seq``, ``user``, ``color``. With
    ``on_error="fail"`` a null or missing-field vote raises instead of going
    to the rejects table."""
    if on_error == "fail":
        fail_on_rejects(rejected_votes(log)).collect()
    elif on_error != "reject":
        raise ValueError(f"on_error must be 'reject' or 'fail', not {on_error!r}")
    return accepted_votes(log, allowed).select("seq", "user", "color").distinct()


def rejected_votes(log: DataFrame) -> DataFrame:
    """One row per rejected record: ``seq``, ``value``, ``reason``."""
    return (
        decode_votes(log.select("seq", "value"))
        .where(F.col("status").isin("null_value", "missing_field"))
        .select("seq", "value", F.col("status").alias("reason"))
        .distinct()
    )


def _color_index(color: Column, allowed: tuple[str, ...]) -> Column:
    """1-based position of ``color`` in the allow-list (0 when absent)."""
    return F.array_position(F.array(*[F.lit(c) for c in allowed]), color).cast("int")


def _color_of(index: Column, allowed: tuple[str, ...]) -> Column:
    return F.element_at(F.array(*[F.lit(c) for c in allowed]), index)


def current_user_colors(votes: DataFrame, allowed: tuple[str, ...] = ALLOWED_COLORS) -> DataFrame:
    """Each user's current color from accepted votes (``seq``, ``user``,
    ``color``): ``user``, ``color``, ``seq`` of that vote.

    Colors travel as their allow-list position, so the latest-per-user
    aggregate keeps fixed-width buffers and plans as a hash aggregate that
    combines map-side."""
    idx = _color_index(F.col("color"), allowed)
    per_user = votes.groupBy("user").agg(F.max("seq").alias("seq"),
                                         F.max_by(idx, "seq").alias("_idx"))
    return per_user.select("user", _color_of(F.col("_idx"), allowed).alias("color"), "seq")


def favorite_color_counts(log: DataFrame, allowed: tuple[str, ...] = ALLOWED_COLORS,
                          votes: DataFrame | None = None) -> DataFrame:
    """``color``, ``count`` of users whose current color it is; every color
    ever accepted appears, 0 included. ``votes`` may supply the accepted-vote
    log read back from storage instead of decoding ``log``.

    One pass: per user (hash aggregate, combined map-side) the current
    color's position and a bit mask of the colors the user ever chose; then
    one global aggregate of per-color counts and the union of the masks."""
    votes = votes if votes is not None else accepted_votes(log, allowed)
    if len(allowed) > 62:
        current = current_user_colors(votes, allowed)
        return count_current(current, "color", votes.select("color"))
    idx = _color_index(F.col("color"), allowed)
    per_user = votes.groupBy("user").agg(
        F.max_by(idx, "seq").alias("cur"),
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), idx)).alias("used"),
    )
    totals = per_user.agg(
        F.bit_or("used").alias("used"),
        *[F.sum((F.col("cur") == i).cast("bigint")).alias(f"n{i}")
          for i in range(1, len(allowed) + 1)],
    )
    rows = totals.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("color"), F.col(f"n{i}").alias("count"),
                 (F.col("used").bitwiseAND(F.lit(1 << i)) != 0).alias("seen"))
        for i, c in enumerate(allowed, start=1)
    ])).alias("r"))
    return rows.where(F.col("r.seen")).select("r.color", F.col("r.count").cast("bigint").alias("count"))


def favorite_color_counts_as_of(log: DataFrame, cut: int) -> DataFrame:
    """Counts as they stood after record ``cut`` (records with ``seq <= cut``)."""
    return favorite_color_counts(log.where(F.col("seq") <= F.lit(cut)))


def favorite_color_wire(log: DataFrame) -> DataFrame:
    """Counts as keyed records: color text key, 8-byte big-endian count."""
    return favorite_color_counts(log).select(
        F.col("color").alias("key"), long_to_bytes(F.col("count")).alias("value")
    )


def color_share(log: DataFrame) -> DataFrame:
    """``color``, ``count`` and ``share`` of all users holding a color (a
    handful of rows, so the total is a window over the whole result)."""
    counts = favorite_color_counts(log)
    total = F.sum("count").over(Window.partitionBy(F.lit(0)))
    return counts.select("color", "count", (F.col("count") / total).alias("share"))


def _with_previous_color(votes: DataFrame, width: int) -> DataFrame:
    return keyed_running(
        votes, ["user"], ["seq"], {"prev": Running("prev", "color")}, distinct_rows=True,
        width=width,
    )


def favorite_color_changelog(log: DataFrame, width: int = RANGE_WIDTH) -> DataFrame:
    """Every update the uncached count table emits, in ``seq`` order: for a
    user's first vote (``seq``, 0, color, count after adding); for later
    votes (``seq``, 0, old color, count after removing) then (``seq``, 1, new
    color, count after adding).

    Two running scans, each split into seq ranges so that a busy user or a
    popular color never lands whole on one task: the previous color per user,
    then the running count per color over the signed moves."""
    votes = accepted_votes(log).select("seq", "user", "color")
    with_prev = _with_previous_color(votes, width)
    moves = with_prev.select(
        "seq", F.explode(signed_moves(F.col("prev"), F.col("color"))).alias("m")
    ).select("seq", F.col("m.step").alias("step"), F.col("m.group").alias("color"),
             F.col("m.delta").cast("bigint").alias("delta"))
    counted = keyed_running(moves, ["color"], ["seq", "step"],
                            {"count": Running("sum", "delta")}, width=width)
    return counted.select("seq", F.col("step").cast("int"), "color",
                          F.col("count").cast("bigint").alias("count"))


def vote_changes_per_user(log: DataFrame, width: int = RANGE_WIDTH) -> DataFrame:
    """``user``, ``votes`` (accepted), ``changes`` (votes whose color differs
    from the user's previous vote) and ``current_color``."""
    votes = accepted_votes(log).select("seq", "user", "color")
    with_prev = _with_previous_color(votes, width)
    changed = (F.col("prev").isNotNull() & (F.col("prev") != F.col("color"))).cast("bigint")
    per_user = with_prev.groupBy("user").agg(
        F.count(F.lit(1)).alias("votes"),
        F.sum(changed).alias("changes"),
        F.max_by(_color_index(F.col("color"), ALLOWED_COLORS), "seq").alias("_idx"),
    )
    return per_user.select("user", "votes", "changes",
                           _color_of(F.col("_idx"), ALLOWED_COLORS).alias("current_color"))


def color_transitions(log: DataFrame, width: int = RANGE_WIDTH) -> DataFrame:
    """How users move between colors: ``from_color``, ``to_color`` and
    ``votes``, over every accepted vote that follows an earlier accepted vote
    of the same user (repeats of the same color included)."""
    votes = accepted_votes(log).select("seq", "user", "color")
    with_prev = _with_previous_color(votes, width)
    return (
        with_prev.where(F.col("prev").isNotNull())
        .groupBy(F.col("prev").alias("from_color"), F.col("color").alias("to_color"))
        .agg(F.count(F.lit(1)).alias("votes"))
    )


def color_votes_by_day(log: DataFrame) -> DataFrame:
    """Accepted votes as cast per UTC day and color: ``votes`` and distinct
    ``voters``."""
    votes = accepted_votes(log).select(
        "seq", utc_day(F.col("log_ts")).alias("day"), "user", "color"
    ).distinct()
    return votes.groupBy("day", "color").agg(
        F.count(F.lit(1)).alias("votes"), F.count_distinct("user").alias("voters")
    )


def approx_distinct_voters(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users with an accepted vote, per UTC day."""
    votes = accepted_votes(log).select(utc_day(F.col("log_ts")).alias("day"), "user")
    return distinct_estimate(votes, "day", "user", "users", rsd=rsd)


def keyed_count_distinct(log: DataFrame) -> DataFrame:
    """Records (distinct ``seq``) per record key, skipping null keys and null
    values; keys compare exactly."""
    return (
        log.where(F.col("key").isNotNull() & F.col("value").isNotNull())
        .groupBy("key")
        .agg(F.count_distinct("seq").alias("count"))
    )


# DuckDB statements of what the jobs above return (used by the tests).

_VOTES = f"""
WITH decoded AS (
  SELECT seq, log_ts, value,
         {fold_sql("split_part(value, ',', 1)")} AS "user",
         {fold_sql("split_part(value, ',', 2)")} AS color
  FROM color_votes
), accepted AS (
  SELECT DISTINCT seq, log_ts, "user", color FROM decoded
  WHERE value IS NOT NULL AND contains(value, ',')
    AND replace(substr(value, instr(value, ',') + 1), ',', '') <> ''
    AND color IN ('red', 'green', 'blue')
)
"""


_VOTES_AS_OF = _VOTES.replace(
    "FROM color_votes\n",
    "FROM color_votes WHERE seq <= (SELECT (min(seq) + max(seq)) // 2 FROM color_votes)\n",
)


_CURRENT = """, cur AS (
  SELECT "user", color, seq FROM accepted
  QUALIFY row_number() OVER (PARTITION BY "user" ORDER BY seq DESC) = 1
), counts AS (
  SELECT c.color, CAST(count(cur."user") AS BIGINT) AS count
  FROM (SELECT DISTINCT color FROM accepted) c LEFT JOIN cur USING (color) GROUP BY c.color
)
"""


PARSE_VOTES_SQL = _VOTES + 'SELECT seq, "user", color FROM accepted'


REJECTED_VOTES_SQL = """
SELECT DISTINCT seq, value,
       CASE WHEN value IS NULL THEN 'null_value' ELSE 'missing_field' END AS reason
FROM color_votes
WHERE value IS NULL
   OR (contains(value, ',') AND replace(substr(value, instr(value, ',') + 1), ',', '') = '')
"""


CURRENT_USER_COLORS_SQL = _VOTES + _CURRENT + 'SELECT "user", color, seq FROM cur'


FAVORITE_COLOR_COUNTS_SQL = _VOTES + _CURRENT + "SELECT color, count FROM counts"


FAVORITE_COLOR_COUNTS_AS_OF_SQL = _VOTES_AS_OF + _CURRENT + "SELECT color, count FROM counts"


FAVORITE_COLOR_WIRE_SQL = (
    _VOTES + _CURRENT
    + "SELECT color AS key, from_hex(lpad(to_hex(count), 16, '0')) AS value FROM counts"
)


COLOR_SHARE_SQL = (
    _VOTES + _CURRENT
    + "SELECT color, count, count / sum(count) OVER () AS share FROM counts"
)


_PREVIOUS = """, p AS (
  SELECT seq, "user", color, lag(color) OVER (PARTITION BY "user" ORDER BY seq) AS prev FROM accepted
)
"""


FAVORITE_COLOR_CHANGELOG_SQL = _VOTES + _PREVIOUS + """, moves AS (
  SELECT seq, 0 AS step, color, 1 AS delta FROM p WHERE prev IS NULL
  UNION ALL SELECT seq, 0 AS step, prev AS color, -1 AS delta FROM p WHERE prev IS NOT NULL
  UNION ALL SELECT seq, 1 AS step, color, 1 AS delta FROM p WHERE prev IS NOT NULL
)
SELECT seq, CAST(step AS INTEGER) AS step, color,
       CAST(sum(delta) OVER (PARTITION BY color ORDER BY seq, step ROWS UNBOUNDED PRECEDING) AS BIGINT) AS count
FROM moves
"""


VOTE_CHANGES_PER_USER_SQL = _VOTES + _PREVIOUS + """
SELECT "user", CAST(count(*) AS BIGINT) AS votes,
       CAST(sum(CASE WHEN prev IS NOT NULL AND prev <> color THEN 1 ELSE 0 END) AS BIGINT) AS changes,
       arg_max(color, seq) AS current_color
FROM p GROUP BY "user"
"""


COLOR_TRANSITIONS_SQL = _VOTES + _PREVIOUS + """
SELECT prev AS from_color, color AS to_color, CAST(count(*) AS BIGINT) AS votes
FROM p WHERE prev IS NOT NULL GROUP BY ALL
"""


COLOR_VOTES_BY_DAY_SQL = _VOTES + f"""
SELECT {utc_day_sql('log_ts')} AS day, color, CAST(count(*) AS BIGINT) AS votes,
       CAST(count(DISTINCT "user") AS BIGINT) AS voters
FROM accepted GROUP BY ALL
"""


KEYED_COUNT_SQL = """
SELECT key, CAST(count(DISTINCT seq) AS BIGINT) AS count FROM color_votes
WHERE key IS NOT NULL AND value IS NOT NULL GROUP BY key
"""
