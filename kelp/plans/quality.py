"""Input-quality reports across the logs: rejects per reason and repeated
deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelp.plans import balances, votes, words


def reject_summary(lines: DataFrame, vote_log: DataFrame, transactions: DataFrame) -> DataFrame:
    """``source``, ``reason``, ``records`` (distinct ``seq``) over the rejects
    of the three decoders. Dropped records are not rejects."""
    parts = [
        words.rejected_lines(lines).withColumn("source", F.lit("text_lines")),
        votes.rejected_votes(vote_log).withColumn("source", F.lit("color_votes")),
        balances.rejected_transactions(transactions).withColumn("source", F.lit("bank_transactions")),
    ]
    rejects = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rejects.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("records"))


def duplicate_deliveries(logs: dict[str, DataFrame]) -> DataFrame:
    """``source``, ``seq``, ``copies`` for every ``seq`` delivered more than
    once in each named log. Counting reads only the ``seq`` column and
    combines map-side."""
    found = None
    for source, log in logs.items():
        dup = (
            log.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(source).alias("source"), "seq", "copies")
        )
        found = dup if found is None else found.unionByName(dup)
    return found


# DuckDB statement of what duplicate_deliveries returns (used by the tests).

DUPLICATE_DELIVERIES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, seq, CAST(count(*) AS BIGINT) AS copies FROM {t} "
    "GROUP BY seq HAVING count(*) > 1"
    for t in ("color_votes", "color_upserts", "bank_transactions")
)


# DuckDB statement of what reject_summary returns (used by the tests).
REJECT_SUMMARY_SQL = balances.DECODED_TRANSACTIONS_CTE + """
, line_rejects AS (
  SELECT DISTINCT seq, 'null_value' AS reason FROM text_lines WHERE value IS NULL
), vote_rejects AS (
  SELECT DISTINCT seq, CASE WHEN value IS NULL THEN 'null_value' ELSE 'missing_field' END AS reason
  FROM color_votes
  WHERE value IS NULL
     OR (contains(value, ',') AND replace(substr(value, instr(value, ',') + 1), ',', '') = '')
), all_rejects AS (
  SELECT 'text_lines' AS source, reason, seq FROM line_rejects
  UNION ALL SELECT 'color_votes' AS source, reason, seq FROM vote_rejects
  UNION ALL SELECT 'bank_transactions' AS source, status AS reason, seq FROM decoded
  WHERE status IN ('malformed_json', 'bad_name', 'bad_amount', 'missing_time')
)
SELECT source, reason, CAST(count(*) AS BIGINT) AS records FROM all_rejects GROUP BY ALL
"""
