"""Bank codes after mergers: each code's successor of today."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import stored


def current_codes(successions: DataFrame, as_of: str) -> DataFrame:
    """The code that each merged bank has today: bank_code, current_code.

    Successions that are still to come don't count. Each round follows all chains
    twice as far as the one before. What leads into a loop, or names itself, is left out.
    """
    steps = successions.where((F.col("valid_from") <= F.lit(as_of).cast("date")) & F.col("bank_code").isNotNull() & F.col("successor_code").isNotNull())
    steps = stored(steps.groupBy("bank_code").agg(F.min("successor_code").alias("code")))
    seen, count = 1, steps.count()
    while seen <= count:
        further = steps.select(F.col("bank_code").alias("code"), F.col("code").alias("next"))
        steps = stored(steps.join(further, "code", "left").select("bank_code", F.coalesce("next", "code").alias("code")))
        seen *= 2
    open_ended = steps.select(F.col("bank_code").alias("code"))
    return steps.join(open_ended, "code", "left_anti").select("bank_code", F.col("code").alias("current_code"))


def restate_banks(ledger: DataFrame, successions: DataFrame, as_of: str) -> DataFrame:
    """The ledger with the current codes of each entry's own and counterparty's bank."""
    current = stored(current_codes(successions, as_of))
    out = ledger
    for column in ("bank_code", "party_bank"):
        codes = current.select(F.col("bank_code").alias("_old"), F.col("current_code").alias("_new"))
        out = out.join(codes, F.col(column) == F.col("_old"), "left").withColumn(column, F.coalesce("_new", column)).drop("_old", "_new")
    return out.select(*ledger.columns)


# DuckDB statement of the restated ledger.
RESTATE_BANKS_SQL = """
WITH RECURSIVE s AS (
  SELECT bank_code, successor_code FROM bank_successions WHERE valid_from <= DATE '2026-06-30'
), walk AS (
  SELECT bank_code, successor_code AS code, 1 AS n FROM s
  UNION ALL SELECT w.bank_code, s.successor_code, n + 1 FROM walk w JOIN s ON s.bank_code = w.code WHERE n <= (SELECT count(*) FROM s)
), last AS (
  SELECT bank_code, code FROM walk WHERE code NOT IN (SELECT bank_code FROM s)
)
SELECT e.* REPLACE (coalesce(a.code, e.bank_code) AS bank_code, coalesce(b.code, e.party_bank) AS party_bank)
FROM ledger_entries e LEFT JOIN last a ON a.bank_code = e.bank_code LEFT JOIN last b ON b.bank_code = e.party_bank
"""
