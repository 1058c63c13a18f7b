"""Category lines: an entry split into its residual and its split amounts.

Every entry gives a residual line (amount minus the split amounts, with the
entry's own category) plus one line per split with a non-NULL, non-zero
amount. Lines are produced per row with array functions (no shuffle); the
totals are ordinary partial aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import category_level, effective_date, split_total

LINE = "decimal(21,2)"
LINE_COLUMNS = ["entry_id", "account_no", "bank_code", "entry_type", "effective_date", "currency",
                "party_name1", "amount", "level1", "level2", "level3"]


def _raw_lines() -> F.Column:
    residual = F.struct(
        (F.col("amount") - split_total()).cast(LINE).alias("amount"),
        F.col("category").alias("category"),
    )
    splits = F.transform(
        F.filter(F.coalesce(F.col("splits"), F.array()),
                 lambda s: s["amount"].isNotNull() & (s["amount"] != 0)),
        lambda s: F.struct(s["amount"].cast(LINE).alias("amount"), s["category"].alias("category")),
    )
    return F.concat(F.array(residual), splits)


def _leveled(lines: F.Column) -> F.Column:
    return F.transform(lines, lambda x: F.struct(
        x["amount"].alias("amount"),
        category_level(x["category"], 1).alias("level1"),
        category_level(x["category"], 2).alias("level2"),
        category_level(x["category"], 3).alias("level3"),
    ))


def category_lines(ledger: DataFrame, distinct: bool = True) -> DataFrame:
    """One row per category line. With ``distinct`` equal lines of one entry
    (same amount and levels) are merged, so they may not add up to the amount;
    without it each entry's lines add up to its amount."""
    lines = _leveled(_raw_lines())
    if distinct:
        lines = F.array_distinct(lines)
    return ledger.select(
        "entry_id", "account_no", "bank_code", "entry_type", effective_date().alias("effective_date"),
        "currency", "party_name1", F.inline(lines),
    ).select(*LINE_COLUMNS)


def booking_lines(ledger: DataFrame) -> DataFrame:
    """Unmerged category lines of bookings (type B) only."""
    return category_lines(ledger.filter(F.col("entry_type") == "B"), distinct=False)


def category_month_totals(ledger: DataFrame) -> DataFrame:
    """Per account, month of the effective date and category levels."""
    lines = booking_lines(ledger)
    return lines.groupBy(
        "account_no",
        F.year("effective_date").alias("year"),
        F.month("effective_date").alias("month"),
        "level1", "level2", "level3",
    ).agg(F.sum("amount").cast("decimal(31,2)").alias("total"), F.count(F.lit(1)).alias("lines"))


def category_rollup(ledger: DataFrame) -> DataFrame:
    """Yearly totals at every category depth: 0 is the grand total, 1 to 3 the
    level prefixes. A NULL level inside the depth is a group of its own."""
    lines = booking_lines(ledger).select(F.year("effective_date").alias("year"), "level1", "level2", "level3",
                                         "amount")
    rolled = lines.rollup("year", "level1", "level2", "level3").agg(
        F.sum("amount").cast("decimal(31,2)").alias("total"),
        F.count(F.lit(1)).alias("lines"),
        F.grouping("year").alias("g_year"),
        F.grouping("level1").alias("g1"),
        F.grouping("level2").alias("g2"),
        F.grouping("level3").alias("g3"),
    ).filter(F.col("g_year") == 0)
    depth = 3 - F.col("g1") - F.col("g2") - F.col("g3")
    return rolled.select("year", depth.cast("int").alias("depth"), "level1", "level2", "level3", "total", "lines")


# DuckDB statement of the monthly category totals, for checking the job.
CATEGORY_MONTH_TOTALS_SQL = """
WITH b AS (
  SELECT *, coalesce(corrected_date, value_date, booking_date) AS eff,
         amount - coalesce((SELECT sum(coalesce(s.amount, 0)) FROM unnest(splits) AS t(s)), 0) AS residual
  FROM ledger_entries WHERE entry_type = 'B'
), lines AS (
  SELECT account_no, eff, residual AS amount, category FROM b
  UNION ALL
  SELECT account_no, eff, s.amount, s.category
  FROM (SELECT account_no, eff, unnest(splits) AS s FROM b WHERE splits IS NOT NULL)
  WHERE s.amount IS NOT NULL AND s.amount <> 0
)
SELECT account_no, CAST(year(eff) AS INTEGER) AS year, CAST(month(eff) AS INTEGER) AS month,
       CASE WHEN category IS NULL THEN NULL ELSE array_to_string(string_split(category, '/')[1:1], '/') END AS level1,
       CASE WHEN category IS NULL THEN NULL ELSE array_to_string(string_split(category, '/')[1:2], '/') END AS level2,
       CASE WHEN category IS NULL THEN NULL ELSE array_to_string(string_split(category, '/')[1:3], '/') END AS level3,
       CAST(sum(amount) AS DECIMAL(31,2)) AS total, count(*) AS lines
FROM lines GROUP BY ALL
"""


def _lines_sql(where: str, distinct: bool) -> str:
    """DuckDB statement of the category lines of the ledger rows ``where``."""
    return f"""
WITH b AS (
  SELECT *, coalesce(corrected_date, value_date, booking_date) AS effective_date,
         amount - coalesce((SELECT sum(coalesce(s.amount, 0)) FROM unnest(splits) AS t(s)), 0) AS residual
  FROM ledger_entries WHERE {where}
), raw AS (
  SELECT entry_id, account_no, bank_code, entry_type, effective_date, currency, party_name1,
         residual AS amount, category FROM b
  UNION ALL
  SELECT entry_id, account_no, bank_code, entry_type, effective_date, currency, party_name1, s.amount, s.category
  FROM (SELECT *, unnest(splits) AS s FROM b WHERE splits IS NOT NULL)
  WHERE s.amount IS NOT NULL AND s.amount <> 0
)
SELECT {'DISTINCT' if distinct else ''} entry_id, account_no, bank_code, entry_type, effective_date, currency,
       party_name1, CAST(amount AS DECIMAL(21,2)) AS amount,
       CASE WHEN category IS NULL THEN NULL ELSE array_to_string(string_split(category, '/')[1:1], '/') END AS level1,
       CASE WHEN category IS NULL THEN NULL ELSE array_to_string(string_split(category, '/')[1:2], '/') END AS level2,
       CASE WHEN category IS NULL THEN NULL ELSE array_to_string(string_split(category, '/')[1:3], '/') END AS level3
FROM raw"""


# DuckDB statements of the category lines, merged and unmerged.
CATEGORY_LINES_SQL = _lines_sql("TRUE", distinct=True)
CATEGORY_LINES_ALL_SQL = _lines_sql("TRUE", distinct=False)

# DuckDB statement of the yearly rollup by category depth.
CATEGORY_ROLLUP_SQL = f"""
WITH lines AS ({_lines_sql("entry_type = 'B'", distinct=False)})
SELECT CAST(year(effective_date) AS INTEGER) AS year, CAST(3 - grouping(level1) - grouping(level2) - grouping(level3)
       AS INTEGER) AS depth, level1, level2, level3, CAST(sum(amount) AS DECIMAL(31,2)) AS total, count(*) AS lines
FROM lines
GROUP BY GROUPING SETS ((year(effective_date)), (year(effective_date), level1),
                        (year(effective_date), level1, level2), (year(effective_date), level1, level2, level3))
"""
