"""Simple ledger reports: to-do list, cash account, counterparties, sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import category_level, is_cash_account
from ledgerflow.operators.annotations import on_edited_ledger
from ledgerflow.schema import LEDGER_COLUMNS

TODO_COLUMNS = ["entry_id", "account_no", "value_date", "amount", "party_name1", "party_name2",
                "booking_text", "purpose", "corrected_date", "splits", "category"]


def uncategorised_bookings(ledger: DataFrame) -> DataFrame:
    """The to-do list: bookings still without a category, with what a person
    needs to categorise them (value date, not booking date)."""
    return ledger.filter((F.col("entry_type") == "B") & F.col("category").isNull()).select(*TODO_COLUMNS)


def cash_entries(ledger: DataFrame) -> DataFrame:
    """All rows of the cash pseudo-account, every column, every type."""
    return ledger.filter(is_cash_account("account_no")).select(*LEDGER_COLUMNS)


def counterparty_totals(ledger: DataFrame) -> DataFrame:
    """Money in and out per account, year and counterparty name."""
    b = ledger.filter(F.col("entry_type") == "B")
    zero = F.lit(0).cast("decimal(21,2)")
    return b.groupBy("account_no", F.year("booking_date").alias("year"), "party_name1").agg(
        F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))).cast("decimal(21,2)"), zero).alias("money_in"),
        F.coalesce(F.sum(F.when(F.col("amount") < 0, F.col("amount"))).cast("decimal(21,2)"), zero).alias("money_out"),
        F.count(F.lit(1)).alias("bookings"),
    )


def counterparty_counts(ledger: DataFrame) -> DataFrame:
    """Distinct counterparty accounts per account and year.

    Counted as a two-level aggregation (distinct triples, then a count). Per
    (account, year) the distinct sets are small, so this costs less shuffle
    than sketch buffers of a few kilobytes per group and partition, stays
    exact, and is skew-safe: both levels aggregate partially before the
    exchange.
    """
    b = ledger.filter((F.col("entry_type") == "B") & F.col("party_account").isNotNull())
    per_party = b.groupBy("account_no", F.year("booking_date").alias("year"), "party_account").agg(
        F.count(F.lit(1)).alias("n"))
    return per_party.groupBy("account_no", "year").agg(
        F.count(F.lit(1)).cast("double").alias("parties_est"),
        F.sum("n").cast("bigint").alias("bookings"),
    )


def amount_quantiles(ledger: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of absolute booking amounts per top-level
    category, by Spark's mergeable quantile sketch (rank error 1/accuracy)."""
    b = ledger.filter((F.col("entry_type") == "B") & F.col("category").isNotNull())
    q = F.percentile_approx(F.abs(F.col("amount")), [0.5, 0.9], accuracy)
    return b.groupBy(category_level("category", 1).alias("level1")).agg(
        q.alias("q"), F.count(F.lit(1)).alias("bookings")
    ).select(
        "level1",
        F.col("q")[0].cast("double").alias("median_abs"),
        F.col("q")[1].cast("double").alias("p90_abs"),
        "bookings",
    )


# DuckDB statements of the plain reports, for checking the jobs.
UNCATEGORISED_BOOKINGS_SQL = """
SELECT entry_id, account_no, value_date, amount, party_name1, party_name2, booking_text, purpose,
       corrected_date, splits, category
FROM ledger_entries WHERE entry_type = 'B' AND category IS NULL
"""

CASH_ENTRIES_SQL = """
SELECT * FROM ledger_entries WHERE lower(rtrim(account_no)) = 'bar'
"""

COUNTERPARTY_TOTALS_SQL = """
SELECT account_no, CAST(year(booking_date) AS INTEGER) AS year, party_name1,
       CAST(coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS DECIMAL(21,2)) AS money_in,
       CAST(coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(21,2)) AS money_out,
       count(*) AS bookings
FROM ledger_entries WHERE entry_type = 'B' GROUP BY ALL
"""

COUNTERPARTY_COUNTS_SQL = """
SELECT account_no, CAST(year(booking_date) AS INTEGER) AS year,
       CAST(count(DISTINCT party_account) AS DOUBLE) AS parties_est, count(*) AS bookings
FROM ledger_entries WHERE entry_type = 'B' AND party_account IS NOT NULL GROUP BY ALL
"""


# The to-do list after users' edits.
TODO_AFTER_EDITS_SQL = on_edited_ledger(UNCATEGORISED_BOOKINGS_SQL)
