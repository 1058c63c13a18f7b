"""Standing orders and direct debits: bookings of one account to or from one
counterparty with the same amount at a regular interval.

The counterparty is the party account, or the party name where the account is
missing. Bookings are first reduced to one row per (account, counterparty,
amount, day), so the gap window runs over distinct calendar days of a series,
however many bookings a hot series has. A series is recurring when it has at
least ``MIN_DATES`` distinct days, its median gap falls into one of the
intervals below and at least half of its gaps do. The next expected date
follows the last one by the interval; a series is overdue when that date plus
``GRACE_DAYS`` lies before the account's latest activity, which spots missed
payments and payments whose amount changed (the old series stops).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Interval name, shortest and longest gap in days that count as that
# interval, and the step to the next expected date (months, days).
INTERVALS = [
    ("weekly", 5, 9, 0, 7),
    ("monthly", 26, 35, 1, 0),
    ("quarterly", 85, 99, 3, 0),
    ("yearly", 355, 375, 12, 0),
]
MIN_DATES = 3
GRACE_DAYS = 7
SERIES = ["account_no", "counterparty", "amount"]


def _interval_of(gap: F.Column) -> F.Column:
    out = F.lit(None).cast("string")
    for name, lo, hi, _, _ in reversed(INTERVALS):
        out = F.when(gap.between(lo, hi), F.lit(name)).otherwise(out)
    return out


def _pick(prefix: str) -> F.Column:
    """The per-interval count column of the series' own interval."""
    out = F.lit(None).cast("bigint")
    for name, _, _, _, _ in INTERVALS:
        out = F.when(F.col("interval") == name, F.col(prefix + name)).otherwise(out)
    return out


def _next_date(last: F.Column) -> F.Column:
    out = F.lit(None).cast("date")
    for name, _, _, months, days in INTERVALS:
        step = F.add_months(last, months) if months else F.date_add(last, days)
        out = F.when(F.col("interval") == name, step).otherwise(out)
    return out


def recurring_payments(ledger: DataFrame) -> DataFrame:
    """One row per recurring series with its interval, count, first and last
    date, gaps on and behind schedule, next expected date and overdue flag."""
    bookings = ledger.filter((F.col("entry_type") == "B") & (F.col("amount") != 0)).withColumn(
        "counterparty", F.coalesce(F.col("party_account"), F.col("party_name1"))
    ).filter(F.col("counterparty").isNotNull())
    days = bookings.groupBy(*SERIES, "booking_date").agg(
        F.count(F.lit(1)).alias("day_bookings"), F.max("party_name1").alias("day_name"))
    order = Window.partitionBy(*SERIES).orderBy("booking_date")
    days = days.withColumn("gap", F.datediff("booking_date", F.lag("booking_date").over(order)))
    series = days.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("dates"),
        F.sum("day_bookings").alias("payments"),
        F.min("booking_date").alias("first_date"),
        F.max("booking_date").alias("last_date"),
        F.max_by("day_name", "booking_date").alias("party_name1"),
        F.median("gap").alias("median_gap"),
        *[F.count(F.when(F.col("gap").between(lo, hi), 1)).alias(f"on_{name}") for name, lo, hi, _, _ in INTERVALS],
        *[F.count(F.when(F.col("gap") > hi, 1)).alias(f"late_{name}") for name, _, hi, _, _ in INTERVALS],
    )
    series = series.filter(F.col("dates") >= MIN_DATES).withColumn("interval", _interval_of(F.col("median_gap")))
    series = series.filter(F.col("interval").isNotNull()).withColumn(
        "on_schedule", _pick("on_")).withColumn("late_gaps", _pick("late_"))
    series = series.filter(F.col("on_schedule") * 2 >= F.col("dates") - 1)
    activity = ledger.groupBy("account_no").agg(F.max("booking_date").alias("last_activity"))
    out = series.join(activity, "account_no", "left").withColumn("next_expected", _next_date(F.col("last_date")))
    return out.select(
        "account_no", "counterparty", "party_name1", "amount", "interval",
        F.col("payments").cast("bigint").alias("payments"), "first_date", "last_date",
        F.col("on_schedule").cast("int").alias("on_schedule"), F.col("late_gaps").cast("int").alias("late_gaps"),
        "next_expected", "last_activity",
        (F.date_add("next_expected", GRACE_DAYS) < F.col("last_activity")).alias("overdue"),
    )


def _interval_sql(gap: str) -> str:
    cases = " ".join(f"WHEN {gap} BETWEEN {lo} AND {hi} THEN '{name}'" for name, lo, hi, _, _ in INTERVALS)
    return f"CASE {cases} END"


def _bounds_sql(which: int) -> str:
    cases = " ".join(f"WHEN interval = '{row[0]}' THEN {row[which]}" for row in INTERVALS)
    return f"CASE {cases} END"


def _next_sql() -> str:
    cases = " ".join(
        f"WHEN interval = '{name}' THEN CAST(last_date + INTERVAL {months} MONTH + INTERVAL {days} DAY AS DATE)"
        for name, _, _, months, days in INTERVALS)
    return f"CASE {cases} END"


# DuckDB statement of the recurring series, for checking the job.
RECURRING_PAYMENTS_SQL = f"""
WITH b AS (
  SELECT *, coalesce(party_account, party_name1) AS counterparty FROM ledger_entries
  WHERE entry_type = 'B' AND amount <> 0 AND coalesce(party_account, party_name1) IS NOT NULL
), d AS (
  SELECT account_no, counterparty, amount, booking_date, count(*) AS n, max(party_name1) AS day_name
  FROM b GROUP BY ALL
), g AS (
  SELECT *, booking_date - lag(booking_date) OVER (PARTITION BY account_no, counterparty, amount
                                                   ORDER BY booking_date) AS gap
  FROM d
), s AS (
  SELECT account_no, counterparty, amount, count(*) AS dates, sum(n) AS payments, min(booking_date) AS first_date,
         max(booking_date) AS last_date, arg_max(day_name, booking_date) AS party_name1,
         {_interval_sql("median(gap)")} AS interval, list(gap) FILTER (WHERE gap IS NOT NULL) AS gaps
  FROM g GROUP BY ALL HAVING count(*) >= {MIN_DATES}
), k AS (
  SELECT *, len(list_filter(gaps, lambda x: x BETWEEN {_bounds_sql(1)} AND {_bounds_sql(2)})) AS on_schedule,
         len(list_filter(gaps, lambda x: x > {_bounds_sql(2)})) AS late_gaps, {_next_sql()} AS next_expected
  FROM s WHERE interval IS NOT NULL
), a AS (
  SELECT account_no, max(booking_date) AS last_activity FROM ledger_entries GROUP BY ALL
)
SELECT k.account_no, counterparty, party_name1, amount, interval, payments, first_date, last_date,
       CAST(on_schedule AS INTEGER) AS on_schedule, CAST(late_gaps AS INTEGER) AS late_gaps, next_expected,
       last_activity, next_expected + {GRACE_DAYS} < last_activity AS overdue
FROM k LEFT JOIN a USING (account_no)
WHERE on_schedule * 2 >= dates - 1
"""
