"""Running balances, month-end balances, date corrections and snapshot checks.

Balances run per (account_no, bank_code) over bookings and Saturday rows in
the order (booking_date, entry_type descending, entry_id). Each closing
snapshot (type E) starts a new segment; the balance is the running sum inside
the segment. A segment counts the E rows before a row or sharing its date and
type, so bookings on a snapshot's Saturday are added on top of it, and two
closings on one Saturday add up.

To stay skew-proof when one account holds a large share of all rows, nothing
here runs a window over all rows of an account. Rows are first reduced to one
summary per (account, bank, day); the segmented prefix sum runs over those day
summaries (bounded by the number of calendar days), and the row-level part is
a window per single day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import SATURDAY, day_number
from ledgerflow.operators.annotations import on_edited_ledger

ACCOUNT = ["account_no", "bank_code"]
DAY = ACCOUNT + ["booking_date"]
BALANCE = "decimal(21,2)"


def balance_rows(ledger: DataFrame) -> DataFrame:
    """Bookings plus rows of any type dated on a Saturday."""
    return ledger.filter((F.col("entry_type") == "B") | (F.weekday("booking_date") == SATURDAY))


def _before_closing(entry_type="entry_type"):
    """Rows ordered ahead of the day's closings (type sorts after 'E')."""
    return F.col(entry_type) > F.lit("E")


def _after_or_at_closing(entry_type="entry_type"):
    return F.col(entry_type) <= F.lit("E")


def day_summaries(kept: DataFrame) -> DataFrame:
    """One row per account, bank and day with the quantities the segmented
    prefix sum needs; the window runs over days, not rows."""
    days = kept.groupBy(*DAY).agg(
        F.sum("amount").cast(BALANCE).alias("day_total"),
        F.count(F.when(F.col("entry_type") == "E", 1)).alias("day_closings"),
        F.coalesce(F.sum(F.when(_before_closing(), F.col("amount"))), F.lit(0)).cast(BALANCE).alias("day_before_closing"),
        # The day's last row has the smallest type; it sorts at or after the
        # closings exactly when some row of the day has a type <= 'E'.
        F.max(_after_or_at_closing().cast("int")).alias("day_ends_at_closing"),
    )
    w = Window.partitionBy(*ACCOUNT).orderBy("booking_date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("prev_total", F.coalesce(F.sum("day_total").over(w), F.lit(0)).cast("decimal(31,2)"))
    days = days.withColumn("closings_before", F.coalesce(F.sum("day_closings").over(w), F.lit(0)))
    # Sum of everything ordered before the first closing of a closing day:
    # the part a new segment starting that day must not include.
    days = days.withColumn(
        "reset_base",
        F.when(F.col("day_closings") > 0, F.col("prev_total") + F.col("day_before_closing")),
    )
    days = days.withColumn(
        "carried_base",
        F.coalesce(F.last("reset_base", ignorenulls=True).over(w), F.lit(0)).cast("decimal(31,2)"),
    )
    return days


def _base(at_or_after_closing: F.Column) -> F.Column:
    return F.when(at_or_after_closing & (F.col("day_closings") > 0), F.col("reset_base")).otherwise(
        F.col("carried_base"))


def running_balance(ledger: DataFrame) -> DataFrame:
    """Per kept row: its segment number and running balance inside the segment."""
    kept = balance_rows(ledger).select("entry_id", *DAY, "entry_type", "amount")
    days = day_summaries(kept).select(*DAY, "day_closings", "prev_total", "closings_before",
                                      "reset_base", "carried_base")
    in_day = Window.partitionBy(*DAY).orderBy(F.desc("entry_type"), "entry_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = kept.withColumn("day_running", F.sum("amount").over(in_day))
    rows = rows.join(days, DAY, "inner")
    segment = F.col("closings_before") + F.when(_after_or_at_closing(), F.col("day_closings")).otherwise(F.lit(0))
    balance = F.col("prev_total") + F.col("day_running") - _base(_after_or_at_closing())
    return rows.select(
        "entry_id", "account_no", "bank_code", "booking_date", "entry_type", "amount",
        segment.cast("bigint").alias("segment"),
        balance.cast(BALANCE).alias("balance"),
    )


def day_end_balances(ledger: DataFrame) -> DataFrame:
    """Balance of each account and bank at the end of each day with kept rows.

    The last row of a day has the day's smallest entry type; its running sum
    inside the day is the whole day total, so it comes straight from the day
    summaries.
    """
    days = day_summaries(balance_rows(ledger).select(*DAY, "entry_type", "amount"))
    day_balance = F.col("prev_total") + F.col("day_total") - _base(F.col("day_ends_at_closing") == 1)
    return days.select(*DAY, day_balance.cast(BALANCE).alias("day_balance"))


def month_end_balances(ledger: DataFrame) -> DataFrame:
    """Last balance of each account, bank and month with kept rows."""
    return day_end_balances(ledger).groupBy(
        *ACCOUNT,
        F.year("booking_date").alias("year"),
        F.month("booking_date").alias("month"),
    ).agg(
        F.max("booking_date").alias("balance_date"),
        F.max_by("day_balance", "booking_date").alias("balance"),
    )


def correction_deltas(ledger: DataFrame) -> DataFrame:
    """Per account and day, the change re-dated entries make to a balance
    taken on that day: +amount on the corrected date, -amount on the booking
    date (any type, any bank)."""
    moved = ledger.filter(F.col("corrected_date").isNotNull()).select(
        "account_no", "booking_date", "corrected_date", "amount")
    events = moved.select(
        "account_no",
        F.explode(F.array(
            F.struct(F.col("corrected_date").alias("day"), F.col("amount").alias("delta")),
            F.struct(F.col("booking_date").alias("day"), (-F.col("amount")).cast("decimal(11,2)").alias("delta")),
        )).alias("e"),
    ).select("account_no", "e.day", "e.delta")
    return events.groupBy("account_no", "day").agg(F.sum("delta").cast(BALANCE).alias("delta"))


def with_corrected_balance(month_ends: DataFrame, ledger: DataFrame) -> DataFrame:
    """corrected_balance = balance + entries re-dated into the period up to
    balance_date - entries re-dated out of it.

    Equals balance + sum(amount | corrected_date <= s) - sum(amount |
    booking_date <= s) over the account's re-dated rows, so a cumulative sum
    over per-day deltas answers every month without a range join.
    """
    deltas = correction_deltas(ledger).select(
        "account_no", F.col("day").alias("at"), "delta",
        F.lit(None).cast("string").alias("bank_code"),
        F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month"),
        F.lit(None).cast("date").alias("balance_date"), F.lit(None).cast(BALANCE).alias("balance"),
        F.lit(0).alias("is_month"),
    )
    months = month_ends.select(
        "account_no", F.col("balance_date").alias("at"), F.lit(0).cast(BALANCE).alias("delta"),
        "bank_code", "year", "month", "balance_date", "balance", F.lit(1).alias("is_month"),
    )
    w = Window.partitionBy("account_no").orderBy(day_number("at")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    both = deltas.unionByName(months).withColumn("shift", F.sum("delta").over(w))
    return both.filter(F.col("is_month") == 1).select(
        "account_no", "bank_code", F.col("year").cast("int"), F.col("month").cast("int"), "balance_date",
        F.col("balance").cast(BALANCE).alias("balance"),
        (F.col("balance") + F.coalesce(F.col("shift"), F.lit(0))).cast(BALANCE).alias("corrected_balance"),
    )


def monthly_balance_report(ledger: DataFrame) -> DataFrame:
    """Month-end balance per account and bank, plus the balance corrected for
    re-dated entries; sorted by account, bank, year and month."""
    report = with_corrected_balance(month_end_balances(ledger), ledger)
    return report.orderBy("account_no", "bank_code", "year", "month")


def snapshot_reconciliation(ledger: DataFrame) -> DataFrame:
    """Each closing balance against the previous closing plus the bookings
    from the previous closing's day up to (not including) its own day."""
    bookings = ledger.filter(F.col("entry_type") == "B").groupBy(*DAY).agg(
        F.sum("amount").cast(BALANCE).alias("day_sum"), F.count(F.lit(1)).alias("day_count"))
    closings = ledger.filter(F.col("entry_type") == "E").select("entry_id", *DAY, "amount")
    marks = closings.select(
        *DAY, "entry_id", "amount", F.lit(None).cast(BALANCE).alias("day_sum"),
        F.lit(None).cast("bigint").alias("day_count"), F.lit(1).alias("is_closing"))
    both = bookings.select(
        *DAY, F.lit(None).cast("bigint").alias("entry_id"), F.lit(None).cast("decimal(11,2)").alias("amount"),
        "day_sum", "day_count", F.lit(0).alias("is_closing")).unionByName(marks)
    before = Window.partitionBy(*ACCOUNT).orderBy(day_number("booking_date")).rangeBetween(
        Window.unboundedPreceding, -1)
    both = both.withColumn("cum_sum", F.coalesce(F.sum("day_sum").over(before), F.lit(0)).cast("decimal(31,2)"))
    both = both.withColumn("cum_count", F.coalesce(F.sum("day_count").over(before), F.lit(0)))
    snaps = both.filter(F.col("is_closing") == 1)
    order = Window.partitionBy(*ACCOUNT).orderBy("booking_date", "entry_id")
    snaps = snaps.select(
        "entry_id", *DAY, "amount", "cum_sum", "cum_count",
        F.lag("booking_date").over(order).alias("prev_date"),
        F.lag("amount").over(order).alias("prev_amount"),
        F.lag("cum_sum").over(order).alias("prev_cum_sum"),
        F.lag("cum_count").over(order).alias("prev_cum_count"),
    ).filter(F.col("prev_date").isNotNull())
    expected = (F.col("prev_amount") + F.col("cum_sum") - F.col("prev_cum_sum")).cast(BALANCE)
    return snaps.select(
        "entry_id", "account_no", "bank_code", "prev_date",
        F.col("booking_date").alias("balance_date"),
        F.col("amount").alias("balance"),
        expected.alias("expected"),
        (F.col("amount") - expected).cast("decimal(22,2)").alias("difference"),
        (F.col("cum_count") - F.col("prev_cum_count")).cast("bigint").alias("bookings"),
    )


def correction_moves(ledger: DataFrame) -> DataFrame:
    """Entries re-dated into another month, per account and month pair."""
    moved = ledger.filter(
        F.col("corrected_date").isNotNull()
        & (F.trunc("corrected_date", "month") != F.trunc("booking_date", "month")))
    return moved.groupBy(
        "account_no",
        F.trunc("booking_date", "month").alias("from_month"),
        F.trunc("corrected_date", "month").alias("to_month"),
    ).agg(F.count(F.lit(1)).alias("entries"), F.sum("amount").cast(BALANCE).alias("amount"))


def monthly_cashflow(ledger: DataFrame) -> DataFrame:
    """Money in, money out and net change of bookings per account, bank and
    month, beside the change of the month-end balance since the previous
    month with a balance. ``unexplained`` is the part of that change the
    month's bookings do not account for (a snapshot that disagrees with the
    running balance, or a missing import); NULL for an account's first month.

    Every month with bookings has a month-end balance, so the report is
    driven by the month ends; the window runs over months of one account.
    """
    month = [F.year("booking_date").alias("year"), F.month("booking_date").alias("month")]
    flows = ledger.filter(F.col("entry_type") == "B").groupBy(*ACCOUNT, *month).agg(
        F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0)).cast(BALANCE).alias("money_in"),
        F.coalesce(F.sum(F.when(F.col("amount") < 0, F.col("amount"))), F.lit(0)).cast(BALANCE).alias("money_out"),
        F.sum("amount").cast(BALANCE).alias("net"),
        F.count(F.lit(1)).alias("bookings"),
    )
    ends = month_end_balances(ledger)
    joined = ends.join(flows, ACCOUNT + ["year", "month"], "left")
    order = Window.partitionBy(*ACCOUNT).orderBy("year", "month")
    change = (F.col("balance") - F.lag("balance").over(order)).cast("decimal(22,2)")
    net = F.coalesce(F.col("net"), F.lit(0).cast(BALANCE))
    return joined.select(
        *ACCOUNT, F.col("year").cast("int"), F.col("month").cast("int"),
        F.coalesce(F.col("money_in"), F.lit(0).cast(BALANCE)).alias("money_in"),
        F.coalesce(F.col("money_out"), F.lit(0).cast(BALANCE)).alias("money_out"),
        net.alias("net"),
        F.coalesce(F.col("bookings"), F.lit(0)).cast("bigint").alias("bookings"),
        "balance",
        change.alias("balance_change"),
    ).withColumn("unexplained", (F.col("balance_change") - F.col("net")).cast("decimal(23,2)"))


# DuckDB statements in the plain form (windows with peers, correlated sums),
# used to check the skew-proof rewrites above.
RUNNING_BALANCE_SQL = """
WITH kept AS (
  SELECT * FROM ledger_entries WHERE entry_type = 'B' OR isodow(booking_date) = 6
), seg AS (
  SELECT *, count(*) FILTER (WHERE entry_type = 'E') OVER (
      PARTITION BY account_no, bank_code ORDER BY booking_date, entry_type DESC
      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment
  FROM kept
)
SELECT entry_id, account_no, bank_code, booking_date, entry_type, amount, segment,
       CAST(sum(amount) OVER (PARTITION BY account_no, bank_code, segment
            ORDER BY booking_date, entry_type DESC, entry_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(21,2)) AS balance
FROM seg
"""

MONTHLY_BALANCE_SQL = """
WITH kept AS (
  SELECT * FROM ledger_entries WHERE entry_type = 'B' OR isodow(booking_date) = 6
), seg AS (
  SELECT *, count(*) FILTER (WHERE entry_type = 'E') OVER (
      PARTITION BY account_no, bank_code ORDER BY booking_date, entry_type DESC
      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS segment
  FROM kept
), run AS (
  SELECT *, sum(amount) OVER (PARTITION BY account_no, bank_code, segment
            ORDER BY booking_date, entry_type DESC, entry_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance,
         row_number() OVER (PARTITION BY account_no, bank_code, year(booking_date), month(booking_date)
            ORDER BY booking_date DESC, entry_type ASC, entry_id DESC) AS back
  FROM seg
)
SELECT r.account_no, r.bank_code, CAST(year(r.booking_date) AS INTEGER) AS year,
       CAST(month(r.booking_date) AS INTEGER) AS month, r.booking_date AS balance_date,
       CAST(r.balance AS DECIMAL(21,2)) AS balance,
       CAST(r.balance
         + coalesce((SELECT sum(c.amount) FROM ledger_entries c WHERE c.account_no = r.account_no
                     AND c.corrected_date <= r.booking_date AND r.booking_date < c.booking_date), 0)
         - coalesce((SELECT sum(c.amount) FROM ledger_entries c WHERE c.account_no = r.account_no
                     AND c.booking_date <= r.booking_date AND r.booking_date < c.corrected_date), 0)
         AS DECIMAL(21,2)) AS corrected_balance
FROM run r WHERE back = 1
"""

SNAPSHOT_RECONCILIATION_SQL = """
WITH e AS (
  SELECT entry_id, account_no, bank_code, booking_date, amount,
         lag(booking_date) OVER w AS prev_date, lag(amount) OVER w AS prev_amount
  FROM ledger_entries WHERE entry_type = 'E'
  WINDOW w AS (PARTITION BY account_no, bank_code ORDER BY booking_date, entry_id)
), x AS (
  SELECT e.*,
    (SELECT coalesce(sum(b.amount), 0) FROM ledger_entries b WHERE b.entry_type = 'B'
       AND b.account_no = e.account_no AND b.bank_code = e.bank_code
       AND b.booking_date >= e.prev_date AND b.booking_date < e.booking_date) AS bsum,
    (SELECT count(*) FROM ledger_entries b WHERE b.entry_type = 'B'
       AND b.account_no = e.account_no AND b.bank_code = e.bank_code
       AND b.booking_date >= e.prev_date AND b.booking_date < e.booking_date) AS bcount
  FROM e WHERE prev_date IS NOT NULL
)
SELECT entry_id, account_no, bank_code, prev_date, booking_date AS balance_date, amount AS balance,
       CAST(prev_amount + bsum AS DECIMAL(21,2)) AS expected,
       CAST(amount - (prev_amount + bsum) AS DECIMAL(22,2)) AS difference, bcount AS bookings
FROM x
"""

CORRECTION_MOVES_SQL = """
SELECT account_no, date_trunc('month', booking_date)::DATE AS from_month,
       date_trunc('month', corrected_date)::DATE AS to_month, count(*) AS entries,
       CAST(sum(amount) AS DECIMAL(21,2)) AS amount
FROM ledger_entries
WHERE corrected_date IS NOT NULL AND date_trunc('month', booking_date) <> date_trunc('month', corrected_date)
GROUP BY ALL
"""


# The monthly report after users' edits, in the same plain form.
ANNOTATED_MONTHLY_BALANCE_SQL = on_edited_ledger(MONTHLY_BALANCE_SQL)

# Monthly cash flow beside the month-end balance change.
MONTHLY_CASHFLOW_SQL = f"""
WITH mb AS ({MONTHLY_BALANCE_SQL}),
flows AS (
  SELECT account_no, bank_code, CAST(year(booking_date) AS INTEGER) AS year,
         CAST(month(booking_date) AS INTEGER) AS month,
         coalesce(sum(amount) FILTER (WHERE amount > 0), 0) AS money_in,
         coalesce(sum(amount) FILTER (WHERE amount < 0), 0) AS money_out,
         sum(amount) AS net, count(*) AS bookings
  FROM ledger_entries WHERE entry_type = 'B' GROUP BY ALL
), j AS (
  SELECT mb.account_no, mb.bank_code, mb.year, mb.month, coalesce(f.money_in, 0) AS money_in,
         coalesce(f.money_out, 0) AS money_out, coalesce(f.net, 0) AS net, coalesce(f.bookings, 0) AS bookings,
         mb.balance,
         mb.balance - lag(mb.balance) OVER (PARTITION BY mb.account_no, mb.bank_code ORDER BY mb.year, mb.month)
           AS balance_change
  FROM mb LEFT JOIN flows f USING (account_no, bank_code, year, month)
)
SELECT account_no, bank_code, year, month, CAST(money_in AS DECIMAL(21,2)) AS money_in,
       CAST(money_out AS DECIMAL(21,2)) AS money_out, CAST(net AS DECIMAL(21,2)) AS net, bookings,
       balance, CAST(balance_change AS DECIMAL(22,2)) AS balance_change,
       CAST(balance_change - net AS DECIMAL(23,2)) AS unexplained
FROM j
"""
