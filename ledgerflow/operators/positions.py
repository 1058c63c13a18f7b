"""What accounts hold over time: totals by month, overdrafts, budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.balances import (ACCOUNT, MONTHLY_BALANCE_SQL, day_end_balances, month_end_balances)
from ledgerflow.operators.categories import CATEGORY_MONTH_TOTALS_SQL, category_month_totals


def total_balance_by_month(ledger: DataFrame) -> DataFrame:
    """All accounts' balances summed per calendar month, each carried forward
    from its last month with entries.

    An account changes the total only in months where it has a balance, so the
    changes are summed per month first and accumulated over the months alone.
    """
    order = Window.partitionBy(*ACCOUNT).orderBy("year", "month")
    before = F.lag("balance").over(order)
    changes = month_end_balances(ledger).select(
        F.make_date("year", "month", F.lit(1)).alias("at"), (F.col("balance") - F.coalesce(before, F.lit(0))).alias("change"),
        before.isNull().cast("int").alias("opened"))
    months = changes.groupBy("at").agg(F.sum("change").alias("change"), F.sum("opened").alias("opened"), F.count(F.lit(1)).alias("moved"))
    every = months.agg(F.min("at").alias("a"), F.max("at").alias("b")).where("a is not null").select(
        F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("at"))
    so_far = Window.orderBy("at")  # one row per calendar month
    accounts = F.sum(F.coalesce("opened", F.lit(0))).over(so_far)
    return every.join(months, "at", "left").select(
        F.year("at").alias("year"), F.month("at").alias("month"),
        F.sum(F.coalesce("change", F.lit(0))).over(so_far).cast("decimal(31,2)").alias("total_balance"),
        accounts.alias("accounts"), (accounts - F.coalesce("moved", F.lit(0))).alias("carried"))


def overdrawn_periods(ledger: DataFrame) -> DataFrame:
    """Runs of days on which an account ends below zero, with their lowest
    balance; the end is NULL while an account is still overdrawn."""
    order = Window.partitionBy(*ACCOUNT).orderBy("booking_date")
    days = day_end_balances(ledger).select(
        "*", F.sum((F.col("day_balance") >= 0).cast("int")).over(order).alias("period"),
        F.when(F.lead("day_balance").over(order) >= 0, F.date_sub(F.lead("booking_date").over(order), 1)).alias("until"))
    return days.filter("day_balance < 0").groupBy(*ACCOUNT, "period").agg(
        F.min("booking_date").alias("start_date"), F.max("until").alias("end_date"),
        F.min("day_balance").cast("decimal(21,2)").alias("lowest_balance")).drop("period")


def category_budget_report(ledger: DataFrame, budgets: DataFrame) -> DataFrame:
    """Monthly spending per account against the budget of each category, which
    covers the categories below it too."""
    budget = budgets.groupBy("account_no", "category").agg(F.sum("monthly_amount").cast("decimal(21,2)").alias("budget"))
    levels = F.array_distinct(F.array_compact(F.array("level1", "level2", "level3")))
    spent = category_month_totals(ledger).select("account_no", "year", "month", "total", F.explode(levels).alias("category"))
    spent = spent.groupBy("account_no", "category", "year", "month").agg((-F.sum("total")).cast("decimal(31,2)").alias("spent"))
    return spent.join(budget, ["account_no", "category"]).select(
        "account_no", "category", "year", "month", "budget", "spent",
        (F.col("budget") - F.col("spent")).cast("decimal(32,2)").alias("remaining"), (F.col("spent") > F.col("budget")).alias("overspent"))


# DuckDB statements that look each day and month up on its own, for checking the jobs.
TOTAL_BALANCE_BY_MONTH_SQL = f"""
WITH report AS (SELECT *, make_date(year, month, 1) AS first_day FROM ({MONTHLY_BALANCE_SQL})),
months AS (
  SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE) AS m
  FROM (SELECT min(first_day) AS a, max(first_day) AS b FROM report)
), latest AS (
  SELECT m, account_no, bank_code, max(first_day) AS first_day, arg_max(balance, first_day) AS balance
  FROM months JOIN report ON first_day <= m GROUP BY ALL
)
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, CAST(sum(balance) AS DECIMAL(31,2)) AS total_balance,
       count(*) AS accounts, count(*) FILTER (WHERE first_day < m) AS carried
FROM latest GROUP BY m"""

CATEGORY_BUDGET_REPORT_SQL = f"""
WITH totals AS ({CATEGORY_MONTH_TOTALS_SQL}),
budget AS (SELECT account_no, category, sum(monthly_amount) AS budget FROM category_budgets GROUP BY ALL)
SELECT b.account_no, b.category, t.year, t.month, b.budget, -sum(t.total) AS spent, b.budget + sum(t.total) AS remaining,
       -sum(t.total) > b.budget AS overspent
FROM budget b JOIN totals t ON t.account_no = b.account_no AND (b.category = t.level1 OR b.category = t.level2 OR b.category = t.level3)
GROUP BY b.account_no, b.category, t.year, t.month, b.budget"""
