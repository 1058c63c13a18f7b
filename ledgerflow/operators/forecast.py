"""Cash flow forecast: what is expected to be booked in the coming weeks.

Salaries, rents and other series of equal amounts go on at their interval; everything else
is expected to be what it was in a usual week. Both come from aggregates of a series or of an
account's weeks, however many bookings there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEKS = 13
YEAR = 364  # 52 whole weeks
# Interval: shortest and longest usual gap in days, and the step to the next payment in months or days.
INTERVALS = [(5, 9, 0, 7), (12, 16, 0, 14), (26, 35, 1, 0), (85, 99, 3, 0), (355, 375, 12, 0)]
GRACE_DAYS = 10  # a series whose next payment is later than this has ended
SERIES = ["account_no", "counterparty", "amount"]


def expected_payments(bookings: DataFrame, as_of: F.Column) -> tuple[DataFrame, DataFrame]:
    """Payments expected after ``as_of`` (account_no, day, amount), and the series that they go on from.

    A series has the same account, counterparty and amount on two days or more, mostly at one of the known intervals.
    Monthly ones come on their usual day of the month; weekends put a payment off to Monday."""
    days = bookings.withColumn("counterparty", F.coalesce("party_account", "party_name1")).where("counterparty is not null and amount <> 0").groupBy(
        *SERIES, "booking_date").agg(F.count(F.lit(1)).alias("times"))
    before = Window.partitionBy(*SERIES).orderBy("booking_date")
    days = days.withColumn("gap", F.datediff("booking_date", F.lag("booking_date").over(before)))
    series = days.groupBy(*SERIES).agg(
        F.max("booking_date").alias("last"), F.median("gap").alias("gap"), F.count("gap").alias("gaps"), F.mode(F.dayofmonth("booking_date"), True).alias("day"),
        *[F.count_if(F.col("gap").between(least, most)).alias(f"fit{i}") for i, (least, most, _, _) in enumerate(INTERVALS)])
    kinds = F.lit(None).cast("struct<months:int,days:int>")
    for i, (least, most, months, step) in enumerate(INTERVALS):
        kinds = F.when(F.col("gap").between(least, most) & (F.col(f"fit{i}") * 2 >= F.col("gaps")),
                       F.struct(F.lit(months).alias("months"), F.lit(step).alias("days"))).otherwise(kinds)
    series = series.withColumn("step", kinds).where("step is not null")

    count = F.floor((WEEKS * 7 + GRACE_DAYS) / F.greatest(F.col("step.days"), F.col("step.months") * 28)) + 2
    coming = series.select(*SERIES, "last", "day", "step", F.explode(F.sequence(F.lit(1), count.cast("int"))).alias("n"))
    month = F.add_months(F.trunc("last", "month"), F.col("n") * F.col("step.months"))
    on_day = F.least(F.date_add(month, F.col("day") - 1), F.last_day(month))
    due = F.when(F.col("step.months") > 0, on_day).otherwise(F.date_add("last", F.col("n") * F.col("step.days")))
    due = F.date_add(due, F.when(F.weekday(due) == 5, 2).when(F.weekday(due) == 6, 1).otherwise(0))
    coming = coming.withColumn("due", due)
    ended = coming.where((F.col("n") == 1) & (F.col("due") < F.date_sub(as_of, GRACE_DAYS))).select(*SERIES)
    return coming.where(F.col("due") > as_of).join(ended, SERIES, "left_anti").select("account_no", F.col("due").alias("day"), "amount"), series.select(*SERIES)


def cash_flow_forecast(ledger: DataFrame, as_of: str) -> DataFrame:
    """Each active account's expected net cash flow in each of the next weeks: account_no, week_start, expected_net.

    Accounts with a booking in the 52 weeks up to ``as_of`` are active. Later bookings are not looked at.
    """
    today = F.lit(as_of).cast("date")
    bookings = ledger.where((F.col("entry_type") == "B") & (F.col("booking_date") <= today))
    coming, series = expected_payments(bookings, today)
    week_of = F.floor((F.datediff("day", today) - 1) / 7).cast("int")
    regular = coming.groupBy("account_no", week_of.alias("week")).agg(F.sum("amount").cast("double").alias("regular"))

    recent = bookings.where(F.col("booking_date") > F.date_sub(today, YEAR))
    accounts = recent.select("account_no").distinct()
    other = recent.withColumn("counterparty", F.coalesce("party_account", "party_name1")).join(series, SERIES, "left_anti")
    weeks = other.groupBy("account_no", F.floor(F.datediff(today, "booking_date") / 7).alias("week")).agg(F.sum("amount").cast("double").alias("net"))
    # The median over all weeks of the year; weeks without a booking count as 0.
    sums = F.array_sort(F.concat(F.collect_list("net"), F.array_repeat(F.lit(0.0), F.lit(YEAR // 7) - F.count(F.lit(1)).cast("int"))))
    usual = weeks.groupBy("account_no").agg(sums.alias("nets")).select("account_no", F.get("nets", F.lit(YEAR // 14)).alias("usual"))

    every = accounts.select("account_no", F.explode(F.sequence(F.lit(0), F.lit(WEEKS - 1))).alias("week"))
    return every.join(regular, ["account_no", "week"], "left").join(usual, "account_no", "left").select(
        "account_no", F.date_add(today, F.col("week") * 7 + 1).alias("week_start"),
        F.round(F.coalesce("regular", F.lit(0.0)) + F.coalesce("usual", F.lit(0.0)), 2).alias("expected_net"))
