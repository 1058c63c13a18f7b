"""Another ledger merged in, bank codes of today, and the forecast. Rows in these tests are made up unless they are read from the tables."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow import jobs
from ledgerflow.operators import forecast, successions
from ledgerflow.plans.merging import merge_ledger
from ledgerflow.plans.store import LedgerStore
from ledgerflow.session import new_run_dir
from support import data_root, diff, duck_rows, ledger_frame, spark_rows

ROW = dict(account_no="0000000001", bank_code="10000000", entry_type="B", booking_date="2024-01-02", currency="EUR", amount="5")


def test_known_entries_keep_their_id_and_take_annotations(spark):
    base = new_run_dir(spark, "base")
    ledger_frame(spark, [dict(ROW, entry_id=3), dict(ROW, entry_id=5), dict(ROW, entry_id=6, amount="6", category="Mine"),
                         dict(ROW, entry_id=9, amount="7", purpose=["A"])]).write.parquet(base)
    store = LedgerStore(spark, new_run_dir(spark, "merged"), base=[base])
    branch = ledger_frame(spark, [
        dict(ROW, entry_id=3), dict(ROW, entry_id=4, category="Later"), dict(ROW, entry_id=2, corrected_date="2024-02-01"), dict(ROW, entry_id=1, amount="6", category="Theirs"),
        dict(ROW, entry_id=8, amount="7", purpose=["B"], category="New"), dict(ROW, entry_id=7, amount="7", purpose=["B"])])
    aliases = spark.createDataFrame([], "bank_code string, alias_code string")
    want = {3: (None, dt.date(2024, 2, 1)), 5: (None, None), 6: ("Mine", None), 9: (None, None), 10: (None, None), 11: ("New", None)}
    got = lambda: {r.entry_id: (r.category, r.corrected_date) for r in merge_ledger(store, branch, aliases).collect()}
    assert got() == want
    assert got() == {**want, 10: ("New", None)}  # now held, so it takes over what its copy in the branch has
    first = {(r.branch_id, r.entry_id) for r in spark.read.parquet(f"{store.location}/merged").collect()}
    assert first == {(1, 6), (2, 3), (3, 3), (4, 3), (7, 10), (8, 10)}


def test_branch_ledger_merges_once(spark):
    root, place = data_root("sf0.001"), new_run_dir(spark, "merge")
    once, ledger, branch = jobs.merge_ledgers(spark, root, place), jobs._ledger(spark, root), jobs._branch(spark, root)
    count = once.count()
    found = spark.read.parquet(f"{place}/merged")
    assert count == ledger.count() + branch.count() - found.count() and found.count() > 0
    assert once.join(ledger, "entry_id", "left_semi").drop("corrected_date", "category", "splits").exceptAll(ledger.drop("corrected_date", "category", "splits")).count() == 0
    assert jobs.merge_ledgers(spark, root, place).count() == count


def test_chains_and_loops_of_bank_codes(spark):
    day, late = dt.date(2020, 1, 1), dt.date(2030, 1, 1)
    rows = [(f"c{i}", f"c{i + 1}", day) for i in range(37)] + [("a", "b", day), ("b", "c", day), ("c", "b", day), ("s", "s", day), ("f", "c5", day), ("c37", "z", late)]
    frame = spark.createDataFrame(rows, "bank_code string, successor_code string, valid_from date")
    got = {r.bank_code: r.current_code for r in successions.current_codes(frame, "2026-06-30").collect()}
    assert got == {**{f"c{i}": "c37" for i in range(37)}, "f": "c37"}
    assert successions.current_codes(frame.limit(0), "2026-06-30").count() == 0


def test_restated_ledger(spark):
    root, place = data_root("sf0.001"), new_run_dir(spark, "restated")
    got, want = spark_rows(jobs.restate_merged_banks(spark, root, store_location=place)), duck_rows(root, successions.RESTATE_BANKS_SQL)
    assert got == want, diff(got, want)
    assert spark_rows(jobs.restate_merged_banks(spark, root, store_location=place)) == got != spark_rows(jobs._ledger(spark, root))


def test_forecast_is_nearer_than_no_forecast(spark):
    branch = jobs._branch(spark, data_root("sf0.01"))
    weeks = forecast.cash_flow_forecast(branch, "2026-03-31")
    early = forecast.cash_flow_forecast(branch.where("booking_date <= '2026-03-31'"), "2026-03-31")
    assert spark_rows(weeks) == spark_rows(early)
    booked = branch.where("entry_type = 'B'").select("account_no", "booking_date", F.col("amount").cast("double").alias("amount"))
    both = weeks.join(booked, (weeks.account_no == booked.account_no) & booked.booking_date.between(F.col("week_start"), F.date_add("week_start", 6)), "left").groupBy(
        weeks.account_no, "week_start").agg(F.first("expected_net").alias("expected"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("actual"))
    error, size, rows = both.agg(F.sum(F.abs(F.col("expected") - F.col("actual"))), F.sum(F.abs("actual")), F.count("*")).first()
    assert rows % 13 == 0 and rows > 0 and error <= 0.6 * size


def test_forecast_follows_intervals(spark):
    pay = lambda i, day, amount, party: dict(ROW, entry_id=i, booking_date=day, amount=amount, party_name1=party)
    rows = [pay(i, f"2024-0{i}-05", "-700", "Landlord") for i in range(1, 4)] + [pay(10 + i, str(dt.date(2024, 1, 1) + dt.timedelta(7 * i)), "-10", "Club") for i in range(13)]
    got = {str(r.week_start): r.expected_net for r in forecast.cash_flow_forecast(ledger_frame(spark, rows), "2024-03-31").collect()}
    assert len(got) == 13 and got["2024-04-01"] == -710 and got["2024-05-06"] == -710 and got["2024-06-03"] == -710  # 5 May is a Sunday
    assert sum(got.values()) == -3 * 700 - 13 * 10
