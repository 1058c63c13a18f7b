"""Overdrafts, on a made-up account and against a day-by-day reading of the running balance."""

import datetime as dt

from ledgerflow import jobs
from ledgerflow.operators import balances, positions
from support import data_root, ledger_frame


def test_overdrawn_periods_of_one_account(spark):
    moves = [("2024-03-04", "-5"), ("2024-03-06", "-2"), ("2024-03-09", "10"), ("2024-03-11", "-4"), ("2024-03-11", "2")]
    rows = [dict(entry_id=i, account_no="1", bank_code="2", entry_type="B", booking_date=d, currency="EUR", amount=a)
            for i, (d, a) in enumerate(moves)]
    got = positions.overdrawn_periods(ledger_frame(spark, rows)).collect()
    assert [(str(r.start_date), str(r.end_date), float(r.lowest_balance)) for r in got] == [("2024-03-04", "2024-03-08", -7.0)]
    still = positions.overdrawn_periods(ledger_frame(spark, rows[:2])).collect()
    assert [(str(r.start_date), r.end_date, float(r.lowest_balance)) for r in still] == [("2024-03-04", None, -7.0)]


def test_overdrawn_periods_of_a_whole_ledger(spark):
    root = data_root("sf0.001")
    days = {}
    for r in balances.day_end_balances(jobs.read_ledger_job(spark, root)).collect():
        days.setdefault((r.account_no, r.bank_code), {})[r.booking_date] = r.day_balance
    expected = set()
    for account, by_day in days.items():
        start = low = None
        for day in sorted(by_day):
            if by_day[day] < 0:
                start, low = start or day, min(low or 0, by_day[day])
            elif start:
                expected.add((*account, start, day - dt.timedelta(1), low))
                start = low = None
        if start:
            expected.add((*account, start, None, low))
    got = {(r.account_no, r.bank_code, r.start_date, r.end_date, r.lowest_balance)
           for r in jobs.overdrawn_periods(spark, root).collect()}
    assert got == expected and got
