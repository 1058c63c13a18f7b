"""Recurring series on built ledgers, against a plain Python restatement."""

import datetime as dt
import statistics
from collections import defaultdict

from ledgerflow.operators.recurring import GRACE_DAYS, INTERVALS, MIN_DATES, recurring_payments
from support import ledger_frame


def _add_months(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.month - 1 + months, 12)
    year, month = d.year + y, m + 1
    for day in (d.day, 30, 29, 28):
        try:
            return dt.date(year, month, day)
        except ValueError:
            continue
    raise ValueError(d)


def brute_force(rows):
    """Every series examined directly from its bookings."""
    activity = {}
    for r in rows:
        d = dt.date.fromisoformat(r["booking_date"])
        activity[r["account_no"]] = max(activity.get(r["account_no"], d), d)
    series = defaultdict(list)
    for r in rows:
        cp = r.get("party_account") or r.get("party_name1")
        if r["entry_type"] != "B" or cp is None or float(r["amount"]) == 0:
            continue
        series[(r["account_no"], cp, round(float(r["amount"]), 2))].append(r)
    out = {}
    for key, rs in series.items():
        dates = sorted({dt.date.fromisoformat(r["booking_date"]) for r in rs})
        if len(dates) < MIN_DATES:
            continue
        gaps = [(b - a).days for a, b in zip(dates, dates[1:])]
        median = statistics.median(gaps)
        hit = [row for row in INTERVALS if row[1] <= median <= row[2]]
        if not hit:
            continue
        name, lo, hi, months, days = hit[0]
        on = sum(lo <= g <= hi for g in gaps)
        if on * 2 < len(dates) - 1:
            continue
        last = dates[-1]
        nxt = _add_months(last, months) if months else last + dt.timedelta(days=days)
        names = [r.get("party_name1") for r in rs if dt.date.fromisoformat(r["booking_date"]) == last]
        names = [n for n in names if n is not None]
        out[key] = (name, len(rs), dates[0], last, on, sum(g > hi for g in gaps), nxt,
                    max(names) if names else None,
                    nxt + dt.timedelta(days=GRACE_DAYS) < activity[key[0]])
    return out


def _monthly(account, party, amount, dates, **extra):
    return [dict(account_no=account, bank_code="10000000", entry_type="B", currency="EUR", booking_date=d,
                 amount=amount, party_account=party, **extra) for d in dates]


def test_recurring_matches_brute_force(spark):
    rows = []
    # rent: monthly on the first, month ends included, one month missing
    rows += _monthly("0000000001", "DE001", "-750.00",
                     ["2025-01-31", "2025-02-28", "2025-03-31", "2025-05-31", "2025-06-30", "2025-07-31"],
                     party_name1="Vermieter")
    # weekly pocket money, two payments on one day
    rows += _monthly("0000000001", "DE002", "-20.00",
                     ["2025-06-02", "2025-06-09", "2025-06-09", "2025-06-16", "2025-06-23"], party_name1="Kind")
    # salary with no party account: the name is the counterparty
    rows += _monthly("0000000001", None, "2500.00", ["2025-04-25", "2025-05-26", "2025-06-25", "2025-07-25"],
                     party_name1="Arbeitgeber")
    # the same counterparty at irregular gaps: not recurring
    rows += _monthly("0000000001", "DE003", "-9.99", ["2025-01-01", "2025-01-03", "2025-03-20", "2025-03-21"])
    # a yearly insurance premium and an amount change in a monthly debit
    rows += _monthly("0000000002", "DE004", "-120.00", ["2022-03-01", "2023-03-01", "2024-03-02"])
    rows += _monthly("0000000002", "DE005", "-45.00", ["2024-01-15", "2024-02-15", "2024-03-15"])
    rows += _monthly("0000000002", "DE005", "-49.00", ["2024-04-15", "2024-05-15", "2024-06-15", "2024-07-15"])
    # closings, zero amounts and rows without counterparty are never series
    rows += [dict(account_no="0000000002", bank_code="10000000", entry_type="E", currency="EUR",
                  booking_date=d, amount="100.00", party_account="DE006") for d in
             ["2024-04-06", "2024-05-04", "2024-06-01", "2024-06-29"]]
    rows += _monthly("0000000002", "DE007", "0.00", ["2024-04-01", "2024-05-01", "2024-06-01"])
    rows += _monthly("0000000002", None, "-5.00", ["2024-04-01", "2024-05-01", "2024-06-01"])
    rows = [dict(r, entry_id=i + 1) for i, r in enumerate(rows)]
    got = {}
    for r in recurring_payments(ledger_frame(spark, rows)).collect():
        got[(r.account_no, r.counterparty, round(float(r.amount), 2))] = (
            r.interval, r.payments, r.first_date, r.last_date, r.on_schedule, r.late_gaps, r.next_expected,
            r.party_name1, r.overdue)
    want = brute_force(rows)
    assert got == want
    assert got[("0000000001", "DE001", -750.0)][0] == "monthly"
    assert got[("0000000001", "DE001", -750.0)][5] == 1
    assert got[("0000000001", "DE002", -20.0)][1] == 5
    assert got[("0000000001", "Arbeitgeber", 2500.0)][0] == "monthly"
    assert got[("0000000002", "DE004", -120.0)][0] == "yearly"
    assert got[("0000000002", "DE005", -45.0)][8] is True
    assert got[("0000000002", "DE005", -49.0)][8] is False
    assert ("0000000001", "DE003", -9.99) not in got
    assert not any(k[1] in ("DE006", "DE007") for k in got)
