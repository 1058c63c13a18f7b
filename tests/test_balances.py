"""Monthly balances, corrections, latest balance and recent bookings on a
small hand-built account."""

from decimal import Decimal

from ledgerflow.operators import balances, digest
from support import ledger_frame

ACCOUNT = dict(account_no="0000004711", bank_code="10000000", currency="EUR")
ROWS = [
    dict(entry_id=1, entry_type="B", booking_date="2024-01-03", amount="10.00"),
    dict(entry_id=2, entry_type="E", booking_date="2024-01-05", amount="999.00"),  # a Friday: ignored
    dict(entry_id=3, entry_type="E", booking_date="2024-01-06", amount="1000.00"),  # Saturday closing
    dict(entry_id=4, entry_type="B", booking_date="2024-01-06", amount="-50.00"),  # on top of it
    dict(entry_id=5, entry_type="B", booking_date="2024-01-30", amount="-200.00", corrected_date="2024-02-01"),
    dict(entry_id=6, entry_type="B", booking_date="2024-02-02", amount="300.00", corrected_date="2024-01-15"),
    dict(entry_id=7, entry_type="B", booking_date="2024-02-05", amount="40.00", corrected_date="2024-01-31"),
    dict(entry_id=8, entry_type="E", booking_date="2024-04-06", amount="2000.00"),
    dict(entry_id=9, entry_type="A", booking_date="2024-04-13", amount="2000.00"),  # Saturday, summed
]


def _ledger(spark, rows=ROWS):
    return ledger_frame(spark, [{**ACCOUNT, **r} for r in rows])


def test_monthly_balance_report(spark):
    got = [(r.year, r.month, str(r.balance_date), r.balance, r.corrected_balance)
           for r in balances.monthly_balance_report(_ledger(spark)).collect()]
    assert got == [
        (2024, 1, "2024-01-30", Decimal("750.00"), Decimal("1250.00")),
        (2024, 2, "2024-02-05", Decimal("1090.00"), Decimal("1090.00")),
        (2024, 4, "2024-04-13", Decimal("4000.00"), Decimal("4000.00")),
    ]


def test_running_balance_segments(spark):
    got = {r.entry_id: (r.segment, r.balance) for r in balances.running_balance(_ledger(spark)).collect()}
    assert 2 not in got
    assert got[1] == (0, Decimal("10.00"))
    assert got[3] == (1, Decimal("1000.00"))
    assert got[4] == (1, Decimal("950.00"))
    assert got[9] == (2, Decimal("4000.00"))


def test_two_closings_on_one_saturday_add_up(spark):
    rows = [dict(entry_id=1, entry_type="E", booking_date="2024-01-06", amount="100.00"),
            dict(entry_id=2, entry_type="E", booking_date="2024-01-06", amount="5.00"),
            dict(entry_id=3, entry_type="Z", booking_date="2024-01-06", amount="7.00"),
            dict(entry_id=4, entry_type="B", booking_date="2024-01-05", amount="1.00")]
    got = {r.entry_id: (r.segment, r.balance) for r in balances.running_balance(_ledger(spark, rows)).collect()}
    # Z sorts before E on the day, so it adds to the previous segment.
    assert got[4] == (0, Decimal("1.00"))
    assert got[3] == (0, Decimal("8.00"))
    assert got[1] == (2, Decimal("100.00"))
    assert got[2] == (2, Decimal("105.00"))


def test_latest_balance_empty_when_later_activity(spark):
    watched = spark.createDataFrame([("0000004711", "a@example.invalid")], "account_no string, mail_to string")
    assert digest.latest_balance(_ledger(spark), watched).count() == 0
    got = digest.latest_balance(_ledger(spark, ROWS[:-1]), watched).collect()
    assert [(str(r.balance_date), r.amount) for r in got] == [("2024-04-06", Decimal("2000.00"))]


def test_recent_bookings_order(spark):
    watched = spark.createDataFrame([("0000004711", "a@example.invalid")], "account_no string, mail_to string")
    got = [r.entry_id for r in digest.recent_bookings(_ledger(spark), watched, "2024-02-06").collect()]
    assert got == [7, 6, 5]


def test_digest_for_account_without_data(spark):
    watched = spark.createDataFrame([("0000004711", "a@example.invalid"), ("0009999999", "b@example.invalid"),
                                     ("0009999999", "b@example.invalid")], "account_no string, mail_to string")
    rows = {(r.account_no, r.subject, r.body) for r in digest.account_digest(_ledger(spark), watched, "2024-02-06").collect()}
    assert ("0009999999", "Account-info 0009999999: ", "") in rows
    assert digest.account_digest(_ledger(spark), watched, "2024-02-06").count() == 3
    body = [b for a, s, b in rows if a == "0000004711"][0]
    assert body.splitlines()[0] == digest.DIGEST_HEADER
    assert body.splitlines()[1] == "2024-02-05\t40.00\tNULL\tNULL\tNULL"


def test_snapshot_reconciliation(spark):
    rows = [dict(entry_id=1, entry_type="E", booking_date="2024-01-06", amount="100.00"),
            dict(entry_id=2, entry_type="B", booking_date="2024-01-06", amount="-10.00"),
            dict(entry_id=3, entry_type="B", booking_date="2024-01-09", amount="-5.00"),
            dict(entry_id=4, entry_type="B", booking_date="2024-01-13", amount="-1.00"),
            dict(entry_id=5, entry_type="E", booking_date="2024-01-13", amount="80.00")]
    got = balances.snapshot_reconciliation(_ledger(spark, rows)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.entry_id, r.expected, r.difference, r.bookings) == (5, Decimal("85.00"), Decimal("-5.00"), 2)


def test_monthly_cashflow(spark):
    acct = dict(account_no="0000000042", bank_code="20000000", currency="EUR")
    rows = [
        dict(entry_id=1, entry_type="E", booking_date="2025-01-04", amount="100.00", **acct),  # a Saturday
        dict(entry_id=2, entry_type="B", booking_date="2025-01-10", amount="-30.00", **acct),
        dict(entry_id=3, entry_type="B", booking_date="2025-01-20", amount="50.00", **acct),
        # February has no rows at all; March starts from a closing that is 5.00 short
        dict(entry_id=4, entry_type="E", booking_date="2025-03-01", amount="115.00", **acct),
        dict(entry_id=5, entry_type="B", booking_date="2025-03-03", amount="-15.00", **acct),
        dict(entry_id=6, entry_type="B", booking_date="2025-03-03", amount="0.00", **acct),
        # April only has a Saturday closing
        dict(entry_id=7, entry_type="E", booking_date="2025-04-05", amount="100.00", **acct),
        # a closing on a weekday is not a balance row
        dict(entry_id=8, entry_type="E", booking_date="2025-04-08", amount="999.00", **acct),
    ]
    got = {(r.year, r.month): r for r in balances.monthly_cashflow(ledger_frame(spark, rows)).collect()}
    assert sorted(got) == [(2025, 1), (2025, 3), (2025, 4)]
    jan, mar, apr = got[(2025, 1)], got[(2025, 3)], got[(2025, 4)]
    assert (jan.money_in, jan.money_out, jan.net, jan.bookings) == (Decimal("50.00"), Decimal("-30.00"),
                                                                    Decimal("20.00"), 2)
    assert jan.balance == Decimal("120.00") and jan.balance_change is None and jan.unexplained is None
    assert (mar.net, mar.bookings, mar.balance) == (Decimal("-15.00"), 2, Decimal("100.00"))
    assert (mar.balance_change, mar.unexplained) == (Decimal("-20.00"), Decimal("-5.00"))
    assert (apr.money_in, apr.money_out, apr.net, apr.bookings) == (Decimal("0.00"), Decimal("0.00"),
                                                                    Decimal("0.00"), 0)
    assert (apr.balance, apr.balance_change, apr.unexplained) == (Decimal("100.00"), Decimal("0.00"),
                                                                  Decimal("0.00"))
