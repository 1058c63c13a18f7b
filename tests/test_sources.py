"""Statement readers on small files built here (all values are made up for
the tests)."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerflow.schema import STATEMENT_FILES_SCHEMA
from ledgerflow.sources import  nested, statements

ARRIVED = dt.datetime(2026, 7, 1, 0, 0, 0)


def files(spark, *items):
    rows = [(name, fmt, ARRIVED, bytearray(text.encode(enc) if isinstance(text, str) else text))
            for name, fmt, text, enc in items]
    return spark.createDataFrame(rows, STATEMENT_FILES_SCHEMA)


def by_pos(df):
    return {r.source_pos: r for r in df.collect()}


def test_decode_and_lines(spark):
    f = files(spark, ("inbound.csv/a.csv", "csv", "Konto;x\r\n\r\n   \nzweite Zeile  \n", "utf-8"),
              ("inbound.csv/b.csv", "csv", "Grüße\n", "latin-1"))
    decoded = {r.source_file: r for r in statements.decode_statement_files(f).collect()}
    assert decoded["inbound.csv/a.csv"].is_valid_utf8 is True
    assert decoded["inbound.csv/b.csv"].is_valid_utf8 is False
    assert decoded["inbound.csv/b.csv"].text == "Grüße\n"
    lines = [(r.line_no, r.line) for r in statements.read_statement_lines(f).collect()
             if r.source_file == "inbound.csv/a.csv"]
    assert sorted(lines) == [(1, "Konto;x"), (4, "zweite Zeile  ")]


MT940 = (":20:START@@:25:10000000/4711@@:28C:1@@:60F:C961202DEM1000,00@@\r\n"
         ":61:9612031204DM45,10NSTONONREF@@\r\n"
         ":86:008?00DAUERAUFTRAG (008)?1012?20MIETE?21DEZ@@EMBER?3020000000?31998877?32MUSTER@@\r\n"
         ":61:961205RD5,NCHK000123@@:62F:C961205DEM959,90@@:99:UNKNOWN@@-")


CTX_SCHEMA = ("source_file string, account_pos int, bank_code string, account_no string, currency string, "
              "transactions array<struct<type:string, bank_code:string, account_no:string, party_name:string, "
              "ultimate_debtor:string, party_bank:string, party_account:string, amount:decimal(11,2), "
              "currency:string, booking_date:string, value_date:string, purpose:string>>, "
              "balances array<struct<type:string, date:string, amount:decimal(11,2)>>")


@pytest.mark.parametrize("dates, types, kept", [
    (["20240101", "20240102", "20240102"], ["booked"] * 3, ["20240101"]),
    (["20240101", "20240101", "20240101"], ["booked"] * 3, ["20240101"]),
    (["20240101", "20240102", "20240101"], ["booked"] * 3, ["20240101", "20240102", "20240101"]),
    (["20240101", "20240101"], ["booked", "expected"], []),
    (["20240105"], ["temporary"], []),
])
def test_account_context_balances(spark, dates, types, kept):
    bals = [(t, d, Decimal(i + 1)) for i, (d, t) in enumerate(zip(dates, types))]
    txns = [("notedStatement", "1", "4711", "P", None, None, None, Decimal("1.00"), "EUR", "20240101", None, "X"),
            (None, "10000000", "4711", "SHOP", "ULTIMATE", "2", "3", Decimal("-2.00"), None, "20240101", None,
             "WHOLE PURPOSE " * 20)]
    df = spark.createDataFrame([("f", 0, "10000000", "4711", None, txns, bals)], CTX_SCHEMA)
    rows = sorted(nested.ingest_account_context(df).collect(), key=lambda r: r.source_pos)
    assert rows[0].entry_type == "B" and rows[0].party_name2 == "ULTIMATE" and len(rows[0].purpose) == 1
    assert [r.booking_date.strftime("%Y%m%d") for r in rows[1:]] == kept
    assert [r.source_pos for r in rows] == list(range(len(rows)))


def test_legacy_tables(spark):
    bookings = spark.createDataFrame(
        [(1, "4711", "10000000", 5, 1000000000, None, "12", "LASTSCHRIFT (005)", 1250, 1),
         (2, "4711", "10000000", 6, 0, None, "12", "X", 100, 0)],
        "booking_id bigint, account_no string, bank_code string, booking_no int, booking_epoch bigint, "
        "value_epoch bigint, journal_no string, booking_text string, amount_cents bigint, is_debit int")
    lines = spark.createDataFrame(
        [(10, 1, 1, "EUR 6,39"), (11, 1, 10000, "DEM"), (12, 1, 2, "RENT"), (13, 1, 3, "Bankverbdg.: (Blz./KtoNr.)"),
         (14, 1, 4, "20000000 / 998877"), (15, 1, 5, "MUSTER"), (16, 9, 1, "ORPHAN")],
        "line_id bigint, booking_id bigint, line_no int, text string")
    values = nested.legacy_booking_values(bookings).collect()
    assert len(values) == 1
    v = values[0]
    assert (str(v.booking_date), v.amount, v.reference, v.account_no, v.journal_no, v.booking_text) == (
        "2001-09-09", Decimal("-12.50"), "5", "0000004711", "0012", "LASTSCHRIFT")
    texts = {r.booking_id: r for r in nested.legacy_text_purposes(bookings, lines).collect()}
    t = texts[1]
    assert (t.currency, t.party_bank, t.party_account, t.party_name1) == ("DEM", "20000000", "998877", "MUSTER")
    assert t.purpose == ["RENT", None, None, None]
    assert texts[2].purpose is None
    entry = nested.ingest_legacy_tables(bookings, lines).collect()[0]
    assert (entry.currency, entry.party_bank) == ("DEM", "20000000")


def test_one_carriage_return_is_removed(spark):
    f = files(spark, ("inbound.csv/c.csv", "csv", "a\r\r\nb\r\n", "utf-8"))
    assert sorted(r.line for r in statements.read_statement_lines(f).collect()) == ["a\r", "b"]
