"""The tolerant duplicate rule, stored-ledger matching and the in-batch fold."""

import datetime as dt
import decimal

import pytest

from ledgerflow.operators import matching, normalise
from ledgerflow.plans.importing import append_new_entries
from ledgerflow.plans.store import LedgerStore
from ledgerflow.session import new_run_dir
from support import incoming_frame, ledger_frame

STORED = dict(entry_id=1, account_no="0000004711", bank_code="70020270", entry_type="B",
              booking_date="2024-03-04", value_date="2024-03-06", currency="EUR", amount="-25.00",
              party_name1="MUSTER", purpose=["RENT MARCH"])
NEW = {k: v for k, v in STORED.items() if k != "entry_id"}

# (change to the stored row, expected verdict code or None for no candidate)
CASES = [
    ({}, 900),
    ({"currency": "USD"}, 900),
    ({"party_name2": "SOMEONE"}, 900),
    ({"purpose": ["SVWZ+RENT", "MAR CH 2024"]}, 900),
    ({"party_name1": None, "purpose": None}, 900),
    ({"purpose": ["RENT APRIL"]}, -900),
    ({"party_name1": "Muster"}, -112),
    ({"booking_date": "2024-03-05", "value_date": "2024-03-04"}, 900),
    ({"booking_date": "2024-03-06", "value_date": None}, None),
    ({"bank_code": "70020001", "party_name1": "OTHER"}, 21),
    ({"bank_code": "70020001", "party_name1": "OTHER", "booking_date": "2024-03-05", "value_date": "2024-03-04"},
     -112),
    ({"bank_code": "10000000"}, -20),
]


@pytest.fixture(scope="module")
def aliases(spark):
    return spark.createDataFrame([("70020270", "70020001"), ("70020001", "70020270")],
                                 "bank_code string, alias_code string")


def test_verdict_codes(spark, aliases):
    ledger = ledger_frame(spark, [STORED])
    rows = [{**NEW, **change, "source_file": "f", "source_pos": i} for i, (change, _) in enumerate(CASES)]
    batch = normalise.prepared_batch(incoming_frame(spark, rows))
    got = {r.source_pos: r.rule_code for r in matching.judged_pairs(batch, ledger, aliases).collect()}
    for i, (change, expected) in enumerate(CASES):
        assert got.get(i) == expected, (change, got.get(i))


def test_dry_run_accepts_rows_that_block_each_other(spark, aliases):
    empty = ledger_frame(spark, [dict(STORED, account_no="0000000001")])
    rows = [{**NEW, "purpose": [p], "source_file": "f", "source_pos": i} for i, p in enumerate(["AB", "AB1", "AB2"])]
    batch = normalise.prepared_batch(incoming_frame(spark, rows))
    audit = matching.import_audit(batch, empty, aliases, dry_run=True).collect()
    assert {r.verdict for r in audit} == {"accepted"}


@pytest.mark.parametrize("order, kept", [(["AB1", "AB", "AB2"], {"AB1", "AB2"}), (["AB", "AB1", "AB2"], {"AB"})])
def test_batch_fold_is_order_dependent(spark, aliases, order, kept):
    rows = [{**NEW, "purpose": [p], "source_file": "f", "source_pos": i} for i, p in enumerate(order)]
    batch = normalise.prepared_batch(incoming_frame(spark, rows))
    got = {r.purpose[0] for r in matching.dedupe_batch(batch, aliases).collect()}
    assert got == kept


def test_audit_names_earliest_kept_match(spark, aliases):
    empty = ledger_frame(spark, [dict(STORED, account_no="0000000001")])
    # Copies at later positions, one exact and one re-wrapped.
    rows = [{**NEW, "source_file": "f", "source_pos": 0},
            {**NEW, "source_file": "f", "source_pos": 1},
            {**NEW, "purpose": ["SVWZ+RENT", "MARCH"], "source_file": "g", "source_pos": 0,
             "arrived_at": dt.datetime(2026, 7, 2)}]
    batch = normalise.prepared_batch(incoming_frame(spark, rows))
    audit = {(r.source_file, r.source_pos): r for r in matching.import_audit(batch, empty, aliases).collect()}
    assert audit[("f", 0)].verdict == "accepted"
    assert (audit[("f", 1)].verdict, audit[("f", 1)].matched_source_pos, audit[("f", 1)].rule_code) == ("ignored", 0, 900)
    assert (audit[("g", 0)].matched_source_file, audit[("g", 0)].matched_source_pos) == ("f", 0)


def test_second_import_appends_nothing(spark, aliases):
    base = ledger_frame(spark, [STORED])
    folder = new_run_dir(spark, "test-base")
    base.write.parquet(folder)
    store = LedgerStore(spark, new_run_dir(spark, "test-store"), base=[folder])
    rows = [{**NEW, "purpose": ["OTHER"], "source_file": "f", "source_pos": 0},
            {**NEW, "amount": "-1.00", "source_file": "f", "source_pos": 1},
            {**NEW, "source_file": "f", "source_pos": 2}]
    first = append_new_entries(incoming_frame(spark, rows), store, aliases).collect()
    assert sorted(r.entry_id for r in first) == [2, 3]
    assert [r.source_pos for r in sorted(first, key=lambda r: r.entry_id)] == [0, 1]
    again = append_new_entries(incoming_frame(spark, rows), store, aliases).collect()
    assert again == []
    assert store.read().count() == 3


def test_normalise_forms(spark):
    rows = [{"source_file": "f", "source_pos": 0, "account_no": " 4711 ", "bank_code": "10000000",
             "entry_type": "B", "booking_date": "2001-05-01", "amount": "1.00", "journal_no": "7",
             "booking_key": " 5 ", "booking_text": "LASTSCHRIFT (005)", "party_name1": "   ", "currency": None,
             "purpose": ["A", " ", "B"]},
            {"source_file": "f", "source_pos": 1, "account_no": "bAR ", "bank_code": "00000000",
             "entry_type": "B", "booking_date": "2002-01-01", "amount": "1.00", "currency": "",
             "reference": "x" * 40}]
    got = {r.source_pos: r for r in normalise.normalise_entries(incoming_frame(spark, rows)).collect()}
    a, b = got[0], got[1]
    assert (a.account_no, a.journal_no, a.booking_key, a.booking_text) == ("0000004711", "0007", "005", "LASTSCHRIFT")
    assert (a.party_name1, a.currency, a.purpose) == (None, "DEM", ["A", None, "B"])
    assert (b.account_no, b.currency, len(b.reference)) == ("bAR ", "EUR", 27)


@pytest.mark.parametrize("newest_first", [True, False])
def test_daily_series_with_value_dates_a_day_later(spark, aliases, newest_first):
    days = [dt.date(2024, 1, 1) + dt.timedelta(d) for d in range(70)]
    rows = [{**NEW, "booking_date": d, "value_date": d + dt.timedelta(1), "source_file": "f", "source_pos": 69 - i if newest_first else i}
            for i, d in enumerate(days)]
    rows += [{**rows[7], "source_pos": 100}, {**rows[8], "source_pos": 101, "purpose": ["something else"]}]
    kept, want = {}, {}
    for r in sorted(rows, key=lambda r: r["source_pos"]):  # the rule, row by row
        key = "x" if r["purpose"] == ["something else"] else "r"
        found = [k for k in sorted(kept) if kept[k] in ((key, r["booking_date"]), (key, r["value_date"]))]
        want[r["source_pos"]] = found[0] if found else None
        if not found:
            kept[r["source_pos"]] = (key, r["booking_date"])
    batch = normalise.prepared_batch(incoming_frame(spark, rows))
    got = {r.source_pos: (r.kept, r.matched_source_pos) for r in matching.batch_fold(batch, aliases).collect()}
    assert got == {k: (m is None, m) for k, m in want.items()}
    assert len(kept) == (36 if newest_first else 71)


def test_links_are_settled_as_one_after_the_other(spark):
    import random
    rng = random.Random(5)
    links = {(r, k) for r in range(1, 300) for k in rng.sample(range(max(0, r - 9), r), min(r, rng.choice([0, 1, 1, 1, 1, 2, 3])))}
    kept = {}
    for r in range(300):
        kept[r] = not any(kept[k] for later, k in links if later == r)
    got = {r.id: r.kept for r in matching.settled(spark.createDataFrame(sorted(links), "later int, earlier int")).collect()}
    assert got == {r: kept[r] for r in {x for link in links for x in link}}


def test_fold_matches_across_days_inside_a_segment(spark, aliases):
    # The later row's value date reaches the earlier row's booking date, so
    # both land in one segment and the later row is dropped.
    rows = [{**NEW, "booking_date": "2024-03-04", "value_date": "2024-03-04", "source_file": "f", "source_pos": 0},
            {**NEW, "booking_date": "2024-03-05", "value_date": "2024-03-04", "source_file": "f", "source_pos": 1},
            {**NEW, "booking_date": "2024-03-20", "value_date": "2024-03-20", "source_file": "f", "source_pos": 2},
            {**NEW, "booking_date": "2024-03-20", "value_date": "2024-03-20", "purpose": ["RENT  MARCH"],
             "source_file": "f", "source_pos": 3}]
    batch = normalise.prepared_batch(incoming_frame(spark, rows))
    got = {r.source_pos: r.kept for r in matching.batch_fold(batch, aliases).collect()}
    assert got == {0: True, 1: False, 2: True, 3: False}


def test_second_import_without_account_appends_nothing(spark, aliases):
    common = dict(bank_code="10000000", entry_type="B", booking_date="2026-07-01", amount="5", source_file="f")
    rows = [dict(common, source_pos=i, purpose=[text]) for i, text in enumerate(["AB", "AB1", "AB", "other"])]
    store = LedgerStore(spark, new_run_dir(spark, "no-account"))
    first = append_new_entries(incoming_frame(spark, rows), store, aliases).collect()
    assert sorted(r.purpose[0] for r in first) == ["AB", "other"]
    assert append_new_entries(incoming_frame(spark, rows), store, aliases).count() == 0
