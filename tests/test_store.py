"""Edits, cash rows and imports that last in a ledger store."""

from ledgerflow import jobs
from ledgerflow.plans.importing import append_new_entries, update_ledger
from ledgerflow.plans.store import LedgerStore
from ledgerflow.session import new_run_dir
from support import data_root, incoming_frame, ledger_frame

ROW = dict(account_no="0000000001", bank_code="10000000", entry_type="B", booking_date="2024-01-02", currency="EUR", amount="5")


def test_edits_and_cash_rows_survive_later_imports(spark, tmp_path):
    cash = dict(ROW, account_no="Bar", bank_code="00000000")
    base = str(tmp_path / "base")
    ledger_frame(spark, [dict(ROW, entry_id=1), dict(cash, entry_id=2)]).write.parquet(base)
    store = LedgerStore(spark, new_run_dir(spark, "edited"), base=[base])
    edits = spark.sql("""select 1L edit_id, e entry_id, timestamp'2026-01-01' edited_at, date'2024-02-01' corrected_date, 'Food' category,
        cast(null as array<struct<category:string,amount:decimal(11,2)>>) splits from values (1L), (3L), (4L) t(e)""")
    rows = spark.sql("""select e entry_id, timestamp'2026-01-01' entered_at, a account_no, '00000000' bank_code, 'B' entry_type,
        date'2024-01-03' booking_date, cast(null as date) value_date, 'EUR' currency, cast(7 as decimal(11,2)) amount,
        'Kiosk' party_name1, cast(null as array<string>) purpose, cast(null as string) category
        from values (2L, 'Bar'), (null, 'Bar'), (1L, 'Bar'), (null, '0000000001') t(e, a)""")
    aliases = spark.createDataFrame([], "bank_code string, alias_code string")
    new = incoming_frame(spark, [dict(ROW, source_file="f", source_pos=0), dict(ROW, amount="9", source_file="f", source_pos=1)])
    got = {r.entry_id: (r.account_no, float(r.amount), r.category) for r in update_ledger(store, edits, rows, new, aliases).collect()}
    assert got == {1: ("0000000001", 5.0, "Food"), 2: ("Bar", 7.0, None), 3: ("Bar", 7.0, None), 4: ("0000000001", 9.0, None)}
    assert append_new_entries(new, store, aliases).count() == 0
    assert store.read().count() == 4


def test_stopped_stream_goes_on_without_double_import(spark):
    root, place = data_root("sf0.001"), new_run_dir(spark, "resumed")
    first = jobs.stream_append_entries(spark, root, place).count()
    stored = LedgerStore(spark, place).read().count()
    jobs.stream_append_entries(spark, root, place)
    assert first == stored == LedgerStore(spark, place).read().count() > 0
