"""Download files against a plain reading, and damaged lines. Values in the second test are made up."""

import datetime as dt
import json

from ledgerflow import jobs
from ledgerflow.plans.store import LedgerStore
from ledgerflow.session import new_run_dir
from ledgerflow.sources.downloads import ingest_downloads
from ledgerflow.sources.nested import ingest_account_context
from support import data_root, diff, spark_rows

CONTEXTS = ("source_file string, account_pos int, bank_code string, account_no string, currency string, transactions array<struct<type: string, bank_code: "
            "string, account_no: string, party_name: string, ultimate_debtor: string, party_bank: string, party_account: string, amount: decimal(11,2), currency: "
            "string, booking_date: string, value_date: string, purpose: string>>, balances array<struct<type: string, date: string, amount: decimal(11,2)>>")


def _whole(line):
    try:
        found = json.loads(line)
    except ValueError:
        return None
    return found if isinstance(found, dict) and found.get("bank_code") and found.get("account_no") else None


def test_lines_give_what_their_contexts_give(spark):
    files = spark.read.parquet(f"{data_root('sf0.01')}/download_files.parquet")
    rows, damaged = [], 0
    for f in files.collect():
        for number, line in enumerate(bytes(f.content).decode().split("\n")):
            c = _whole(line)
            damaged += c is None and bool(line.strip())
            for items, fields in ((c or {}).get("transactions") or [], 12), ((c or {}).get("balances") or [], 3):
                for item in items:
                    item["amount"] = None if item.get("amount") is None else str(item["amount"])
            if c:
                rows.append((f.source_file, number, json.dumps(c)))
    contexts = spark.createDataFrame(rows, "source_file string, account_pos int, json string").selectExpr(
        "source_file", "account_pos", f"from_json(json, '{CONTEXTS.split('account_pos int, ')[1]}') c").select("source_file", "account_pos", "c.*")
    want = ingest_account_context(contexts).where("booking_date is not null").drop("source_pos")
    entries, rejects = ingest_downloads(files)
    got = entries.drop("source_pos", "arrived_at")
    late = rejects.where("reason = 'bad value date'").count()
    got, want = spark_rows(got), spark_rows(want)
    assert sum((want - got).values()) == late and not got - want, diff(got, want)
    assert rejects.where("reason in ('no whole JSON object', 'no account', 'no bank')").count() == damaged > 0


def test_damaged_records_are_rejected_alone(spark):
    booking = lambda **changes: {"type": "statement", "bank_code": "10000000", "account_no": "7", "amount": 1.5, "booking_date": "20260701", **changes}
    context = lambda **changes: json.dumps({"bank_code": "10000000", "account_no": "7", "transactions": [booking()], "new": {"a": [1]}, **changes})
    lines = [context(), "", "  ", context()[:-9], context() + " x", context() + "," + context(), "5", context(account_no=None), context(transactions="all"),
             context(transactions=[booking(amount="-2.25"), booking(amount="2,25"), booking(booking_date="20260231"), booking(value_date="20260231"), booking(account_no=" ")]),
             json.dumps({"bank_code": "10000000", "account_no": "8"})]
    files = spark.createDataFrame([("f", dt.datetime(2026, 7, 3), bytearray("\r\n".join(lines).encode()))], "source_file string, arrived_at timestamp, content binary")
    entries, rejects = ingest_downloads(files)
    assert [(r.source_pos, str(r.amount)) for r in entries.sort("source_pos").collect()] == [(0, "1.50"), (1, "-2.25")]
    assert [(r.position, r.reason) for r in rejects.sort("position", "reason").collect()] == [
        (4, "no whole JSON object"), (5, "no whole JSON object"), (6, "no whole JSON object"), (7, "no whole JSON object"), (8, "no account"), (9, "no list"),
        (10, "bad amount"), (10, "bad booking date"), (10, "bad value date"), (10, "no account")]


def test_second_import_appends_nothing(spark):
    root, place = data_root("sf0.001"), new_run_dir(spark, "downloads")
    first = jobs.download_import(spark, root, place)
    ids = [r.entry_id for r in first.join(spark.read.parquet(f"{root}/download_files.parquet").select("source_file", "arrived_at"), "source_file").sort(
        "arrived_at", "source_file", "source_pos").collect()]
    assert ids and ids == sorted(ids) and len(set(ids)) == len(ids)
    assert jobs.download_import(spark, root, place).count() == 0
    assert LedgerStore(spark, place).exists(f"{place}/quarantine")
