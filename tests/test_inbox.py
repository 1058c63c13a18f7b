"""The inbox keeps each file's status; failed files are read again, loaded ones are not."""

import datetime as dt

from ledgerflow import jobs
from ledgerflow.plans import inbox
from ledgerflow.plans.store import LedgerStore
from ledgerflow.session import new_run_dir
from support import data_root


def test_only_failed_files_are_read_again(spark):
    root, place = data_root("sf0.001"), new_run_dir(spark, "retried")
    status = {(r.source_file, r.arrived_at): r for r in jobs.retry_failed_files(spark, root, place).collect()}
    once = {(r.source_file, r.arrived_at): r for r in jobs.inbox_file_status(spark, root).collect()}
    assert {k: (r.status, r.entries, r.rejects) for k, r in status.items()} == {k: (r.status, r.entries, r.rejects) for k, r in once.items()}
    assert {r.status: r.attempts for r in status.values()} == {"failed": 2, "loaded": 1}


def test_mended_file_loads_at_the_next_run(spark):
    # Files made up for this test.
    lines = [":25:10000000/7", ":60F:C240101EUR1,5", ":61:240102D2,NTRFX", "-"]
    store = LedgerStore(spark, new_run_dir(spark, "mended"))
    aliases = spark.createDataFrame([], "bank_code string, alias_code string")

    def delivered(*records):
        return spark.createDataFrame([("f", "btx", dt.datetime(2026, 7, 1), bytearray("\n".join(records).encode()))],
                                     "source_file string, inbox_format string, arrived_at timestamp, content binary")

    assert inbox.import_inbox(delivered(*lines, ":99:x"), None, store, aliases).count() == 2
    assert inbox.latest_status(store).first().status == "failed"
    more = delivered(*lines[:3], ":61:240103D3,NTRFY", "-")
    assert inbox.import_inbox(more, None, store, aliases).count() == 1
    last = inbox.latest_status(store).first()
    assert (last.status, last.entries, last.rejects, last.attempts) == ("loaded", 3, 0, 2)
    assert inbox.import_inbox(more, None, store, aliases).count() == 0
    assert inbox.latest_status(store).first().attempts == 2
    assert spark.read.parquet(f"{store.location}/quarantine").select("reason").distinct().count() == 1
