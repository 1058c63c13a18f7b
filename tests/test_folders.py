"""Inbox folders on disk give what the table of files gives, at once and as they arrive."""

import os

from pyspark.sql import functions as F

from ledgerflow.plans import inbox
from ledgerflow.plans.store import LedgerStore
from ledgerflow.session import new_run_dir
from ledgerflow.streaming.jobs import stream_inbox
from support import data_root, diff, spark_rows


def lay_out(spark, table, folder):
    """Writes a table's files into inbox folders; of a file that came twice, the last stays."""
    for r in spark.read.parquet(table).sort("arrived_at").collect():
        path = folder / r.source_file
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(bytes(r.content))
        os.utime(path, (r.arrived_at.timestamp(),) * 2)


def test_folders_give_the_entries_of_the_table(spark, tmp_path):
    table = f"{data_root('sf0.001')}/statement_files.parquet"
    lay_out(spark, table, tmp_path)
    for name in ("inbound.manual/note.txt", "inbound.xyz/what.bin", "inbound.csv/.hidden"):  # made up for this test
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("Konto;\nnothing to see")
    found = inbox.files_in_folders(spark, str(tmp_path))
    once = spark.read.parquet(table).groupBy("source_file", "inbox_format").agg(F.max("arrived_at").alias("arrived_at"), F.first("content").alias("content"))
    for got, want in zip(inbox.read_inbox(found), inbox.read_inbox(once)):
        got, want = spark_rows(got), spark_rows(want)
        assert got == want, diff(got, want)
    status = {r.source_file: r.status for r in inbox.file_status(found).collect()}
    assert len(status) == once.count() + 2
    assert {f for f, s in status.items() if s == "skipped"} == {"inbound.manual/note.txt", "inbound.xyz/what.bin"}


def test_many_files_are_found_without_a_task_for_each(spark, tmp_path):
    for place in ["loose", *(f"inbound.csv/f{i}" for i in range(40))]:  # made up for this test
        (tmp_path / place).parent.mkdir(exist_ok=True)
        (tmp_path / place).write_text("x\n")
    spark.sparkContext.setJobGroup("lookup", "files in folders")
    try:
        found = inbox.files_in_folders(spark, str(tmp_path))
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("lookup")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {r.source_file for r in found.select("source_file").collect()} == {f"inbound.csv/f{i}" for i in range(40)}


def test_files_are_imported_as_they_arrive(spark, tmp_path):
    # Files made up for this test.
    line = "1;70020270;01.07.2026;1,00;EUR;{}.07.2026;;1;text;2,00;EUR\n"
    store = LedgerStore(spark, new_run_dir(spark, "arrivals"))
    aliases = spark.createDataFrame([], "bank_code string, alias_code string")
    (tmp_path / "inbound.csv").mkdir()

    def run():
        files = inbox.files_in_folders(spark, str(tmp_path), stream=True, max_files=1)
        stream_inbox(files, store, aliases, store.location + "/_checkpoint").awaitTermination()
        return store.read().count()

    (tmp_path / "inbound.csv/a").write_text(line.format("01"))
    assert run() == 2
    (tmp_path / "inbound.csv/b").write_text(line.format("01") + line.format("02"))
    (tmp_path / "inbound.csv/c").write_text(line.format("03") + "short\n")
    assert run() == 4 and run() == 4
    assert {r.source_file[-1]: (r.status, r.attempts) for r in inbox.latest_status(store).collect()} == {
        "a": ("loaded", 1), "b": ("loaded", 1), "c": ("failed", 1)}


def test_counts_are_those_of_each_delivery(spark):
    import datetime as dt
    line = "1;70020270;01.07.2026;1,00;EUR;01.07.2026;;1;text;2,00;EUR\n"  # made up for this test
    rows = [("inbound.csv/x", "csv", dt.datetime(2026, 7, day), bytearray((line * day + "bad\n" * (day - 1)).encode())) for day in (1, 2)]
    files = spark.createDataFrame(rows, "source_file string, inbox_format string, arrived_at timestamp, content binary")
    assert {(r.arrived_at.day, r.status, r.entries, r.rejects) for r in inbox.file_status(files).collect()} == {
        (1, "loaded", 2, 0), (2, "failed", 3, 1)}


def test_large_files_are_read_in_parts(spark, tmp_path):
    lay_out(spark, f"{data_root('sf0.001')}/statement_files.parquet", tmp_path)
    lay_out(spark, f"{data_root('sf0.001')}/mt940_files.parquet", tmp_path)
    want = spark_rows(inbox.read_inbox(inbox.files_in_folders(spark, str(tmp_path)))[0])
    store = LedgerStore(spark, new_run_dir(spark, "large"))
    aliases = spark.createDataFrame([], "bank_code string, alias_code string")
    lines = inbox.lines_in_folders(spark, str(tmp_path), 1000)
    assert lines.select("inbox_format").distinct().count() == 4  # there is no transaction export
    files = inbox.files_in_folders(spark, str(tmp_path))
    small = files.where("length <= 1000 or inbox_format = 'btx'")
    got = spark_rows(inbox.read_inbox(small, None, lines)[0])
    assert got == want, diff(got, want)
    inbox.import_folders(spark, str(tmp_path), store, aliases, large=1000)
    assert inbox.latest_status(store).count() == files.count()
    assert inbox.import_folders(spark, str(tmp_path), store, aliases, large=1000).count() == 0
