"""Rows without a partner are told apart before a join moves them, on made-up rows."""

from pyspark.sql import functions as F

from ledgerflow.functions import key_bits
from ledgerflow.operators import annotations, matching
from ledgerflow.plans import importing
from ledgerflow.session import stored
from support import incoming_frame, ledger_frame


def test_no_row_with_a_partner_is_missed_and_few_others_are_marked(spark):
    rows = spark.range(20000).withColumn("other", F.col("id") + 1)
    keys = spark.range(0, 20000, 20).select(F.xxhash64("id").alias("key"))
    marked = key_bits.mark_partners(rows, [F.xxhash64("id"), F.xxhash64("other")], keys, "found")
    assert marked.columns == ["id", "other", "found"] and marked.count() == 20000
    found = {r["id"] for r in marked.where("found").collect()}
    partners = {i for i in range(20000) if i % 20 == 0 or (i + 1) % 20 == 0 and i + 1 < 20000}
    assert partners <= found and len(found) < 8000
    assert key_bits.mark_partners(rows, [F.xxhash64("id")], keys.limit(0), "found").where("found").count() == 0


def test_edits_reach_their_rows_and_leave_all_others_in_place(spark):
    ledger = ledger_frame(spark, [{"entry_id": i, "account_no": "1", "amount": i, "category": "old"} for i in range(500)])
    edits = spark.createDataFrame([(1, 7, "new"), (2, 7, None), (3, 9, "new"), (4, 999, "new")], "edit_id long, entry_id long, category string").select(
        "*", F.current_timestamp().alias("edited_at"), F.lit(None).cast("date").alias("corrected_date"),
        F.lit(None).cast("array<struct<category:string,amount:decimal(11,2)>>").alias("splits"))
    edited = annotations.apply_annotations(ledger, edits)
    assert {r["entry_id"]: r["category"] for r in edited.collect()} == {i: "old" for i in range(500)} | {7: None, 9: "new"}
    assert "Union" in edited._jdf.queryExecution().optimizedPlan().toString()


def test_only_contested_deliveries_are_compared(spark, monkeypatch):
    aliases = spark.createDataFrame([], "bank_code string, alias_code string")
    day = {"source_file": "f", "account_no": "1", "entry_type": "B", "booking_date": "2026-01-01"}
    rows = [{**day, "source_pos": i, "amount": i} for i in range(300)] + [{**day, "source_pos": 300, "amount": 5}]
    rows += [{**day, "source_pos": 301, "amount": 900, "booking_date": "2026-01-03"},
             {**day, "source_pos": 302, "amount": 900, "booking_date": "2026-01-04", "value_date": "2026-01-03"}]
    compared = []
    fold = matching.batch_fold
    monkeypatch.setattr(matching, "batch_fold", lambda batch, a: compared.append(batch.count()) or fold(batch, a))
    kept = matching.dedupe_batch(incoming_frame(spark, rows), aliases)
    assert {r["source_pos"] for r in kept.collect()} == {*range(300), 301}
    assert 4 <= compared[0] < 150


def test_only_rows_that_may_have_a_copy_are_moved(spark):
    row = {"account_no": "1", "entry_type": "B", "booking_date": "2026-01-01"}
    places = [("f", i) for i in range(500)] + [("f", 7), ("f", 7), (None, 1), (None, 1), ("f", None), ("f", None)]
    rows = incoming_frame(spark, [{**row, "source_file": file, "source_pos": pos, "amount": pos or 0} for file, pos in places])
    kept = key_bits.without_copies(rows, ["source_file", "source_pos"])
    assert kept.columns == rows.columns
    assert sorted(map(str, kept.select("source_file", "source_pos").collect())) == sorted(map(str, rows.select("source_file", "source_pos").distinct().collect()))


def test_import_leaves_deliveries_without_copies_in_place(spark, monkeypatch):
    row = {"source_file": "f", "account_no": "1", "entry_type": "B", "booking_date": "2026-01-01"}
    new = incoming_frame(spark, [{**row, "source_pos": i, "amount": i} for i in [*range(300), 5]])
    batches = []
    monkeypatch.setattr(importing, "stored", lambda rows: batches.append(rows) or stored(rows))
    added = importing.plan_append(new, ledger_frame(spark, []), spark.createDataFrame([], "bank_code string, alias_code string"), 1)
    assert added.count() == 300
    assert "Union" in batches[0]._jdf.queryExecution().optimizedPlan().toString()
