"""The ledger as a lasting, clustered table with its reports."""

import pytest

from ledgerflow import jobs
from ledgerflow.operators import balances, categories, digest, matching, normalise, reports
from ledgerflow.plans import ledger_table
from ledgerflow.plans.importing import append_new_entries
from ledgerflow.plans.ledger_table import LedgerTable
from ledgerflow.session import new_run_dir, stored
from support import data_root, diff, incoming_frame, ledger_frame, spark_rows


@pytest.fixture(scope="module")
def table(spark):
    made = LedgerTable(spark, "household", new_run_dir(spark, "table"), buckets=4)
    made.create(jobs._ledger(spark, data_root("sf0.001")))
    yield made
    for name in spark.catalog.listTables():
        spark.sql(f"DROP {'VIEW' if name.tableType == 'VIEW' else 'TABLE'} {name.name}") if name.name.startswith("household") else None


def test_another_session_finds_the_ledger_and_its_reports(spark, table):
    ledger = jobs._ledger(spark, data_root("sf0.001"))
    want = {"": ledger, "_cat": categories.category_lines(ledger), "_manual": reports.cash_entries(ledger),
            "_balance": balances.monthly_balance_report(ledger), "_todo": reports.uncategorised_bookings(ledger)}
    for suffix, rows in want.items():
        found = spark.newSession().table("household" + suffix)
        assert found.columns == rows.columns
        got, rows = spark_rows(found), spark_rows(rows)
        assert got == rows, suffix + diff(got, rows)


def test_second_setup_changes_nothing(spark, table):
    before = sorted(table.batch_paths())
    assert table.create(ledger_frame(spark, [dict(entry_id=1)])) == ["household", "household_cat", "household_manual", "household_balance", "household_todo"]
    assert sorted(table.batch_paths()) == before


def test_stored_rows_stay_where_they_are_when_a_batch_is_matched(spark, table):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with a large batch
    try:
        batch = stored(normalise.prepared_batch(jobs._incoming(spark, data_root("sf0.001"))))
        plan = matching.candidate_pairs(batch, table.read())._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "Bucketed: true" in plan and plan.count("Exchange ") == 1  # that of the batch


def test_scheduled_run_gives_the_digests_of_what_it_stored(spark):
    root, place = data_root("sf0.001"), new_run_dir(spark, "scheduled")
    got = spark_rows(jobs.scheduled_run(spark, root, name="periodic", location=place))
    ledger = LedgerTable(spark, "periodic", place).read()
    assert ledger.count() > jobs._ledger(spark, root).count()
    assert got == spark_rows(digest.account_digest(ledger, jobs.read_table(spark, root, "watched_accounts"), jobs.AS_OF))
    rows = {r.name: r.rows for r in jobs.ledger_setup(spark, root, name="periodic", location=place).collect()}
    assert rows["periodic"] == ledger.count() and len(rows) == 5


def test_imports_and_new_versions(spark):
    row = dict(account_no="0000000001", bank_code="10000000", entry_type="B", booking_date="2024-01-02", currency="EUR", amount="5")
    made = LedgerTable(spark, "small", new_run_dir(spark, "table"), buckets=2)
    made.create(ledger_frame(spark, [dict(row, entry_id=7)]))
    aliases = spark.createDataFrame([], "bank_code string, alias_code string")
    new = incoming_frame(spark, [dict(row, source_file="f", source_pos=0), dict(row, amount="9", source_file="f", source_pos=1)])
    assert [r.entry_id for r in append_new_entries(new, made, aliases).collect()] == [8]
    assert append_new_entries(new, made, aliases).count() == 0
    assert sorted(r.entry_id for r in spark.table("small").collect()) == [7, 8]
    made.publish(made.read().where("entry_id = 8"), whole=True)
    assert [r.entry_id for r in spark.newSession().table("small").collect()] == [8] == [r.entry_id for r in made.read().collect()]
    for name in ("small_cat", "small_manual", "small_balance", "small_todo", "small"):
        spark.sql(f"DROP VIEW {name}")
    spark.sql("DROP TABLE small_rows")
    LedgerTable(spark, "small", made.location, buckets=2).create()  # a catalog that has forgotten the ledger
    assert spark.table("small").count() == 1


def test_first_rows_are_written_where_they_are_read(spark, monkeypatch):
    rows = ledger_frame(spark, [dict(entry_id=i, account_no=f"{i:010}", entry_type="B", booking_date="2024-01-02", amount=i) for i in range(300)])
    for most, files in ((10_000, 3 * 2), (5, 2)):  # each of three tasks writes into both buckets, or a shuffle gathers each bucket
        monkeypatch.setattr(ledger_table, "MAX_FILES", most)
        made = LedgerTable(spark, f"filled_{files}", new_run_dir(spark, "table"), buckets=2)
        names = made.create(rows.repartition(3))
        assert len(spark.read.parquet(*made.batch_paths()).inputFiles()) == files
        keys = made.read().groupBy(*ledger_table.CLUSTER).count()
        assert "Exchange" not in keys._jdf.queryExecution().executedPlan().toString() and keys.count() == 300
        for name in reversed(names):
            spark.sql(f"DROP VIEW {name}")
        spark.sql(f"DROP TABLE {made.rows}")
