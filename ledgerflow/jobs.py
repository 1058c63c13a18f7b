"""Runnable jobs: each takes a session and the folder holding the tables
(``<root>/<table>.parquet``) and returns the job's result DataFrame.

These are the named entry points of the library; the operators they call
work on DataFrames and can be composed freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import (annotations, balances, categories, digest, export, forecast, matching, normalise,
                                  positions, recurring, reports, successions, suggest, transfers)
from ledgerflow.plans import importing, inbox, merging, setup
from ledgerflow.plans.ledger_table import LedgerTable
from ledgerflow.plans.store import LedgerStore
from ledgerflow.schema import INCOMING_COLUMNS, LEDGER_SCHEMA, STATEMENT_FILES_SCHEMA
from ledgerflow.streaming import jobs as streams
from ledgerflow.session import new_run_dir, stored
from ledgerflow.sources import delimited, downloads, mt940, mt940_lines, nested, statements
from ledgerflow.sources.tables import read_ledger, read_table, table_path

AS_OF = "2026-06-30"


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return read_ledger(spark, table_path(root, "ledger_entries"))


def _edited_ledger(spark: SparkSession, root: str) -> DataFrame:
    return annotations.apply_annotations(_ledger(spark, root), read_table(spark, root, "annotation_edits"))


# Balances --------------------------------------------------------------------

def monthly_balance_report(spark: SparkSession, root: str) -> DataFrame:
    """Month-end balance per account and bank, with the date-corrected balance."""
    return balances.monthly_balance_report(_ledger(spark, root))


def running_balance(spark: SparkSession, root: str) -> DataFrame:
    """Running balance of each booking and Saturday row inside its segment."""
    return balances.running_balance(_ledger(spark, root))


def annotated_monthly_balance(spark: SparkSession, root: str) -> DataFrame:
    """Monthly balance report after users' latest edits."""
    return balances.monthly_balance_report(_edited_ledger(spark, root))


def snapshot_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Closing balances checked against the previous closing plus bookings."""
    return balances.snapshot_reconciliation(_ledger(spark, root))


def correction_moves(spark: SparkSession, root: str) -> DataFrame:
    """Entries re-dated into another month, per account and month pair."""
    return balances.correction_moves(_ledger(spark, root))


# Categories ------------------------------------------------------------------

def category_lines(spark: SparkSession, root: str) -> DataFrame:
    """Category lines of every entry, equal lines of one entry merged."""
    return categories.category_lines(_ledger(spark, root), distinct=True)


def category_lines_all(spark: SparkSession, root: str) -> DataFrame:
    """Category lines of every entry, adding up to the entry's amount."""
    return categories.category_lines(_ledger(spark, root), distinct=False)


def category_month_totals(spark: SparkSession, root: str) -> DataFrame:
    """Booking totals per account, month and category levels."""
    return categories.category_month_totals(_ledger(spark, root))


def category_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Yearly booking totals at each category depth with a grand total."""
    return categories.category_rollup(_ledger(spark, root))


# Reports ---------------------------------------------------------------------

def uncategorised_bookings(spark: SparkSession, root: str) -> DataFrame:
    """The to-do list of bookings without a category."""
    return reports.uncategorised_bookings(_ledger(spark, root))


def todo_after_edits(spark: SparkSession, root: str) -> DataFrame:
    """The to-do list after users' latest edits."""
    return reports.uncategorised_bookings(_edited_ledger(spark, root))


def cash_entries(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the cash pseudo-account."""
    return reports.cash_entries(_ledger(spark, root))


def counterparty_totals(spark: SparkSession, root: str) -> DataFrame:
    """Money in and out per account, year and counterparty."""
    return reports.counterparty_totals(_ledger(spark, root))


def approx_counterparty_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct counterparty accounts per account and year."""
    return reports.counterparty_counts(_ledger(spark, root))


def approx_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile booking size per top-level category."""
    return reports.amount_quantiles(_ledger(spark, root))


# Digest ----------------------------------------------------------------------

def last_activity(spark: SparkSession, root: str) -> DataFrame:
    """Latest booking date per account number."""
    return digest.last_activity(_ledger(spark, root))


def latest_balance(spark: SparkSession, root: str) -> DataFrame:
    """Closing balances on each watched account's last activity day."""
    return digest.latest_balance(_ledger(spark, root), read_table(spark, root, "watched_accounts"))


def recent_bookings(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 7) -> DataFrame:
    """Last week's bookings of the watched accounts."""
    return digest.recent_bookings(_ledger(spark, root), read_table(spark, root, "watched_accounts"), as_of, days)


def account_digest(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """One digest message per watched-account row."""
    return digest.account_digest(_ledger(spark, root), read_table(spark, root, "watched_accounts"), as_of)


# Ledger maintenance ----------------------------------------------------------

def read_ledger_job(spark: SparkSession, root: str) -> DataFrame:
    """The stored ledger, read with its fixed shape checked."""
    return _ledger(spark, root)


def apply_annotations(spark: SparkSession, root: str, store_location: str | None = None) -> DataFrame:
    """Store the ledger with users' latest edits applied as its new version."""
    store = _store(spark, root, store_location)
    store.publish(annotations.apply_annotations(store.read(), read_table(spark, root, "annotation_edits")), whole=True)
    return store.read()


def upsert_cash_entries(spark: SparkSession, root: str, store_location: str | None = None) -> DataFrame:
    """Store the ledger with hand-entered cash rows inserted or replaced as its new version."""
    store = _store(spark, root, store_location)
    store.publish(annotations.upsert_cash_entries(store.read(), read_table(spark, root, "cash_rows")), whole=True)
    return store.read()


def full_ledger_update(spark: SparkSession, root: str, store_location: str | None = None) -> DataFrame:
    """The stored ledger after users' edits, cash rows and the new download."""
    return importing.update_ledger(_store(spark, root, store_location), read_table(spark, root, "annotation_edits"),
                                   read_table(spark, root, "cash_rows"), _incoming(spark, root), _aliases(spark, root))


# Import and duplicate matching ---------------------------------------------------

def _incoming(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "incoming_entries")


def _batch(spark: SparkSession, root: str) -> DataFrame:
    return stored(normalise.prepared_batch(_incoming(spark, root)))


def _aliases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bank_aliases")


def normalise_entries(spark: SparkSession, root: str) -> DataFrame:
    """Incoming entries in the stored ledger form, one row per input row."""
    return normalise.normalise_entries(_incoming(spark, root))


def duplicate_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of deliveries and stored entries found by exact keys."""
    return matching.candidate_pairs(_batch(spark, root), _ledger(spark, root))


def match_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every candidate pair with its duplicate rule code."""
    return matching.judged_pairs(_batch(spark, root), _ledger(spark, root), _aliases(spark, root))


def new_entries(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries that match no stored entry."""
    return matching.new_entries(_batch(spark, root), _ledger(spark, root), _aliases(spark, root)).select(
        *INCOMING_COLUMNS)


def dedupe_batch(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries kept by the in-batch, arrival-ordered rule."""
    return matching.dedupe_batch(_batch(spark, root), _aliases(spark, root)).select(*INCOMING_COLUMNS)


def import_audit(spark: SparkSession, root: str) -> DataFrame:
    """One verdict per delivery for a real import."""
    return matching.import_audit(_batch(spark, root), _ledger(spark, root), _aliases(spark, root))


def dry_run_audit(spark: SparkSession, root: str) -> DataFrame:
    """One verdict per delivery against the stored ledger only."""
    return matching.import_audit(_batch(spark, root), _ledger(spark, root), _aliases(spark, root), dry_run=True)


def lookback_refresh(spark: SparkSession, root: str, as_of: str = AS_OF, days: int = 90) -> DataFrame:
    """Bookings of a download re-reading the last ``days`` days not yet stored."""
    since = F.date_sub(F.lit(as_of).cast("date"), days)
    recent = _incoming(spark, root).filter(F.col("booking_date") >= since)
    batch = stored(normalise.prepared_batch(recent))
    return matching.surviving_entries(batch, _ledger(spark, root), _aliases(spark, root)).select(*INCOMING_COLUMNS)


def possible_double_payments(spark: SparkSession, root: str) -> DataFrame:
    """Bookings delivered more than once inside one file."""
    return matching.possible_double_payments(_batch(spark, root))


def append_new_entries(spark: SparkSession, root: str, store_location: str | None = None) -> DataFrame:
    """Import the download batch into a ledger store over the stored ledger.

    Without a location a fresh store is made in the session's work folder, so
    each call shows what one import appends."""
    store = _store(spark, root, store_location)
    return importing.append_new_entries(_incoming(spark, root), store, _aliases(spark, root))


def merge_ledgers(spark: SparkSession, root: str, store_location: str | None = None) -> DataFrame:
    """The stored ledger with the branch's entries merged in."""
    return merging.merge_ledger(_store(spark, root, store_location), _branch(spark, root), _aliases(spark, root))


def restate_merged_banks(spark: SparkSession, root: str, as_of: str = AS_OF, store_location: str | None = None) -> DataFrame:
    """Store the ledger with today's bank codes as its new version."""
    store = _store(spark, root, store_location)
    store.publish(successions.restate_banks(store.read(), read_table(spark, root, "bank_successions"), as_of), whole=True)
    return store.read()


# Statement files ---------------------------------------------------------------------

def _files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "statement_files")


def _readable(spark: SparkSession, read: tuple[DataFrame, DataFrame]) -> DataFrame:
    """A reader's entries; the records it could not read are written to a quarantine table in the work folder."""
    entries, rejects = read
    rejects.write.parquet(new_run_dir(spark, "quarantine"))
    return entries.drop("arrived_at")


def decode_statement_files(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered file as Unicode text, with a UTF-8 validity flag."""
    return statements.decode_statement_files(_files(spark, root))


def read_statement_lines(spark: SparkSession, root: str) -> DataFrame:
    """Ordered non-empty lines of the line-based statement files."""
    return statements.read_statement_lines(_files(spark, root)).select(
        "source_file", "inbox_format", "line_no", "line")


def ingest_bank_csv(spark: SparkSession, root: str) -> DataFrame:
    """Bank CSV files as entries (bookings and statement balances)."""
    return _readable(spark, delimited.ingest_bank_csv(_files(spark, root)))


def ingest_aqmoney_csv(spark: SparkSession, root: str) -> DataFrame:
    """Quoted ';' export files as booking entries."""
    return _readable(spark, delimited.ingest_aqmoney_csv(_files(spark, root)))


def ingest_transaction_export(spark: SparkSession, root: str) -> DataFrame:
    """Transaction export files as booking entries, leaked markers repaired."""
    return _readable(spark, delimited.ingest_transaction_export(_files(spark, root)))


def ingest_balance_export(spark: SparkSession, root: str) -> DataFrame:
    """Balance export files as closing-balance entries."""
    return _readable(spark, delimited.ingest_balance_export(_files(spark, root)))


def ingest_account_context(spark: SparkSession, root: str) -> DataFrame:
    """Nested download contexts as booking and closing entries."""
    return nested.ingest_account_context(read_table(spark, root, "account_contexts"))


def legacy_booking_values(spark: SparkSession, root: str) -> DataFrame:
    """Legacy booking rows as entry values (dates, amounts, identifiers)."""
    return nested.legacy_booking_values(read_table(spark, root, "legacy_bookings"))


def legacy_text_purposes(spark: SparkSession, root: str) -> DataFrame:
    """Legacy text lines as purpose lines, currency and counterparty."""
    return nested.legacy_text_purposes(read_table(spark, root, "legacy_bookings"),
                                       read_table(spark, root, "legacy_text_lines"))


def ingest_legacy_tables(spark: SparkSession, root: str) -> DataFrame:
    """Legacy bookings and their text lines as normalised entries."""
    return nested.ingest_legacy_tables(read_table(spark, root, "legacy_bookings"),
                                       read_table(spark, root, "legacy_text_lines"))


def mt940_records(spark: SparkSession, root: str) -> DataFrame:
    """Tagged records of MT940 files with their account."""
    return mt940.mt940_records(_files(spark, root)).drop("arrived_at")


def mt940_balances(spark: SparkSession, root: str) -> DataFrame:
    """Opening, closing and interim balances of MT940 files."""
    return mt940.mt940_balances(_files(spark, root))


def ingest_mt940(spark: SparkSession, root: str) -> DataFrame:
    """MT940 files as balance and booking entries."""
    return _readable(spark, mt940.ingest_mt940(_files(spark, root)))


def ingest_mt940_lines(spark: SparkSession, root: str) -> DataFrame:
    """MT940 files with one record per line as balance and booking entries."""
    return _readable(spark, mt940_lines.ingest_mt940_lines(read_table(spark, root, "mt940_files")))


def quarantine_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every unreadable statement record with file, position and reason."""
    return inbox.quarantine_rejects(_files(spark, root))


def inbox_file_status(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: loaded or failed, entries and rejects."""
    return inbox.file_status(_files(spark, root))


def inbox_import(spark: SparkSession, root: str, store_location: str | None = None) -> DataFrame:
    """Drain the inbox into a ledger store over the stored ledger; returns
    the appended rows."""
    store = _store(spark, root, store_location)
    return inbox.import_inbox(_files(spark, root), read_table(spark, root, "account_contexts"), store,
                              _aliases(spark, root))


def download_import(spark: SparkSession, root: str, store_location: str | None = None) -> DataFrame:
    """Import bank downloads, which reach back 90 days each, into a ledger store; returns the appended rows."""
    files = read_table(spark, root, "download_files").withColumn("inbox_format", F.lit(downloads.FORMAT))
    return inbox.import_inbox(files, None, _store(spark, root, store_location), _aliases(spark, root))


def retry_failed_files(spark: SparkSession, root: str, store_location: str | None = None) -> DataFrame:
    """Run the inbox again for the files that failed; every file's latest status and number of attempts.

    A store that has not read the inbox yet does so first."""
    store = _store(spark, root, store_location)
    files, aliases = _files(spark, root), _aliases(spark, root)
    if inbox.latest_status(store) is None:
        inbox.import_inbox(files, None, store, aliases)
    inbox.import_inbox(files, None, store, aliases)
    return inbox.latest_status(store)


# Exports -------------------------------------------------------------------------------

def _rendered(spark: SparkSession, root: str, render, column: str, label: str) -> DataFrame:
    out = render(_batch(spark, root))
    export.write_text(out, column, new_run_dir(spark, label))
    return out


def export_text_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Incoming entries as the readable listing, also written as text files."""
    return _rendered(spark, root, export.text_blocks, "block", "export-text")


def export_fixed_width(spark: SparkSession, root: str) -> DataFrame:
    """Incoming entries as fixed-width lines, also written as text files."""
    return _rendered(spark, root, export.fixed_width_lines, "line", "export-fixed")


def export_sql_script(spark: SparkSession, root: str, table: str = "ledger") -> DataFrame:
    """Incoming entries as an SQL insert script, also written as a text file."""
    return _rendered(spark, root, lambda b: export.sql_script(b, table), "stmt", "export-sql")


# Setup, scheduled run and streams ----------------------------------------------------

def _store(spark: SparkSession, root: str, location: str | None = None) -> LedgerStore:
    """A store over the stored ledger; without a location a fresh one in the session's work folder."""
    return LedgerStore(spark, location or new_run_dir(spark, "ledger-store"), base=[table_path(root, "ledger_entries")])


def _ledger_table(spark: SparkSession, name: str, location: str | None) -> LedgerTable:
    """A lasting ledger; without a location a new one in the session's work folder."""
    return LedgerTable(spark, name, location or new_run_dir(spark, "ledger-table"), int(spark.conf.get("spark.sql.shuffle.partitions")))


def ledger_setup(spark: SparkSession, root: str, name: str = "ledger", location: str | None = None) -> DataFrame:
    """Create the lasting ledger table and its four report views where they are missing; rows of each."""
    return setup.setup_summary(spark, _ledger_table(spark, name, location).create(_ledger(spark, root)))


def scheduled_run(spark: SparkSession, root: str, as_of: str = AS_OF, name: str = "ledger", location: str | None = None) -> DataFrame:
    """The periodic run: setup, lookback import, inbox import, digests."""
    return setup.scheduled_run(
        _ledger_table(spark, name, location), _ledger(spark, root), _incoming(spark, root), _files(spark, root),
        read_table(spark, root, "account_contexts"), read_table(spark, root, "watched_accounts"),
        _aliases(spark, root), as_of)


def stream_append_entries(spark: SparkSession, root: str, store_location: str | None = None) -> DataFrame:
    """Append the download batch read as a stream; returns the appended rows.

    Started again with the same location, it goes on where it stopped."""
    store = _store(spark, root, store_location)
    query = streams.stream_append_entries(spark, table_path(root, "incoming_entries"), store, _aliases(spark, root),
                                          store.location + "/_checkpoint")
    query.awaitTermination()
    paths = store.batch_paths()
    if not paths:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return read_ledger(spark, paths)


def stream_category_totals(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Monthly category totals maintained over the ledger read as a stream.

    Started again with the same location, it goes on where it stopped."""
    run = location or new_run_dir(spark, "category-totals")
    query = streams.stream_category_totals(spark, table_path(root, "ledger_entries"), run + "/_checkpoint",
                                           run + "/totals")
    query.awaitTermination()
    return streams.latest_totals(spark, run + "/totals")


def inbox_stream_import(spark: SparkSession, root: str, store_location: str | None = None) -> DataFrame:
    """Import statement files as a stream; returns the file-status record.

    Started again with the same location, it goes on where it stopped."""
    store = _store(spark, root, store_location)
    files = streams.stream_parquet(spark, table_path(root, "statement_files"), STATEMENT_FILES_SCHEMA)
    query = streams.stream_inbox(files, store, _aliases(spark, root), store.location + "/_checkpoint")
    query.awaitTermination()
    return inbox.latest_status(store)


def suggest_categories(spark: SparkSession, root: str) -> DataFrame:
    """A category suggestion for every uncategorised booking."""
    return suggest.suggest_categories(_ledger(spark, root))


# Cash flow, transfers and recurring payments -------------------------------------------------

def monthly_cashflow(spark: SparkSession, root: str) -> DataFrame:
    """Money in, out and net per account and month beside the month-end balance change."""
    return balances.monthly_cashflow(_ledger(spark, root))


def total_balance_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Total balance over all accounts at each month's end."""
    return positions.total_balance_by_month(_ledger(spark, root))


def overdrawn_periods(spark: SparkSession, root: str) -> DataFrame:
    """When each account was overdrawn, and how deep."""
    return positions.overdrawn_periods(_ledger(spark, root))


def category_budget_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly spending against the budgets that users set."""
    return positions.category_budget_report(_ledger(spark, root), spark.read.parquet(table_path(root, "category_budgets")))


def recurring_payments(spark: SparkSession, root: str) -> DataFrame:
    """Standing orders and direct debits with their next expected date."""
    return recurring.recurring_payments(_ledger(spark, root))


def _branch(spark: SparkSession, root: str) -> DataFrame:
    return read_ledger(spark, table_path(root, "branch_entries"))


def internal_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Transfers between own accounts, and whether they arrived."""
    return transfers.internal_transfers(_branch(spark, root))


def cash_flow_forecast(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Each account's expected net cash flow in each of the next 13 weeks."""
    return forecast.cash_flow_forecast(_branch(spark, root), as_of)
