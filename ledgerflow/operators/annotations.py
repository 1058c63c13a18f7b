"""User edits on stored entries and hand-entered cash rows.

Imported rows are never changed in place. Edits live in their own table and
are resolved on read: the latest edit per entry wins and replaces corrected
date, category and splits together. Cash rows are upserted by id, limited to
the cash pseudo-account.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import is_cash_account
from ledgerflow.functions.key_bits import mark_partners
from ledgerflow.operators.ids import assign_ids
from ledgerflow.schema import ANNOTATION_COLUMNS, LEDGER_COLUMNS, LEDGER_SCHEMA


def latest_edits(edits: DataFrame) -> DataFrame:
    """Latest edit per entry_id (largest edited_at, then edit_id), as a
    partial aggregation so a heavily edited entry does not skew."""
    return edits.groupBy("entry_id").agg(
        F.max_by(F.struct(*ANNOTATION_COLUMNS), F.struct("edited_at", "edit_id")).alias("edit"))


def apply_annotations(ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per ledger row with the latest edit applied (NULLs included);
    edits naming unknown entries are ignored. Rows without an edit stay where they are."""
    key = F.xxhash64("entry_id")
    marked = mark_partners(ledger, [key], edits.select(key.alias("key")), "maybe_edited")
    joined = marked.where("maybe_edited").join(latest_edits(edits), "entry_id", "left")
    has_edit = F.col("edit").isNotNull()
    cols = []
    for name in LEDGER_COLUMNS:
        if name in ANNOTATION_COLUMNS:
            cols.append(F.when(has_edit, F.col("edit")[name]).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return marked.where("not maybe_edited").select(*LEDGER_COLUMNS).unionByName(joined.select(*cols))


CASH_COLUMNS = ["account_no", "bank_code", "entry_type", "booking_date", "value_date", "currency", "amount",
                "party_name1", "purpose", "category"]


def _as_ledger_row(rows: DataFrame) -> DataFrame:
    types = {f.name: f.dataType for f in LEDGER_SCHEMA.fields}
    cols = []
    for name in LEDGER_COLUMNS:
        if name == "entry_id" or name in CASH_COLUMNS:
            cols.append(F.col(name).cast(types[name]).alias(name))
        else:
            cols.append(F.lit(None).cast(types[name]).alias(name))
    return rows.select(*cols)


def upsert_cash_entries(ledger: DataFrame, cash_rows: DataFrame) -> DataFrame:
    """The whole ledger after inserting or replacing cash rows.

    Accepted rows belong to the cash account. A row with an id replaces the
    stored cash row of that id (latest entered_at wins; columns cash rows lack
    become NULL); ids of other accounts or unknown ids are refused. A row
    without id is inserted under a new id above every stored id.
    """
    accepted = cash_rows.filter(is_cash_account("account_no"))
    stored_cash_ids = ledger.filter(is_cash_account("account_no")).select("entry_id")
    replacing = accepted.filter(F.col("entry_id").isNotNull()).join(stored_cash_ids, "entry_id", "left_semi")
    latest = replacing.groupBy("entry_id").agg(
        F.max_by(F.struct(*CASH_COLUMNS), F.struct("entered_at", *[F.col(c).cast("string") for c in CASH_COLUMNS])).alias("r")
    ).select("entry_id", "r.*")
    replaced = _as_ledger_row(latest)
    inserts = accepted.filter(F.col("entry_id").isNull())
    max_id = ledger.agg(F.max("entry_id")).first()[0] or 0
    order = ["entered_at"] + [F.col(c).cast("string") for c in CASH_COLUMNS]
    inserted = _as_ledger_row(assign_ids(inserts.drop("entry_id"), order, max_id + 1))
    is_cash = F.coalesce(is_cash_account("account_no"), F.lit(False))
    kept = ledger.where(is_cash).join(latest.select("entry_id"), "entry_id", "left_anti")
    return reduce(DataFrame.unionByName, [ledger.where(~is_cash).select(*LEDGER_COLUMNS), kept.select(*LEDGER_COLUMNS), replaced, inserted])


APPLY_ANNOTATIONS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY entry_id ORDER BY edited_at DESC, edit_id DESC) AS rn
    FROM annotation_edits) WHERE rn = 1)
SELECT l.entry_id, l.account_no, l.bank_code, l.entry_type, l.booking_date, l.value_date, l.currency, l.amount,
       l.booking_key, l.reference, l.txn_code, l.party_name1, l.party_name2, l.party_account, l.party_bank,
       l.booking_text, l.journal_no, l.purpose, l.source,
       CASE WHEN e.entry_id IS NULL THEN l.corrected_date ELSE e.corrected_date END AS corrected_date,
       CASE WHEN e.entry_id IS NULL THEN l.category ELSE e.category END AS category,
       CASE WHEN e.entry_id IS NULL THEN l.splits ELSE e.splits END AS splits,
       l.source_file, l.source_pos
FROM ledger_entries l LEFT JOIN latest e ON l.entry_id = e.entry_id
"""


def on_edited_ledger(sql: str) -> str:
    """A DuckDB statement over ``ledger_entries`` restated over the ledger
    with the latest edits applied."""
    body = sql.replace("ledger_entries", "edited_ledger").strip()
    if body.upper().startswith("WITH "):
        return f"WITH edited_ledger AS ({APPLY_ANNOTATIONS_SQL}), {body[5:]}"
    return f"WITH edited_ledger AS ({APPLY_ANNOTATIONS_SQL}) {body}"
