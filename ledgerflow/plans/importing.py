"""Importing a batch of entries into the ledger store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.key_bits import without_copies
from ledgerflow.operators.ids import assign_ids
from ledgerflow.operators.matching import sought_entries, surviving_entries
from ledgerflow.operators.annotations import apply_annotations, upsert_cash_entries
from ledgerflow.operators.normalise import normalise_entries
from ledgerflow.plans.store import LedgerStore
from ledgerflow.session import stored
from ledgerflow.schema import ANNOTATION_FIELDS, ARRIVAL_ORDER, DELIVERY_KEY, LEDGER_COLUMNS


def to_ledger_rows(entries: DataFrame, first_id: int) -> DataFrame:
    """Kept entries as ledger rows: ids from ``first_id`` up in arrival order,
    a source naming the file, no annotations."""
    with_ids = assign_ids(entries, ARRIVAL_ORDER, first_id)
    extra = {"source": F.col("source_file")}
    for f in ANNOTATION_FIELDS:
        extra[f.name] = F.lit(None).cast(f.dataType)
    return with_ids.select(*[extra[c].alias(c) if c in extra else F.col(c) for c in LEDGER_COLUMNS])


def plan_append(incoming: DataFrame, ledger: DataFrame, aliases: DataFrame, first_id: int,
                normalised: bool = False, clustered: bool = False) -> DataFrame:
    """The rows an import would append, without writing them. A ledger ``clustered`` by what matching compares stays where it lies."""
    batch = stored(without_copies(incoming if normalised else normalise_entries(incoming), DELIVERY_KEY))
    return to_ledger_rows(surviving_entries(batch, ledger if clustered else sought_entries(batch, ledger), aliases), first_id)


def append_new_entries(incoming: DataFrame, store: LedgerStore, aliases: DataFrame, normalised: bool = False) -> DataFrame:
    """Normalise (unless the readers have), drop stored and repeated entries,
    assign ids, publish.

    Returns the appended rows (empty when everything was already stored)."""
    ledger = store.read()
    rows = plan_append(incoming, ledger, aliases, store.max_entry_id() + 1, normalised, store.clustered)
    published = store.publish(rows)
    if published is None:
        return rows.limit(0)
    return store.read_batch(published)


def update_ledger(store: LedgerStore, edits: DataFrame, cash_rows: DataFrame, incoming: DataFrame, aliases: DataFrame) -> DataFrame:
    """Edits, then cash rows, then the new download; returns the whole ledger.

    Edits and cash rows are published together as a new version before the
    import, so the import compares with them and leaves them alone.
    """
    store.publish(upsert_cash_entries(apply_annotations(store.read(), edits), cash_rows), whole=True)
    append_new_entries(incoming, store, aliases)
    return store.read()
