"""Helpers for making up ledger rows, and for comparing job results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

from ledgerflow.schema import INCOMING_SCHEMA, LEDGER_COLUMNS, LEDGER_SCHEMA

TABLES = ["ledger_entries", "incoming_entries", "statement_files", "account_contexts", "legacy_bookings",
          "legacy_text_lines", "annotation_edits", "cash_rows", "watched_accounts", "bank_aliases",
          "category_budgets", "branch_entries", "bank_successions"]


def data_root(scale: str) -> str:
    """Folder of one scale's tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def canon(value):
    """A hashable, type-neutral form of a result value."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, decimal.Decimal)):
        return str(decimal.Decimal(value).quantize(decimal.Decimal("0.01")))
    if isinstance(value, float):
        return f"{value:.6f}"
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(canon(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(canon(v) for v in value.asDict().values())
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(canon(v) for v in row) for row in df.collect())


def duck_rows(root: str, sql: str) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    return Counter(tuple(canon(v) for v in row) for row in rows)


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"only in job: {only_a}\nonly in sql: {only_b}"


def ledger_row(**values):
    """A ledger row with NULL for every field not given."""
    row = {c: None for c in LEDGER_COLUMNS}
    row.update(values)
    for key in ("booking_date", "value_date", "corrected_date"):
        if isinstance(row[key], str):
            row[key] = dt.date.fromisoformat(row[key])
    if isinstance(row["amount"], (str, int, float)):
        row["amount"] = decimal.Decimal(str(row["amount"])).quantize(decimal.Decimal("0.01"))
    return tuple(row[c] for c in LEDGER_COLUMNS)


def ledger_frame(spark, rows):
    return spark.createDataFrame([ledger_row(**r) for r in rows], LEDGER_SCHEMA)


def incoming_frame(spark, rows):
    names = [f.name for f in INCOMING_SCHEMA.fields]
    out = []
    for r in rows:
        row = {c: None for c in names}
        row.update(r)
        for key in ("booking_date", "value_date"):
            if isinstance(row[key], str):
                row[key] = dt.date.fromisoformat(row[key])
        if isinstance(row["amount"], (str, int, float)):
            row["amount"] = decimal.Decimal(str(row["amount"])).quantize(decimal.Decimal("0.01"))
        if row["arrived_at"] is None:
            row["arrived_at"] = dt.datetime(2026, 7, 1, 0, 0, 0)
        out.append(tuple(row[c] for c in names))
    return spark.createDataFrame(out, INCOMING_SCHEMA)
