"""Reading stored tables: the ledger with its fixed shape, and the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schema import LEDGER_COLUMNS, LEDGER_SCHEMA, same_shape


class LedgerShapeError(ValueError):
    """The stored ledger does not have the fixed ledger columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def check_ledger_shape(df: DataFrame) -> DataFrame:
    """Refuse a frame whose columns or types differ from the ledger's."""
    problems = same_shape(df.schema, LEDGER_SCHEMA)
    if problems:
        raise LedgerShapeError("ledger shape differs: " + "; ".join(problems))
    return df.select(*LEDGER_COLUMNS)


def read_ledger(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read stored ledger rows and check their shape before use.

    The footer schema is checked (no inference beyond the file's own types);
    the rows are returned unchanged, in ledger column order.
    """
    paths = [path] if isinstance(path, str) else list(path)
    return check_ledger_shape(spark.read.parquet(*paths))


# DuckDB statement of the ledger read back: every stored row unchanged.
READ_LEDGER_SQL = """
SELECT entry_id, account_no, bank_code, entry_type, booking_date, value_date, currency, amount, booking_key,
       reference, txn_code, party_name1, party_name2, party_account, party_bank, booking_text, journal_no, purpose,
       source, corrected_date, category, splits, source_file, source_pos
FROM ledger_entries
"""
