"""Bringing raw entries into the stored ledger form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import (blank_to_null, clean_booking_text, cut, default_currency,
                                          normalise_purpose, pad_number)
from ledgerflow.schema import ARRIVAL_ORDER, DELIVERY_KEY, TEXT_WIDTHS

PADDED = {"account_no": 10, "booking_key": 3, "journal_no": 4}
PLAIN_TEXT = ["bank_code", "entry_type"]


def normalise_entries(df: DataFrame) -> DataFrame:
    """Padded identifiers, default currency, cleaned booking text, blank text
    as NULL, texts cut to the ledger widths. Column order is kept; columns
    that are not imported fields pass unchanged."""
    exprs = {}
    account = blank_to_null(F.col("account_no"))
    exprs["account_no"] = F.when(F.lower(F.trim(account)) == "bar", account).otherwise(
        pad_number(account, PADDED["account_no"]))
    exprs["booking_key"] = pad_number("booking_key", PADDED["booking_key"])
    exprs["journal_no"] = pad_number("journal_no", PADDED["journal_no"])
    for name in PLAIN_TEXT:
        exprs[name] = blank_to_null(F.col(name))
    exprs["currency"] = default_currency(blank_to_null(F.col("currency")), "booking_date")
    for name, width in TEXT_WIDTHS.items():
        value = blank_to_null(F.col(name))
        if name == "booking_text":
            value = clean_booking_text(value)
        exprs[name] = cut(value, width)
    exprs["purpose"] = normalise_purpose("purpose")
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def distinct_deliveries(df: DataFrame) -> DataFrame:
    """One row per (source_file, source_pos): repeated deliveries are copies."""
    return df.dropDuplicates(DELIVERY_KEY)


def prepared_batch(incoming: DataFrame) -> DataFrame:
    """Normalised, one row per delivery: the input of every matching job."""
    return distinct_deliveries(normalise_entries(incoming))


def arrival_struct(prefix: str = "") -> F.Column:
    return F.struct(*[F.col(prefix + c).alias(c) for c in ARRIVAL_ORDER])


def _nb(c: str) -> str:
    return f"CASE WHEN trim({c}) = '' THEN NULL ELSE {c} END"


# DuckDB statement of the normalised incoming rows, for checking the job.
NORMALISE_ENTRIES_SQL = f"""
SELECT source_file, source_pos, arrived_at,
  CASE WHEN lower(trim(account_no)) = 'bar' THEN account_no
       WHEN trim(account_no) = '' THEN NULL ELSE lpad(trim(account_no), 10, '0') END AS account_no,
  {_nb('bank_code')} AS bank_code, {_nb('entry_type')} AS entry_type, booking_date, value_date,
  coalesce({_nb('currency')}, CASE WHEN booking_date < DATE '2002-01-01' THEN 'DEM' ELSE 'EUR' END) AS currency,
  amount,
  CASE WHEN trim(booking_key) = '' THEN NULL ELSE lpad(trim(booking_key), 3, '0') END AS booking_key,
  left({_nb('reference')}, 27) AS reference, left({_nb('txn_code')}, 10) AS txn_code,
  left({_nb('party_name1')}, 27) AS party_name1, left({_nb('party_name2')}, 27) AS party_name2,
  left({_nb('party_account')}, 34) AS party_account, left({_nb('party_bank')}, 11) AS party_bank,
  left({_nb("regexp_replace(" + _nb('booking_text') + ", ' \\(.{3}\\)$', '')")}, 27) AS booking_text,
  CASE WHEN trim(journal_no) = '' THEN NULL ELSE lpad(trim(journal_no), 4, '0') END AS journal_no,
  list_slice(list_transform(purpose, lambda x: left({_nb('x')}, 140)), 1, 7) AS purpose
FROM incoming_entries
"""

# One row per delivery, with the purpose key of the matching rule.
DELIVERIES_SQL = f"""
deliveries AS (
  SELECT *, replace(coalesce(array_to_string(list_transform(purpose, lambda x: regexp_replace(x, '^SVWZ\\+', '')),
                                             ''), ''), ' ', '') AS pkey
  FROM ({NORMALISE_ENTRIES_SQL}) n
  QUALIFY row_number() OVER (PARTITION BY source_file, source_pos ORDER BY arrived_at) = 1
)"""


def normalised_sql(relation: str) -> str:
    """The normalisation statement over another relation with the incoming
    columns (reader output), for checking readers."""
    return NORMALISE_ENTRIES_SQL.replace("FROM incoming_entries", f"FROM {relation}")
