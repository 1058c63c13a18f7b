"""The periodic run over a lasting ledger."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators import digest
from ledgerflow.plans import importing, inbox
from ledgerflow.plans.ledger_table import LedgerTable


def setup_summary(spark: SparkSession, names: list[str]) -> DataFrame:
    """Rows per table and view."""
    counts = [spark.table(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("name"), "rows")
              for n in names]
    return reduce(DataFrame.unionByName, counts)


def scheduled_run(ledger: LedgerTable, first: DataFrame, download: DataFrame, files: DataFrame,
                  contexts: DataFrame | None, watched: DataFrame, aliases: DataFrame, as_of: str,
                  lookback_days: int = 90) -> DataFrame:
    """Set up the ledger if needed (with the rows ``first``), import the lookback part of the download
    and the inbox, and produce the account digests."""
    ledger.create(first)
    since = F.date_sub(F.lit(as_of).cast("date"), lookback_days)
    importing.append_new_entries(download.filter(F.col("booking_date") >= since), ledger, aliases)
    inbox.import_inbox(files, contexts, ledger, aliases)
    return digest.account_digest(ledger.read(), watched, as_of)
