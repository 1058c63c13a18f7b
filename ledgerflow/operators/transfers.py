"""Transfers between own accounts: the two bookings of each, paired."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import ship_package

DAYS = 5  # how long a transfer may take
ROUTE = ["sender", "receiver", "currency", "size"]
OUTGOING = ["out_entry_id", "from_account", "to_account", "amount", "out_date"]


def _bare(account: str) -> F.Column:
    """An account number without blanks and leading zeros; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(F.replace(F.col(account), F.lit(" "), F.lit("")), "^0+", ""), F.lit(""))


def _pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walks rows sorted by route, span and day, money out first: money in goes to the transfer that has waited longest. Only
    those of the last days are held in memory."""
    route, waiting = None, deque()
    for batch in batches:
        out, matched, on = [], [], []
        for *now, day, incoming, entry in zip(*(batch[c].to_pylist() for c in [*ROUTE, "span", "day", "incoming", "entry_id"])):
            if now != route:
                route, waiting = now, deque()
            while waiting and (day - waiting[0][0]).days > DAYS:
                waiting.popleft()
            if not incoming:
                waiting.append((day, entry))
            elif waiting:
                out.append(waiting.popleft()[1])
                matched.append(entry)
                on.append(day)
        yield pa.RecordBatch.from_arrays([pa.array(out, pa.int64()), pa.array(matched, pa.int64()), pa.array(on, pa.date32())], ["out_entry_id", "in_entry_id", "in_date"])


def internal_transfers(ledger: DataFrame) -> DataFrame:
    """Every booking that sends money to another own account, with the booking that brings it in, if one does.

    Both have the same currency and opposite amounts and name each other's account; the money arrives within ``DAYS`` days. Earlier
    transfers choose first and take the first booking that is left. Days on which a
    route is used are cut into spans that are too far apart to meet, so a busy route is paired by many tasks.
    """
    ship_package(ledger.sparkSession)
    rows = ledger.where("entry_type = 'B'").select("entry_id", "account_no", "party_account", "currency", "amount", "booking_date",
                                                   _bare("account_no").alias("own"), _bare("party_account").alias("other"))
    own = rows.select(F.col("own").alias("other")).where("other is not null").distinct()
    between = rows.where("own <> other and amount <> 0").join(own, "other", "left_semi")
    incoming = F.col("amount") > 0
    moves = between.select(
        F.when(incoming, F.col("other")).otherwise(F.col("own")).alias("sender"), F.when(incoming, F.col("own")).otherwise(F.col("other")).alias("receiver"),
        "currency", F.abs("amount").alias("size"), F.col("booking_date").alias("day"), incoming.alias("incoming"), "entry_id")

    by_day = Window.partitionBy(*ROUTE).orderBy("day")
    days = moves.select(*ROUTE, "day").distinct()
    days = days.withColumn("far", F.coalesce(F.datediff("day", F.lag("day").over(by_day)) > DAYS, F.lit(True)).cast("int"))
    days = days.withColumn("span", F.sum("far").over(by_day.rowsBetween(Window.unboundedPreceding, 0))).drop("far")
    placed = moves.join(days, [*ROUTE, "day"]).repartition(*ROUTE, "span").sortWithinPartitions(*ROUTE, "span", "day", "incoming", "entry_id")
    pairs = placed.mapInArrow(_pair, "out_entry_id bigint, in_entry_id bigint, in_date date")

    sent = rows.where("amount < 0 and other is not null and not own <=> other").join(own, "other", "left_semi").select(
        F.col("entry_id").alias("out_entry_id"), F.col("account_no").alias("from_account"), F.col("party_account").alias("to_account"),
        (-F.col("amount")).cast("decimal(11,2)").alias("amount"), F.col("booking_date").alias("out_date"))
    return sent.join(pairs, "out_entry_id", "left").select(*OUTGOING, "in_entry_id", "in_date")


# DuckDB statement of the bookings that send money to an own account, without their other side.
OUTGOING_TRANSFERS_SQL = """
WITH b AS (
  SELECT *, nullif(ltrim(replace(account_no, ' ', ''), '0'), '') AS own, nullif(ltrim(replace(party_account, ' ', ''), '0'), '') AS other
  FROM branch_entries WHERE entry_type = 'B'
)
SELECT entry_id AS out_entry_id, account_no AS from_account, party_account AS to_account, -amount AS amount, booking_date AS out_date
FROM b WHERE amount < 0 AND other IN (SELECT own FROM b WHERE own IS NOT NULL) AND own IS DISTINCT FROM other
"""
