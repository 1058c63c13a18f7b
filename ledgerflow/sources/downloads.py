"""Bank downloads: files with one JSON object per line and account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import stored
from ledgerflow.sources.nested import context_entries, numbered_entries
from ledgerflow.sources.statements import DELIVERY, REJECT_COLUMNS, decode_statement_files

FORMAT = "aqb6"
TRANSACTION = ["type", "bank_code", "account_no", "party_name", "ultimate_debtor", "party_bank", "party_account", "amount",
               "currency", "booking_date", "value_date", "purpose"]
BALANCE = ["type", "date", "amount"]
_fields = lambda names: "struct<" + ", ".join(f"{n}: string" for n in names) + ">"
CONTEXT = (f"array<struct<bank_code: string, account_no: string, currency: string, transactions: array<{_fields(TRANSACTION)}>, "
           f"balances: array<{_fields(BALANCE)}>>>")
AMOUNT = r"^[+-]?[0-9]*\.?[0-9]+([eE][+-]?[0-9]+)?$"


def _with_amounts(items: str, names: list[str]) -> Column:
    """The objects of a list with their amounts as money, NULL where one can't be read."""
    amount = lambda x: F.when(F.trim(x).rlike(AMOUNT), F.trim(x).try_cast("decimal(11,2)"))
    return F.transform(items, lambda t: F.struct(*[(amount(t[n]) if n == "amount" else t[n]).alias(n) for n in names]))


def ingest_downloads(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bookings and closings of download files, and what can't be read.

    Blank lines are skipped. A line is rejected if it isn't one whole JSON object, names no account or
    bank, or holds something else than a list where transactions or balances belong. Of the other lines' entries, those without an
    account, bank, amount or booking date, or with an unreadable value date, are rejected alone. Fields that are
    missing are NULL, unknown ones are ignored.
    """
    texts = decode_statement_files(files if "inbox_format" in files.columns else files.withColumn("inbox_format", F.lit(FORMAT)))
    lines = texts.select(*DELIVERY, F.posexplode(F.split("text", "\r?\n")).alias("pos", "record")).where(~F.col("record").rlike(r"^\s*$"))
    # In brackets, a line with anything before or after its object is no JSON, or a longer list.
    found = F.from_json(F.concat(F.lit("["), "record", F.lit("]")), CONTEXT)
    parsed = lines.select(*DELIVERY, (F.col("pos") + 1).cast("bigint").alias("line_no"), "record", F.when(F.size(found) == 1, F.get(found, 0)).alias("c"))
    missing = lambda c: F.coalesce(F.trim(c), F.lit("")) == ""
    no_list = lambda name: F.col(f"c.{name}").isNull() & F.get_json_object("record", f"$.{name}").isNotNull()
    parsed = stored(parsed.withColumn("reason", F.when(F.col("c").isNull(), "no whole JSON object").when(missing("c.account_no"), "no account")
                                      .when(missing("c.bank_code"), "no bank").when(no_list("transactions") | no_list("balances"), "no list")))
    rejected = lambda rows, record: rows.select(*DELIVERY, F.lit(FORMAT).alias("inbox_format"), F.col("line_no").alias("position"), "reason",
                                                record.alias("record")).select(*REJECT_COLUMNS)

    contexts = parsed.where("reason is null").select(
        *DELIVERY, "line_no", "c.bank_code", "c.account_no", "c.currency", _with_amounts("c.transactions", TRANSACTION).alias("transactions"),
        _with_amounts("c.balances", BALANCE).alias("balances"))
    entries = context_entries(contexts, [*DELIVERY, "line_no"])
    entries = stored(entries.withColumn("reason", F.when(missing("e.account_no"), "no account").when(missing("e.bank_code"), "no bank").when(
        F.col("e.amount").isNull(), "bad amount").when(F.col("e.booking_date").isNull(), "bad booking date").when(F.col("e.bad_value_date"), "bad value date")))
    rejects = rejected(parsed.where("reason is not null"), F.col("record")).unionByName(
        rejected(entries.where("reason is not null"), F.to_json("e")))
    return numbered_entries(entries.where("reason is null"), ["arrived_at", "line_no", "kind", "i"]), rejects
