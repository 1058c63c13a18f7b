"""Per-account digest: latest balance and the last week's bookings.

Watched accounts can be many, so they are joined like any other table and
adaptive execution decides at run time whether to broadcast them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import amount_text

DIGEST_HEADER = "datum\tbetrag\tpart_name1\tvzweck1\tvzweck2"


def last_activity(ledger: DataFrame) -> DataFrame:
    """Latest booking date per account number, over all types and banks."""
    return ledger.groupBy("account_no").agg(F.max("booking_date").alias("last_date"))


def _watched_ids(watched: DataFrame) -> DataFrame:
    return watched.select("account_no").distinct()


def latest_balance(ledger: DataFrame, watched: DataFrame) -> DataFrame:
    """Closing rows dated on each watched account's last activity day. None
    when a later row exists; several when several closings share the day."""
    mine = ledger.join(_watched_ids(watched), "account_no", "left_semi")
    last = last_activity(mine)
    closings = mine.filter(F.col("entry_type") == "E").select(
        "entry_id", "account_no", "booking_date", "bank_code", "amount")
    return closings.join(last, (closings.account_no == last.account_no)
                         & (closings.booking_date == last.last_date), "left_semi").select(
        "entry_id", "account_no", F.col("booking_date").alias("balance_date"), "bank_code", "amount")


def _as_date(as_of) -> F.Column:
    if isinstance(as_of, (dt.date, dt.datetime)):
        as_of = as_of.isoformat()[:10]
    return F.lit(as_of).cast("date")


def recent_bookings(ledger: DataFrame, watched: DataFrame, as_of="2026-06-30", days: int = 7) -> DataFrame:
    """Bookings of watched accounts dated ``as_of - days`` or later (no upper
    bound), newest first, then by amount."""
    return _recent(ledger, watched, as_of, days).orderBy("account_no", F.desc("booking_date"), "amount", "entry_id")


def _recent(ledger: DataFrame, watched: DataFrame, as_of, days: int) -> DataFrame:
    since = F.date_sub(_as_date(as_of), days)
    rows = ledger.filter((F.col("entry_type") == "B") & (F.col("booking_date") >= since))
    rows = rows.join(_watched_ids(watched), "account_no", "left_semi")
    return rows.select(
        "entry_id", "account_no", "booking_date", "amount", "party_name1",
        F.get(F.col("purpose"), 0).alias("purpose1"),
        F.get(F.col("purpose"), 1).alias("purpose2"),
    )


def _null_text(c) -> F.Column:
    return F.coalesce(c, F.lit("NULL"))


def account_digest(ledger: DataFrame, watched: DataFrame, as_of="2026-06-30", days: int = 7) -> DataFrame:
    """One message per watched-account row (repeats too), also without data.

    subject: 'Account-info <account>: ' + the latest closing rows as
    'date<TAB>amount' lines in entry_id order. body: a header line and one
    line per recent booking, or empty when there is none.
    """
    balances = latest_balance(ledger, watched).select(
        "account_no", F.struct(
            F.col("entry_id").alias("k"),
            F.concat_ws("\t", F.date_format("balance_date", "yyyy-MM-dd"), amount_text("amount")).alias("line"),
        ).alias("b"))
    subject_parts = balances.groupBy("account_no").agg(F.sort_array(F.collect_list("b")).alias("bs")).select(
        "account_no", F.array_join(F.transform("bs", lambda x: x["line"]), "\n").alias("balance_lines"))

    recent = _recent(ledger, watched, as_of, days)
    line = F.concat(
        F.concat_ws("\t",
                    F.date_format("booking_date", "yyyy-MM-dd"), amount_text("amount"),
                    _null_text(F.col("party_name1")), _null_text(F.col("purpose1")),
                    _null_text(F.col("purpose2"))),
        F.lit("\n"))
    # Sort key: date descending (negated day number), amount ascending, id.
    key = F.struct((-F.datediff("booking_date", F.lit("1970-01-01").cast("date"))).alias("d"),
                   F.col("amount").alias("a"), F.col("entry_id").alias("k"), line.alias("line"))
    body_parts = recent.groupBy("account_no").agg(F.sort_array(F.collect_list(key)).alias("ls")).select(
        "account_no",
        F.concat(F.lit(DIGEST_HEADER + "\n"), F.array_join(F.transform("ls", lambda x: x["line"]), "")).alias("body"))

    out = watched.select("account_no", "mail_to").join(subject_parts, "account_no", "left").join(
        body_parts, "account_no", "left")
    return out.select(
        "account_no", "mail_to",
        F.concat(F.lit("Account-info "), F.col("account_no"), F.lit(": "),
                 F.coalesce(F.col("balance_lines"), F.lit(""))).alias("subject"),
        F.coalesce(F.col("body"), F.lit("")).alias("body"),
    )


LAST_ACTIVITY_SQL = """
SELECT account_no, max(booking_date) AS last_date FROM ledger_entries GROUP BY account_no
"""

LATEST_BALANCE_SQL = """
WITH w AS (SELECT DISTINCT account_no FROM watched_accounts),
last AS (SELECT l.account_no, max(booking_date) AS last_date
         FROM ledger_entries l JOIN w USING (account_no) GROUP BY l.account_no)
SELECT e.entry_id, e.account_no, e.booking_date AS balance_date, e.bank_code, e.amount
FROM ledger_entries e JOIN last ON e.account_no = last.account_no AND e.booking_date = last.last_date
WHERE e.entry_type = 'E'
"""

RECENT_BOOKINGS_SQL = """
SELECT entry_id, account_no, booking_date, amount, party_name1, purpose[1] AS purpose1, purpose[2] AS purpose2
FROM ledger_entries
WHERE entry_type = 'B' AND booking_date >= DATE '2026-06-30' - INTERVAL 7 DAY
  AND account_no IN (SELECT account_no FROM watched_accounts)
"""

_TAB_HEADER = " || chr(9) || ".join(f"'{part}'" for part in DIGEST_HEADER.split("\t"))

# DuckDB statement of the digest messages, built from the two statements above.
ACCOUNT_DIGEST_SQL = f"""
WITH lb AS ({LATEST_BALANCE_SQL}), rb AS ({RECENT_BOOKINGS_SQL}),
subj AS (
  SELECT account_no, string_agg(strftime(balance_date, '%Y-%m-%d') || chr(9) || CAST(amount AS VARCHAR), chr(10)
                                ORDER BY entry_id) AS lines
  FROM lb GROUP BY ALL
), body AS (
  SELECT account_no, {_TAB_HEADER} || chr(10) || string_agg(
           strftime(booking_date, '%Y-%m-%d') || chr(9) || CAST(amount AS VARCHAR) || chr(9)
           || coalesce(party_name1, 'NULL') || chr(9) || coalesce(purpose1, 'NULL') || chr(9)
           || coalesce(purpose2, 'NULL') || chr(10), '' ORDER BY booking_date DESC, amount, entry_id) AS body
  FROM rb GROUP BY ALL
)
SELECT w.account_no, w.mail_to, 'Account-info ' || w.account_no || ': ' || coalesce(subj.lines, '') AS subject,
       coalesce(body.body, '') AS body
FROM watched_accounts w LEFT JOIN subj USING (account_no) LEFT JOIN body USING (account_no)
"""
