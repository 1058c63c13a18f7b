"""Nested download contexts and the legacy bookkeeping tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.columns import pad_number
from ledgerflow.operators.normalise import normalise_entries, normalised_sql
from ledgerflow.schema import IMPORTED_COLUMNS
from ledgerflow.sources.statements import entry_frame

PENDING = "notedStatement"
BALANCE_TYPES = ["booked", "noted"]


def context_entries(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Raw entries of per-account contexts: the keys, kind and i (which give their order), and e, the entry's values.

    Non-pending transactions become
    bookings, then balances become closings after same-day cancellation.

    Within a run of adjacent balances with one date, an even run leaves
    nothing and an odd run its last element; this happens before the type
    filter, so a booked balance next to a same-day one of another type still
    cancels.
    """
    unread = lambda raw: (F.trim(raw) != "") & F.try_to_date(raw, "yyyyMMdd").isNull()
    txns = rows.select(*keys, F.posexplode("transactions").alias("i", "t")).filter(~F.col("t.type").eqNullSafe(PENDING)).select(
        *keys, F.lit(0).alias("kind"), "i",
        F.struct(
            F.col("t.bank_code").alias("bank_code"), F.col("t.account_no").alias("account_no"),
            F.lit("B").alias("entry_type"),
            F.try_to_date(F.col("t.booking_date"), "yyyyMMdd").alias("booking_date"),
            F.try_to_date(F.col("t.value_date"), "yyyyMMdd").alias("value_date"),
            F.col("t.currency").alias("currency"), F.col("t.amount").alias("amount"),
            F.col("t.party_name").alias("party_name1"), F.col("t.ultimate_debtor").alias("party_name2"),
            F.col("t.party_bank").alias("party_bank"), F.col("t.party_account").alias("party_account"),
            F.when(F.col("t.purpose").isNotNull(), F.array(F.col("t.purpose"))).alias("purpose"),
            F.coalesce(unread(F.col("t.value_date")), F.lit(False)).alias("bad_value_date"),
        ).alias("e"))

    bals = rows.select(*keys, "bank_code", "account_no", "currency", F.posexplode("balances").alias("i", "b"))
    w = Window.partitionBy(*keys).orderBy("i")
    bals = bals.withColumn("new_run", F.when(
        F.lag("b.date").over(w).eqNullSafe(F.col("b.date")) & (F.row_number().over(w) > 1), 0).otherwise(1))
    bals = bals.withColumn("run", F.sum("new_run").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    run_w = Window.partitionBy(*keys, "run")
    bals = bals.withColumn("run_len", F.count(F.lit(1)).over(run_w)).withColumn("run_last", F.max("i").over(run_w))
    survivors = bals.filter((F.col("i") == F.col("run_last")) & (F.col("run_len") % 2 == 1)).filter(
        F.col("b.type").isin(*BALANCE_TYPES))
    closings = survivors.select(
        *keys, F.lit(1).alias("kind"), "i",
        F.struct(
            F.col("bank_code"), F.col("account_no"), F.lit("E").alias("entry_type"),
            F.try_to_date(F.col("b.date"), "yyyyMMdd").alias("booking_date"),
            F.lit(None).cast("date").alias("value_date"), F.col("currency"), F.col("b.amount").alias("amount"),
            F.lit(None).cast("string").alias("party_name1"), F.lit(None).cast("string").alias("party_name2"),
            F.lit(None).cast("string").alias("party_bank"), F.lit(None).cast("string").alias("party_account"),
            F.lit(None).cast("array<string>").alias("purpose"), F.lit(False).alias("bad_value_date"),
        ).alias("e"))
    return txns.unionByName(closings)


def numbered_entries(found: DataFrame, order: list[str]) -> DataFrame:
    """Entries of contexts in the stored form, numbered in each file from 0."""
    numbered = found.withColumn("source_pos", F.row_number().over(Window.partitionBy("source_file").orderBy(*order)) - 1)
    return normalise_entries(entry_frame(numbered, {name: F.col("e." + name) for name in [
        "bank_code", "account_no", "entry_type", "booking_date", "value_date", "currency", "amount",
        "party_name1", "party_name2", "party_bank", "party_account", "purpose"]}))


def ingest_account_context(contexts: DataFrame) -> DataFrame:
    """Flatten per-account contexts to bookings and closings; see :func:`context_entries`."""
    keys = ["source_file", "account_pos"]
    return numbered_entries(context_entries(contexts.dropDuplicates(keys), keys), ["account_pos", "kind", "i"])


# Legacy bookkeeping tables ----------------------------------------------------------

LEGACY_TZ = "Europe/Berlin"
CURRENCY_LINE = 10000
MAX_KEPT = 7
# The line that announces the counterparty's bank and account on the next line.
COUNTERPARTY_MARKER = "Bankverbdg.: (Blz./KtoNr.)"
_EUR_AMOUNT = r"^EUR[0-9., ]*$"


def _local_date(epoch: F.Column, tz: str) -> F.Column:
    return F.to_date(F.from_utc_timestamp(F.timestamp_seconds(epoch), tz))


def legacy_booking_values(bookings: DataFrame, tz: str = LEGACY_TZ) -> DataFrame:
    """Entry values of legacy bookings: local dates, signed amounts, padded
    identifiers. Bookings without a date (epoch 0) are skipped."""
    b = bookings.filter(F.col("booking_epoch") != 0)
    amount = (F.col("amount_cents").cast("decimal(20,0)") / 100).cast("decimal(11,2)")
    return b.select(
        "booking_id",
        pad_number("account_no", 10).alias("account_no"),
        F.col("bank_code"),
        F.lit("B").alias("entry_type"),
        _local_date(F.col("booking_epoch"), tz).alias("booking_date"),
        F.when(F.col("value_epoch").isNotNull() & (F.col("value_epoch") != 0),
               _local_date(F.col("value_epoch"), tz)).alias("value_date"),
        F.when(F.col("is_debit") == 1, -amount).otherwise(amount).cast("decimal(11,2)").alias("amount"),
        F.col("booking_no").cast("string").alias("reference"),
        pad_number("journal_no", 4).alias("journal_no"),
        F.regexp_replace("booking_text", r" \(.{3}\)$", "").alias("booking_text"),
    )


def legacy_text_purposes(bookings: DataFrame, lines: DataFrame) -> DataFrame:
    """Purpose lines, currency and counterparty of each legacy booking.

    Lines are read in line_id order. A currency line (line number 10000) sets
    the currency (the first wins) and is not kept; ``EUR`` amount lines are
    dropped until a real line has been kept; reading stops after seven kept
    lines. After the first counterparty marker line the next line gives bank
    and account, the one after the name; the marker and three lines after it
    are blanked in place.

    Only the first ``MAX_KEPT`` lines of a booking are ever gathered: the
    first real line is a plain minimum, the kept lines a row-number limit
    that Spark applies inside each input partition before the shuffle, and
    the currency a minimum by line id, so a booking with very many lines
    never lands whole in one task.
    """
    is_cur = F.col("line_no") == CURRENCY_LINE
    is_eur = F.coalesce(F.col("text").rlike(_EUR_AMOUNT), F.lit(False))
    tagged = lines.select("booking_id", "line_id", "text", is_cur.alias("is_cur"), is_eur.alias("is_eur"))
    first_real = tagged.filter(~F.col("is_cur") & ~F.col("is_eur")).groupBy("booking_id").agg(
        F.min("line_id").alias("first_real"))
    candidates = tagged.filter(~F.col("is_cur")).join(first_real, "booking_id", "inner").filter(
        F.col("line_id") >= F.col("first_real"))
    order = Window.partitionBy("booking_id").orderBy("line_id")
    top = candidates.withColumn("k", F.row_number().over(order)).filter(F.col("k") <= MAX_KEPT)
    kept = top.groupBy("booking_id").agg(
        F.sort_array(F.collect_list(F.struct("line_id", "text"))).alias("ls"),
        F.max(F.when(F.col("k") == MAX_KEPT, F.col("line_id"))).alias("stop"),
    ).select("booking_id", F.transform("ls", lambda x: x["text"]).alias("kept"), "stop")
    currency = tagged.filter("is_cur").join(kept.select("booking_id", "stop"), "booking_id", "left").filter(
        F.col("stop").isNull() | (F.col("line_id") < F.col("stop"))
    ).groupBy("booking_id").agg(F.min_by("text", "line_id").alias("currency"))
    k = F.col("kept")
    pos = F.coalesce(F.array_position(k, COUNTERPARTY_MARKER), F.lit(0))
    bank_line = F.when(pos > 0, F.get(k, pos.cast("int")))
    name_line = F.when(pos > 0, F.get(k, (pos + 1).cast("int")))
    has_sep = F.instr(bank_line, " / ") > 0
    blanked = F.transform(k, lambda x, i: F.when((pos > 0) & (i + 1 >= pos) & (i + 1 <= pos + 3),
                                                 F.lit(None).cast("string")).otherwise(x))
    texts = kept.select(
        "booking_id",
        F.when(F.size(k) > 0, blanked).alias("purpose"),
        F.substring_index(bank_line, " / ", 1).alias("party_bank"),
        F.when(has_sep, bank_line.substr(F.instr(bank_line, " / ") + 3, F.lit(1 << 30))).alias("party_account"),
        name_line.alias("party_name1"),
    )
    return bookings.select("booking_id").join(texts, "booking_id", "left").join(
        currency, "booking_id", "left").select(
        "booking_id", "purpose", "currency", "party_bank", "party_account", "party_name1")


def ingest_legacy_tables(bookings: DataFrame, lines: DataFrame, tz: str = LEGACY_TZ) -> DataFrame:
    """Legacy bookings with their text lines as normalised entries;
    source_file names the table and source_pos is the booking id."""
    values = legacy_booking_values(bookings, tz)
    texts = legacy_text_purposes(bookings, lines)
    joined = values.join(texts, "booking_id", "left").withColumn("source_file", F.lit("legacy_bookings")).withColumn(
        "source_pos", F.col("booking_id"))
    entries = entry_frame(joined, {c: F.col(c) for c in [
        "account_no", "bank_code", "entry_type", "booking_date", "value_date", "currency", "amount", "reference",
        "journal_no", "booking_text", "purpose", "party_bank", "party_account", "party_name1"]})
    return normalise_entries(entries)


# DuckDB statement of the legacy booking values, for checking the reader.
LEGACY_BOOKING_VALUES_SQL = """
SELECT booking_id,
       CASE WHEN trim(account_no) = '' THEN NULL ELSE lpad(trim(account_no), 10, '0') END AS account_no,
       bank_code, 'B' AS entry_type,
       CAST(timezone('Europe/Berlin', to_timestamp(booking_epoch)) AS DATE) AS booking_date,
       CASE WHEN value_epoch IS NULL OR value_epoch = 0 THEN NULL
            ELSE CAST(timezone('Europe/Berlin', to_timestamp(value_epoch)) AS DATE) END AS value_date,
       CAST(CASE WHEN is_debit = 1 THEN -1 ELSE 1 END * CAST(amount_cents AS DECIMAL(20,0)) / 100
            AS DECIMAL(11,2)) AS amount,
       CAST(booking_no AS VARCHAR) AS reference,
       CASE WHEN trim(journal_no) = '' THEN NULL ELSE lpad(trim(journal_no), 4, '0') END AS journal_no,
       regexp_replace(booking_text, ' \\(.{3}\\)$', '') AS booking_text
FROM legacy_bookings WHERE booking_epoch <> 0
"""

# DuckDB statement of the purposes, currency and counterparty taken from the
# legacy text lines, for checking the reader.
LEGACY_TEXT_PURPOSES_SQL = f"""
WITH l AS (
  SELECT *, line_no = {CURRENCY_LINE} AS is_cur, coalesce(regexp_full_match(text, 'EUR[0-9., ]*'), false) AS is_eur
  FROM legacy_text_lines
), f AS (
  SELECT booking_id, min(line_id) AS first_real FROM l WHERE NOT is_cur AND NOT is_eur GROUP BY ALL
), c AS (
  SELECT l.*, row_number() OVER (PARTITION BY l.booking_id ORDER BY l.line_id) AS k
  FROM l JOIN f USING (booking_id) WHERE NOT l.is_cur AND l.line_id >= f.first_real
), kept AS (
  SELECT booking_id, list(text ORDER BY line_id) AS kept, max(line_id) FILTER (WHERE k = 7) AS stop_id
  FROM c WHERE k <= 7 GROUP BY ALL
), cur AS (
  SELECT l.booking_id, (list(l.text ORDER BY l.line_id))[1] AS currency
  FROM l LEFT JOIN kept USING (booking_id)
  WHERE l.is_cur AND (kept.stop_id IS NULL OR l.line_id < kept.stop_id) GROUP BY ALL
), m AS (
  SELECT booking_id, kept, coalesce(list_position(kept, '{COUNTERPARTY_MARKER}'), 0) AS pos FROM kept
)
SELECT b.booking_id,
       CASE WHEN len(m.kept) > 0 THEN list_transform(m.kept, lambda x, i:
            CASE WHEN m.pos > 0 AND i >= m.pos AND i <= m.pos + 3 THEN NULL ELSE x END) END AS purpose,
       cur.currency,
       CASE WHEN m.pos > 0 THEN split_part(m.kept[m.pos + 1], ' / ', 1) END AS party_bank,
       CASE WHEN m.pos > 0 AND strpos(m.kept[m.pos + 1], ' / ') > 0
            THEN substr(m.kept[m.pos + 1], strpos(m.kept[m.pos + 1], ' / ') + 3) END AS party_account,
       CASE WHEN m.pos > 0 THEN m.kept[m.pos + 2] END AS party_name1
FROM legacy_bookings b LEFT JOIN m USING (booking_id) LEFT JOIN cur USING (booking_id)
"""


def _ymd_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN try_strptime({c}, '%Y%m%d')::DATE END"


# DuckDB statement of the flattened download contexts, for checking the reader.
ACCOUNT_CONTEXT_SQL = f"""
WITH r AS (
  SELECT * FROM account_contexts QUALIFY row_number() OVER (PARTITION BY source_file, account_pos) = 1
), t AS (
  SELECT source_file, account_pos, 0 AS kind, i, x.bank_code, x.account_no, 'B' AS entry_type,
         {_ymd_sql('x.booking_date')} AS booking_date, {_ymd_sql('x.value_date')} AS value_date,
         x.currency, x.amount, x.party_name AS party_name1, x.ultimate_debtor AS party_name2, x.party_bank,
         x.party_account, CASE WHEN x.purpose IS NOT NULL THEN [x.purpose] END AS purpose
  FROM (SELECT r.*, i, transactions[i] AS x FROM r, LATERAL (SELECT unnest(range(1, len(transactions) + 1)) AS i))
  WHERE x.type IS DISTINCT FROM '{PENDING}'
), b AS (
  SELECT r.source_file, r.account_pos, r.bank_code, r.account_no, r.currency, i, balances[i] AS x
  FROM r, LATERAL (SELECT unnest(range(1, len(balances) + 1)) AS i)
), runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY source_file, account_pos ORDER BY i) AS run
  FROM (SELECT *, CASE WHEN i > 1 AND lag(x.date) OVER (PARTITION BY source_file, account_pos ORDER BY i)
                               IS NOT DISTINCT FROM x.date THEN 0 ELSE 1 END AS new_run FROM b)
), c AS (
  SELECT source_file, account_pos, 1 AS kind, i, bank_code, account_no, 'E' AS entry_type,
         {_ymd_sql('x.date')} AS booking_date, NULL::DATE AS value_date, currency, x.amount AS amount,
         NULL AS party_name1, NULL AS party_name2, NULL AS party_bank, NULL AS party_account, NULL AS purpose
  FROM (SELECT *, count(*) OVER g AS run_len, max(i) OVER g AS run_last FROM runs
        WINDOW g AS (PARTITION BY source_file, account_pos, run))
  WHERE i = run_last AND run_len % 2 = 1 AND x.type IN ({", ".join(f"'{t}'" for t in BALANCE_TYPES)})
), e AS (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY account_pos, kind, i) - 1 AS source_pos
  FROM (SELECT * FROM t UNION ALL SELECT * FROM c)
), n AS ({normalised_sql("(SELECT *, NULL AS arrived_at, NULL AS booking_key, NULL AS reference, NULL AS txn_code, "
                         "NULL AS booking_text, NULL AS journal_no FROM e)")})
SELECT source_file, CAST(source_pos AS BIGINT) AS source_pos, {", ".join(IMPORTED_COLUMNS)} FROM n
"""

# DuckDB statement of the whole legacy reader: values and text-line fields
# joined per booking, named after the booking table, normalised.
LEGACY_TABLES_SQL = f"""
WITH v AS ({LEGACY_BOOKING_VALUES_SQL}), tp AS ({LEGACY_TEXT_PURPOSES_SQL}),
e AS (
  SELECT 'legacy_bookings' AS source_file, v.booking_id AS source_pos, NULL AS arrived_at, v.account_no,
         v.bank_code, v.entry_type, v.booking_date, v.value_date, tp.currency, v.amount, NULL AS booking_key,
         v.reference, NULL AS txn_code, tp.party_name1, NULL AS party_name2, tp.party_account, tp.party_bank,
         v.booking_text, v.journal_no, tp.purpose
  FROM v LEFT JOIN tp USING (booking_id)
), n AS ({normalised_sql("e")})
SELECT source_file, CAST(source_pos AS BIGINT) AS source_pos, {", ".join(IMPORTED_COLUMNS)} FROM n
"""
