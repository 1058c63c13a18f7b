"""Text renderings of normalised entries: the readable listing, fixed-width
lines and an SQL insert script. Each is one column built from native string
functions and written with the text writer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import pad_left
from ledgerflow.operators.normalise import DELIVERIES_SQL

PURPOSE_SLOTS = 7
# Column list of the insert script, in the order of the values.
SQL_COLUMNS = ("ORIG_BLZ, ORIG_KTONR, DATUM, VALUTA, BETRAG, WAEHRUNG, BUCHART, BUCHUNGS_SL, GV_CODE, "
               "PART_BLZ, PART_KTONR, PART_NAME1, PART_NAME2, PRIMANOTA, REFERENZ, BUTEXT, VZWECK1, VZWECK2, "
               "VZWECK3, VZWECK4, VZWECK5, VZWECK6, VZWECK7, SOURCE")


def _text(c) -> F.Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))


def _date(c: str) -> F.Column:
    return F.coalesce(F.date_format(F.col(c), "yyyy-MM-dd"), F.lit(""))


def _plain_amount(c: str) -> F.Column:
    return F.abs(F.col(c)).cast("decimal(21,2)").cast("string")


def _sign(c: str) -> F.Column:
    return F.when(F.col(c) < 0, F.lit("-")).otherwise(F.lit("+"))


def _slot(i: int) -> F.Column:
    return F.get(F.col("purpose"), i)


def text_blocks(entries: DataFrame) -> DataFrame:
    """The readable multi-line listing, one block per entry."""
    amount = F.concat(_sign("amount"), pad_left(_plain_amount("amount"), 10, "0"))
    head = F.concat(
        _text("bank_code"), F.lit("/"), _text("account_no"), F.lit(": "), _date("booking_date"), F.lit("/"),
        _date("value_date"), F.lit(" "), F.coalesce(amount, F.lit("")), F.lit(" "), _text("currency"), F.lit(" ("),
        _text("entry_type"), F.lit(","), _text("booking_key"), F.lit(","), _text("txn_code"), F.lit(") \n"))
    party = F.concat(F.lit("\t"), _text("party_bank"), F.lit("/"), _text("party_account"), F.lit(": "),
                     _text("party_name1"), F.lit(" "), _text("party_name2"), F.lit("\n"))
    journal = F.concat(F.lit("\tPN "), _text("journal_no"), F.lit(" "), _text("reference"), F.lit("/"),
                       _text("booking_text"), F.lit("\n"))
    purpose = F.array_join(F.transform(F.filter(F.coalesce(F.col("purpose"), F.array()), lambda x: x.isNotNull()),
                                       lambda x: F.concat(F.lit("\t"), x, F.lit("\n"))), "")
    source = F.concat(F.lit("\tSRC "), _text("source_file"), F.lit("\n"))
    return entries.select("source_file", "source_pos", F.concat(head, party, journal, purpose, source).alias("block"))


def fixed_width_lines(entries: DataFrame) -> DataFrame:
    """One right-aligned line per entry; widths are minimums, nothing is cut."""
    amount = F.concat(_sign("amount"), _plain_amount("amount"))
    parts = [
        pad_left(_text("bank_code"), 8), F.lit("/"), pad_left(_text("account_no"), 10), F.lit(" "),
        pad_left(_date("booking_date"), 10), F.lit("/"), pad_left(_date("value_date"), 10),
        pad_left(F.coalesce(amount, F.lit("")), 11), F.lit(" "), pad_left(_text("currency"), 3), F.lit(" ("),
        _text("entry_type"), F.lit(","), pad_left(_text("booking_key"), 3), F.lit(","),
        pad_left(_text("txn_code"), 10), F.lit(") "), pad_left(_text("party_bank"), 8), F.lit("/"),
        pad_left(_text("party_account"), 10), F.lit(" "), pad_left(_text("party_name1"), 27), F.lit(" "),
        pad_left(_text("party_name2"), 27), F.lit(" "), pad_left(_text("journal_no"), 4),
        pad_left(_text("reference"), 27), F.lit("/"), pad_left(_text("booking_text"), 27),
    ]
    for i in range(PURPOSE_SLOTS):
        parts += [F.lit('"'), pad_left(_text(_slot(i)), 27), F.lit('" ')]
    parts.append(_text("source_file"))
    return entries.select("source_file", "source_pos", F.concat(*parts).alias("line"))


def _sql_value(c: F.Column) -> F.Column:
    escaped = F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    return F.when(c.isNull() | (c == ""), F.lit("NULL")).otherwise(F.concat(F.lit('"'), escaped, F.lit('"')))


def sql_script(entries: DataFrame, table: str = "ledger") -> DataFrame:
    """One insert statement per entry, without any duplicate check."""
    values = [
        _sql_value(F.col("bank_code")), _sql_value(F.col("account_no")),
        _sql_value(F.date_format("booking_date", "yyyy-MM-dd")), _sql_value(F.date_format("value_date", "yyyy-MM-dd")),
        F.coalesce(F.col("amount").cast("decimal(21,2)").cast("string"), F.lit("NULL")),
        _sql_value(F.col("currency")), _sql_value(F.col("entry_type")), _sql_value(F.col("booking_key")),
        _sql_value(F.col("txn_code")), _sql_value(F.col("party_bank")), _sql_value(F.col("party_account")),
        _sql_value(F.col("party_name1")), _sql_value(F.col("party_name2")), _sql_value(F.col("journal_no")),
        _sql_value(F.col("reference")), _sql_value(F.col("booking_text")),
    ] + [_sql_value(_slot(i)) for i in range(PURPOSE_SLOTS)] + [_sql_value(F.col("source_file"))]
    stmt = F.concat(F.lit(f"INSERT INTO {table} ({SQL_COLUMNS} ) VALUES ("), F.concat_ws(", ", *values), F.lit(");"))
    return entries.select("source_file", "source_pos", stmt.alias("stmt"))


def write_text(rendered: DataFrame, column: str, path: str) -> None:
    """Write one rendered column as text files, in file and position order."""
    rendered.orderBy("source_file", "source_pos").select(column).write.mode("errorifexists").text(path)


# DuckDB statements of the three renderings over the normalised deliveries,
# for checking the jobs.
def _t(c: str) -> str:
    return f"coalesce({c}, '')"


def _d(c: str) -> str:
    return f"coalesce(strftime({c}, '%Y-%m-%d'), '')"


def _r(expr: str, width: int) -> str:
    return f"printf('%{width}s', {expr})"


_SLOTS = range(1, PURPOSE_SLOTS + 1)

EXPORT_TEXT_BLOCKS_SQL = f"""
WITH {DELIVERIES_SQL}
SELECT source_file, source_pos,
  {_t('bank_code')} || '/' || {_t('account_no')} || ': ' || {_d('booking_date')} || '/' || {_d('value_date')} || ' '
  || coalesce(printf('%+011.2f', amount), '') || ' ' || {_t('currency')} || ' (' || {_t('entry_type')} || ','
  || {_t('booking_key')} || ',' || {_t('txn_code')} || ') ' || chr(10)
  || chr(9) || {_t('party_bank')} || '/' || {_t('party_account')} || ': ' || {_t('party_name1')} || ' '
  || {_t('party_name2')} || chr(10)
  || chr(9) || 'PN ' || {_t('journal_no')} || ' ' || {_t('reference')} || '/' || {_t('booking_text')} || chr(10)
  || coalesce(array_to_string(list_transform(list_filter(purpose, lambda x: x IS NOT NULL),
                                             lambda x: chr(9) || x || chr(10)), ''), '')
  || chr(9) || 'SRC ' || {_t('source_file')} || chr(10) AS block
FROM deliveries
"""

EXPORT_FIXED_WIDTH_SQL = f"""
WITH {DELIVERIES_SQL}
SELECT source_file, source_pos,
  {_r(_t('bank_code'), 8)} || '/' || {_r(_t('account_no'), 10)} || ' ' || {_r(_d('booking_date'), 10)} || '/'
  || {_r(_d('value_date'), 10)} || {_r("coalesce(printf('%+.2f', amount), '')", 11)} || ' '
  || {_r(_t('currency'), 3)} || ' (' || {_t('entry_type')} || ',' || {_r(_t('booking_key'), 3)} || ','
  || {_r(_t('txn_code'), 10)} || ') ' || {_r(_t('party_bank'), 8)} || '/' || {_r(_t('party_account'), 10)} || ' '
  || {_r(_t('party_name1'), 27)} || ' ' || {_r(_t('party_name2'), 27)} || ' ' || {_r(_t('journal_no'), 4)}
  || {_r(_t('reference'), 27)} || '/' || {_r(_t('booking_text'), 27)}
  || {" || ".join(f"""'"' || {_r(_t(f'purpose[{i}]'), 27)} || '" '""" for i in _SLOTS)}
  || {_t('source_file')} AS line
FROM deliveries
"""


def _q(expr: str) -> str:
    escaped = f"""replace(replace({expr}, '\\', '\\\\'), '"', '\\"')"""
    return f"""CASE WHEN {expr} IS NULL OR {expr} = '' THEN 'NULL' ELSE '"' || {escaped} || '"' END"""


def export_sql_script_sql(table: str = "ledger") -> str:
    values = [_q("bank_code"), _q("account_no"), _q("strftime(booking_date, '%Y-%m-%d')"),
              _q("strftime(value_date, '%Y-%m-%d')"), "coalesce(printf('%.2f', amount), 'NULL')",
              _q("currency"), _q("entry_type"), _q("booking_key"), _q("txn_code"), _q("party_bank"),
              _q("party_account"), _q("party_name1"), _q("party_name2"), _q("journal_no"), _q("reference"),
              _q("booking_text")] + [_q(f"purpose[{i}]") for i in _SLOTS] + [_q("source_file")]
    joined = " || ', ' || ".join(values)
    return f"""
WITH {DELIVERIES_SQL}
SELECT source_file, source_pos,
  'INSERT INTO {table} ({SQL_COLUMNS} ) VALUES (' || {joined} || ');' AS stmt
FROM deliveries
"""


EXPORT_SQL_SCRIPT_SQL = export_sql_script_sql()
