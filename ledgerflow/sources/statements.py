"""Delivered statement files: decoding, ordered line scan, shared helpers.

Statement files are small and many, so each file is one row: its bytes are
decoded in place and its lines come from ``posexplode`` of a split, which
keeps every line's position without a shuffle. Readers hand over
``(source_file, source_pos, imported fields)`` rows plus reject rows with a
reason, so one bad record never stops the rest of its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.schema import IMPORTED_FIELDS

LINE_FORMATS = ["csv", "aqm", "aqb-tran", "aqb-bal"]
DELIVERY = ["source_file", "arrived_at"]
REJECT_COLUMNS = [*DELIVERY, "inbox_format", "position", "reason", "record"]


def decode_statement_files(files: DataFrame) -> DataFrame:
    """One row per delivery with the content as text: UTF-8 when valid,
    otherwise ISO-8859-1, which maps every byte to the character of the same
    code. Nothing else changes. Files that are decoded already stay as they are."""
    if "text" in files.columns:
        return files
    distinct = files.dropDuplicates(["source_file", "arrived_at"])
    valid = F.is_valid_utf8(F.col("content").cast("string"))
    text = F.when(valid, F.decode(F.col("content"), "UTF-8")).otherwise(F.decode(F.col("content"), "ISO-8859-1"))
    return distinct.select("source_file", "arrived_at", "inbox_format", valid.alias("is_valid_utf8"),
                           text.alias("text"))


def read_statement_lines(files: DataFrame, formats: list[str] | None = None) -> DataFrame:
    """Ordered lines of line-based statement files: split at LF, one trailing
    CR removed, empty and all-blank lines dropped; line_no counts every
    physical line from 1. Files may also come as lines that are numbered already."""
    if "line" in files.columns:
        return files.filter(F.col("inbox_format").isin(*(formats or LINE_FORMATS)) & (F.trim(F.col("line")) != ""))
    decoded = decode_statement_files(files.filter(F.col("inbox_format").isin(*(formats or LINE_FORMATS))))
    lines = decoded.select("source_file", "inbox_format", "arrived_at",
                           F.posexplode(F.split(F.col("text"), "\n")).alias("pos", "raw"))
    line = F.regexp_replace(F.col("raw"), r"\r\z", "")
    return lines.select(
        "source_file", "inbox_format", "arrived_at",
        (F.col("pos") + 1).cast("bigint").alias("line_no"), line.alias("line"),
    ).filter(F.trim(F.col("line")) != "")


# Shared field helpers ---------------------------------------------------------------

def field(parts: str, i: int) -> F.Column:
    """The i-th (0-based) split field, NULL when absent."""
    return F.get(F.col(parts), i)


def unquote(c: F.Column) -> F.Column:
    """A field wholly enclosed in double quotes loses them."""
    enclosed = (F.length(c) >= 2) & c.startswith('"') & c.endswith('"')
    return F.when(enclosed, c.substr(F.lit(2), F.length(c) - 2)).otherwise(c)


def german_amount(c: F.Column) -> F.Column:
    """``1.234,56`` to decimal(11,2), rounded half away from zero; NULL when
    it does not parse."""
    plain = F.replace(F.replace(F.trim(c), F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return F.when(plain.rlike(r"^[+-]?[0-9]*\.?[0-9]+$"), plain.try_cast("decimal(11,2)"))


def dot_amount(c: F.Column) -> F.Column:
    v = F.trim(c)
    return F.when(v.rlike(r"^[+-]?[0-9]*\.?[0-9]+$"), v.try_cast("decimal(11,2)"))


def parse_date(c: F.Column, pattern: str) -> F.Column:
    return F.try_to_date(F.trim(c), pattern)


def wrap_lines(text: F.Column, width: int = 27, lines: int = 7, skip_blank: bool = False) -> F.Column:
    """Cut text into at most ``lines`` lines of ``width`` characters; with
    ``skip_blank`` one blank that would start line 2 is skipped."""
    chunk = f"(?s).{{1,{width}}}"
    if not skip_blank:
        return F.slice(F.regexp_extract_all(text, F.lit(chunk), 0), 1, lines)
    first = F.substring(text, 1, width)
    rest = F.substring(text, width + 1, 1 << 30)
    rest = F.when(rest.startswith(" "), F.substring(rest, 2, 1 << 30)).otherwise(rest)
    tail = F.regexp_extract_all(rest, F.lit(chunk), 0)
    return F.slice(F.concat(F.array(first), tail), 1, lines)


def present_lines(arr: F.Column) -> F.Column:
    """Lines up to the last non-blank one; NULL when none is left."""
    flags = F.transform(arr, lambda x: F.when(F.trim(F.coalesce(x, F.lit(""))) != "", 1).otherwise(0))
    from_end = F.array_position(F.reverse(flags), 1)
    keep = F.size(arr) - from_end + 1
    return F.when(arr.isNull() | (from_end == 0), F.lit(None).cast("array<string>")).otherwise(
        F.slice(arr, 1, keep.cast("int")))


def entry_frame(df: DataFrame, values: dict) -> DataFrame:
    """Select the reader's values into the common entry shape, with the
    delivery's arrival time if there is one; absent fields are NULL."""
    cols = [F.col(c) for c in DELIVERY if c in df.columns] + [F.col("source_pos").cast("bigint").alias("source_pos")]
    for f in IMPORTED_FIELDS:
        v = values.get(f.name)
        cols.append((v if v is not None else F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def number_entries(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """source_pos: 0-based entry position within its file (per-file window)."""
    w = Window.partitionBy("source_file").orderBy(*order_cols)
    return df.withColumn("source_pos", (F.row_number().over(w) - 1).cast("bigint"))


def rejects_frame(df: DataFrame, fmt: str, position: str, reason: F.Column, record: str) -> DataFrame:
    return df.select(*DELIVERY, F.lit(fmt).alias("inbox_format"),
                     F.col(position).cast("bigint").alias("position"), reason.alias("reason"),
                     F.col(record).alias("record"))


# DuckDB statements of the decoded files and their line scan, for checking the
# readers. The ISO-8859-1 fallback turns each byte (two hex digits) into the
# character of the same code.
DECODED_FILES_SQL = """
decoded AS (
  SELECT source_file, arrived_at, inbox_format, try(decode(content)) IS NOT NULL AS is_valid_utf8,
         coalesce(try(decode(content)),
                  array_to_string(list_transform(range(0, octet_length(content)),
                                  lambda i: chr(('0x' || substr(hex(content), 2 * i + 1, 2))::INTEGER)), '')) AS text
  FROM (SELECT * FROM statement_files QUALIFY row_number() OVER (PARTITION BY source_file, arrived_at) = 1)
)"""

DECODE_STATEMENT_FILES_SQL = f"""
WITH {DECODED_FILES_SQL}
SELECT source_file, arrived_at, inbox_format, is_valid_utf8, text FROM decoded
"""

STATEMENT_LINES_SQL = f"""
{DECODED_FILES_SQL},
lines AS (
  SELECT source_file, inbox_format, arrived_at, CAST(n AS BIGINT) AS line_no,
         regexp_replace(parts[n], '\\r$', '') AS line
  FROM (SELECT *, string_split(text, chr(10)) AS parts FROM decoded
        WHERE inbox_format IN ('csv', 'aqm', 'aqb-tran', 'aqb-bal')),
       LATERAL (SELECT unnest(range(1, len(parts) + 1)) AS n)
)"""

READ_STATEMENT_LINES_SQL = f"""
WITH {STATEMENT_LINES_SQL}
SELECT source_file, inbox_format, line_no, line FROM lines WHERE trim(line, ' ') <> ''
"""
