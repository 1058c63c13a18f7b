"""Native column expressions (no Python UDFs) used across the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.schema import PURPOSE_LINE_WIDTH, PURPOSE_LINES

SATURDAY = 5  # weekday(): Monday = 0


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Empty or all-blank text becomes NULL."""
    c = col(c)
    return F.when(F.trim(c) == "", F.lit(None).cast("string")).otherwise(c)


def pad_number(c, width: int) -> Column:
    """Trim and left-pad with zeros; longer values keep their first characters."""
    trimmed = blank_to_null(F.trim(col(c)))
    return F.lpad(trimmed, width, "0")


def is_cash_account(c) -> Column:
    """The cash pseudo-account ``Bar``, ignoring case and trailing blanks."""
    return F.lower(F.rtrim(col(c))) == F.lit("bar")


def default_currency(currency, booking_date) -> Column:
    """Missing currency is DEM before 2002, else EUR; amounts are not converted."""
    return F.coalesce(
        col(currency),
        F.when(col(booking_date) < F.lit("2002-01-01").cast("date"), F.lit("DEM")).otherwise(F.lit("EUR")),
    )


def clean_booking_text(c) -> Column:
    """Drop a trailing blank plus three characters in parentheses, e.g. ' (005)'."""
    return blank_to_null(F.regexp_replace(col(c), r" \(.{3}\)$", ""))


def cut(c, width: int) -> Column:
    return F.substring(col(c), 1, width)


def normalise_purpose(c) -> Column:
    """Blank lines become NULL slots; lines cut to width, at most seven lines."""
    lines = F.transform(col(c), lambda x: F.substring(blank_to_null(x), 1, PURPOSE_LINE_WIDTH))
    return F.slice(lines, 1, PURPOSE_LINES)


def purpose_key(c) -> Column:
    """Matching key of the purpose lines: each line without one leading
    ``SVWZ+``, joined in order, every blank removed. NULL lines are skipped."""
    stripped = F.transform(col(c), lambda x: F.regexp_replace(x, r"^SVWZ\+", ""))
    return F.coalesce(F.replace(F.array_join(stripped, ""), F.lit(" "), F.lit("")), F.lit(""))


def category_level(c, n: int) -> Column:
    """Category path up to (not including) the n-th slash, or the whole path."""
    return F.substring_index(col(c), "/", n)


def effective_date() -> Column:
    """Corrected date, else value date, else booking date."""
    return F.coalesce(F.col("corrected_date"), F.col("value_date"), F.col("booking_date"))


def split_total(splits="splits") -> Column:
    """Sum of the split amounts, NULL counting as 0."""
    zero = F.lit(0).cast("decimal(21,2)")
    return F.coalesce(
        F.aggregate(col(splits), zero,
                    lambda acc, x: (acc + F.coalesce(x["amount"], F.lit(0).cast("decimal(11,2)"))).cast("decimal(21,2)")),
        zero,
    )


def day_number(c) -> Column:
    """Days since 1970-01-01, for numeric range frames over dates."""
    return F.datediff(col(c), F.lit("1970-01-01").cast("date"))


def amount_text(c) -> Column:
    """Two decimals, leading minus when negative, no grouping."""
    return col(c).cast("decimal(21,2)").cast("string")


def pad_left(c, width: int, fill: str = " ") -> Column:
    """Right-align to a minimum width; longer values are not cut."""
    c = col(c)
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, fill))
