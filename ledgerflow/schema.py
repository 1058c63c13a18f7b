"""The fixed record shapes of the ledger and of imported entries."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(11, 2)
SPLIT = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("amount", MONEY),
])

# Imported fields of one entry, in ledger order (booking or balance snapshot).
IMPORTED_FIELDS = [
    T.StructField("account_no", T.StringType()),
    T.StructField("bank_code", T.StringType()),
    T.StructField("entry_type", T.StringType()),
    T.StructField("booking_date", T.DateType()),
    T.StructField("value_date", T.DateType()),
    T.StructField("currency", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("booking_key", T.StringType()),
    T.StructField("reference", T.StringType()),
    T.StructField("txn_code", T.StringType()),
    T.StructField("party_name1", T.StringType()),
    T.StructField("party_name2", T.StringType()),
    T.StructField("party_account", T.StringType()),
    T.StructField("party_bank", T.StringType()),
    T.StructField("booking_text", T.StringType()),
    T.StructField("journal_no", T.StringType()),
    T.StructField("purpose", T.ArrayType(T.StringType())),
]
IMPORTED_COLUMNS = [f.name for f in IMPORTED_FIELDS]

# Fields a user may edit on a stored entry.
ANNOTATION_FIELDS = [
    T.StructField("corrected_date", T.DateType()),
    T.StructField("category", T.StringType()),
    T.StructField("splits", T.ArrayType(SPLIT)),
]
ANNOTATION_COLUMNS = [f.name for f in ANNOTATION_FIELDS]

LEDGER_SCHEMA = T.StructType(
    [T.StructField("entry_id", T.LongType())]
    + IMPORTED_FIELDS
    + [T.StructField("source", T.StringType())]
    + ANNOTATION_FIELDS
    + [T.StructField("source_file", T.StringType()),
       T.StructField("source_pos", T.LongType())]
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

# An incoming delivery: arrival columns followed by the imported fields.
INCOMING_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()),
     T.StructField("source_pos", T.LongType()),
     T.StructField("arrived_at", T.TimestampType())]
    + IMPORTED_FIELDS
)
INCOMING_COLUMNS = [f.name for f in INCOMING_SCHEMA.fields]

# What every statement reader hands over: file, position and imported fields.
ENTRY_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()),
     T.StructField("source_pos", T.LongType())]
    + IMPORTED_FIELDS
)
ENTRY_COLUMNS = [f.name for f in ENTRY_SCHEMA.fields]

# Arrival order of deliveries; (source_file, source_pos) names one delivery.
ARRIVAL_ORDER = ["arrived_at", "source_file", "source_pos"]
DELIVERY_KEY = ["source_file", "source_pos"]

# Width limits of the stored text fields (characters).
TEXT_WIDTHS = {
    "reference": 27,
    "txn_code": 10,
    "party_name1": 27,
    "party_name2": 27,
    "booking_text": 27,
    "party_account": 34,
    "party_bank": 11,
}
PURPOSE_LINE_WIDTH = 140
PURPOSE_LINES = 7

STATEMENT_FILES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("inbox_format", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])


def same_shape(actual: T.StructType, expected: T.StructType) -> list[str]:
    """Differences in column names and types, ignoring nullability."""
    problems = []
    have = {f.name: f.dataType for f in actual.fields}
    want = {f.name: f.dataType for f in expected.fields}
    for name, dtype in want.items():
        if name not in have:
            problems.append(f"missing column {name}")
        elif not _same_type(have[name], dtype):
            problems.append(f"column {name} is {have[name].simpleString()}, expected {dtype.simpleString()}")
    for name in have:
        if name not in want:
            problems.append(f"unexpected column {name}")
    return problems


def _same_type(a: T.DataType, b: T.DataType) -> bool:
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        return [f.name for f in a.fields] == [f.name for f in b.fields] and all(
            _same_type(x.dataType, y.dataType) for x, y in zip(a.fields, b.fields))
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return _same_type(a.elementType, b.elementType)
    return a == b
