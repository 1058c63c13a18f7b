"""Telling rows that may have a partner in another table from those that have none, before a join moves them.

The hash of each key sets a bit in a table that every task gets, of about a byte and a half a key. A row whose bit is not
set has no partner and can stay where it is; for the others, the join itself decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import stored

BITS_PER_KEY = 8
WORDS = 16  # of 64 bits, in one row of the table
MAX_KEYS = 100_000_000


def mark_partners(rows: DataFrame, hashes: list[Column], keys: DataFrame, flag: str) -> DataFrame:
    """``rows`` with a column ``flag``: false where none of their ``hashes`` is among ``keys``, a frame of one column of hashes.

    ``keys`` is read twice. Beyond ``MAX_KEYS`` keys every row is marked."""
    count = keys.count()
    if count > MAX_KEYS:
        return rows.withColumn(flag, F.lit(True))
    size = F.lit(max(count, 1) * BITS_PER_KEY)

    def placed(key: Column) -> tuple[Column, Column, Column]:
        bit = F.pmod(key, size)
        return F.shiftright(bit, 10), (F.shiftright(bit, 6) % WORDS).cast("int"), (bit % 64).cast("int")

    group, word, bit = placed(F.col(keys.columns[0]))
    set_bits = keys.select(group.alias("_group"), word.alias("word"), bit.alias("bit")).repartition("_group")
    words = [F.coalesce(F.bit_or(F.when(F.col("word") == i, F.expr("shiftleft(1L, bit)"))), F.lit(0).cast("bigint")) for i in range(WORDS)]
    table = set_bits.groupBy("_group").agg(F.array(*words).alias("_words"))
    found = F.lit(False)
    for i, key in enumerate(hashes):
        group, word, bit = placed(key)
        rows = rows.withColumn(f"_group{i}", group).join(F.broadcast(table.toDF(f"_group{i}", f"_words{i}")), f"_group{i}", "left")
        found = found | F.coalesce(F.getbit(F.get(f"_words{i}", word), bit) == 1, F.lit(False))
    return rows.withColumn(flag, found).drop(*[f"_{part}{i}" for i in range(len(hashes)) for part in ("group", "words")])


def repeated_keys(keys: DataFrame) -> DataFrame:
    """Those of a frame of one column of hashes that occur more than once."""
    key = keys.columns[0]
    return stored(keys.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key))


def without_copies(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row of those that are equal in ``columns``, like ``dropDuplicates``; only rows that may have a copy are moved. ``rows`` is read several times."""
    key = F.xxhash64(*columns)
    marked = mark_partners(rows, [key], repeated_keys(rows.select(key.alias("key"))), "copied")
    return marked.where("not copied").drop("copied").unionByName(marked.where("copied").drop("copied").dropDuplicates(columns))
