"""Removal of passages that repeat across a corpus, by three-line windows.

Every three consecutive lines form a window; a shorter text is one window. Windows are hashed and compared
over all documents; the first occurrence of a repeated window stays, and the
lines that later occurrences cover, merged where they overlap, are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3


def _numbered(text_col: str) -> Column:
    """(line number, hash) of each line that isn't blank."""
    lines = F.transform(F.split(text_col, "\n", -1), lambda line, i: F.struct(
        i.alias("i"), F.when(F.trim(line) != "", F.xxhash64(F.trim(line))).alias("h")))
    return F.filter(lines, lambda x: x["h"].isNotNull())


def _windows(numbered: str) -> Column:
    """(first line, last line, two hashes) of each window; blank lines don't count but may lie inside one."""
    shifted = F.arrays_zip(*[F.slice(numbered, k + 1, F.size(numbered)) for k in range(WINDOW)])
    whole = F.when(F.size(numbered) < WINDOW, F.slice(shifted, 1, 1)).otherwise(
        F.filter(shifted, lambda w: w[str(WINDOW - 1)].isNotNull()))

    def window(w: Column) -> Column:
        part = [w[str(k)] for k in range(WINDOW)]
        return F.struct(part[0]["i"].alias("start"), F.coalesce(*[p["i"] for p in reversed(part)]).alias("end"),
                        F.xxhash64(*[p["h"] for p in part]).alias("h1"),
                        F.xxhash64(F.lit(1), *[p["h"] for p in reversed(part)]).alias("h2"))

    return F.transform(whole, window)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Line numbers (from 0) that later occurrences of repeated windows cover, per document: doc, removed.

    ``doc`` is a struct of the id and a hash of the text, as made by
    ``document_key``. Only hashes and positions are shuffled.
    """
    windows = (docs.select(document_key(id_col, text_col).alias("doc"), _numbered(text_col).alias("numbered"))
               .select("doc", F.explode(_windows("numbered")).alias("w")).select("doc", "w.*"))
    first = (windows.groupBy("h1", "h2")
             .agg(F.min(F.struct("doc", "start", "end")).alias("kept"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").drop("n"))
    # A later window that overlaps the first one in the same document leaves the first one's lines alone.
    begin = F.when(F.col("doc") == F.col("kept.doc"), F.greatest("start", F.col("kept.end") + 1)).otherwise(F.col("start"))
    return (windows.join(first, ["h1", "h2"])
            .where((F.col("doc") != F.col("kept.doc")) | (F.col("start") != F.col("kept.start")))
            .withColumn("begin", begin).where("begin <= end")
            .groupBy("doc").agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("begin", "end")))).alias("removed")))


def document_key(id_col: str, text_col: str) -> Column:
    """Orders documents by id, those without one last."""
    return F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with repeated passages removed, and ``lines_removed``.

    The document with the smallest id keeps a passage. A text under three
    lines goes if an earlier one has just the same lines. Empty and null texts stay
    as they are. Rows equal in id
    and text count as one document and stay alike. A text whose lines all
    repeat becomes empty. All columns are kept; an input column named
    ``lines_removed`` is replaced.
    """
    found = repeated_lines(docs, id_col, text_col)
    whole = docs.select(F.struct("*").alias("row"), document_key(id_col, text_col).alias("doc"))
    joined = whole.join(found, "doc", "left").withColumn(
        "lines", F.when(F.col("removed").isNotNull(), F.split(F.col("row")[text_col], "\n", -1)))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("removed"))
    text = F.when(F.col("removed").isNull(), F.col("row")[text_col]).otherwise(
        F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n"))
    columns = [text.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns if c != "lines_removed"]
    return joined.select(*columns, F.coalesce(F.size("removed"), F.lit(0)).cast("bigint").alias("lines_removed"))
