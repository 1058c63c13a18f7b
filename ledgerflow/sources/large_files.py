"""Text files of any size, read by many tasks.

A file too large for one row is read in splits. Its lines are numbered exactly: each split
counts its lines, and a line's number is the lines of the splits before it plus its place in
its own. What one line says about later ones, such as the account that they belong to, is
carried forward in the same way: within each part of the file, then from part to part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import stored

PART = 100_000  # lines carried forward by one task


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines of text files: source_file (full path), arrived_at, line_no (from 1, over all lines), line.

    Lines end with LF or CRLF. A file is UTF-8 if all its bytes are valid UTF-8, otherwise ISO-8859-1.
    A byte order mark at its start is dropped.
    """
    name = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    raw = spark.read.option("lineSep", "\n").text(path).select(
        name.alias("source_file"), F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("place"), F.col("value").cast("binary").alias("bytes"))
    raw = stored(raw)  # places depend on how the files were dealt to tasks
    whole_file = Window.partitionBy("source_file")
    earlier = whole_file.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = raw.groupBy("source_file", "split").agg(
        F.count(F.lit(1)).alias("lines"), F.min("place").alias("first"), F.bool_and(F.is_valid_utf8(F.col("bytes").cast("string"))).alias("valid"))
    splits = splits.select("source_file", "split", "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"),
                           F.bool_and("valid").over(whole_file).alias("valid"))
    text = F.when(F.col("valid"), F.decode("bytes", "UTF-8")).otherwise(F.decode("bytes", "ISO-8859-1"))
    return raw.join(splits, ["source_file", "split"]).select(
        "source_file", "arrived_at", (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), F.regexp_replace(text, r"\r\z", "").alias("line"))


def carry_forward(rows: DataFrame, keys: list[str], values: dict[str, Column], before: bool = False) -> DataFrame:
    """Adds to each row the latest non-null value so far of each expression, in the order of ``line_no`` within the keys.

    With ``before``, a row's own values don't count for itself. ``rows`` is read twice, so it should be stored. No task
    gets more than ``PART`` line numbers, or one row for each part of a file.
    """
    parts = rows.withColumns({f"_{name}": value for name, value in values.items()}).withColumn("_part", F.floor(F.col("line_no") / PART))
    latest = [F.max_by(f"_{name}", F.when(F.col(f"_{name}").isNotNull(), F.col("line_no"))).alias(name) for name in values]
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    from_before = parts.groupBy(*keys, "_part").agg(*latest).select(
        *keys, "_part", *[F.last(name, ignorenulls=True).over(earlier).alias(f"_from_{name}") for name in values])
    here = Window.partitionBy(*keys, "_part").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    own = parts.withColumns({f"_{name}": F.last(f"_{name}", ignorenulls=True).over(here) for name in values})
    return own.join(from_before, [*keys, "_part"]).select(
        *rows.columns, *[F.coalesce(f"_{name}", f"_from_{name}").alias(name) for name in values])
