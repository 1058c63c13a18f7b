"""Dense, ordered id assignment without a single-partition window.

A global ``row_number()`` would pull every row into one task. Instead the
rows are range-sorted across partitions, each partition is counted (one small
row per partition), and an id is the partition's offset plus the row's index
inside its partition, taken from ``monotonically_increasing_id``. The sorted
frame is checkpointed first so counting and numbering see the same layout.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import work_dir

_INDEX_BITS = 33  # monotonically_increasing_id: partition id << 33 | row index


def assign_ids(df: DataFrame, order_cols: list, start, id_col: str = "entry_id") -> DataFrame:
    """Give rows ids start, start + 1, ... in ``order_cols`` order."""
    spark = df.sparkSession
    work_dir(spark)
    ordered = df.sort(*order_cols).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("n"))
    # One row per partition: small by construction, so the offsets travel as
    # a literal array, read by position, rather than through a join.
    sizes = {row["_pid"]: row["n"] for row in counts.collect()}
    if not sizes:
        return ordered.drop("_pid", "_mid").withColumn(id_col, F.lit(None).cast("bigint"))
    offsets = list(accumulate((sizes.get(pid, 0) for pid in range(max(sizes))), initial=0))
    offset = F.get(F.array(*[F.lit(n).cast("bigint") for n in offsets]), F.col("_pid"))
    index = F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    new_id = F.lit(start).cast("bigint") + offset + index
    return ordered.withColumn(id_col, new_id.cast("bigint")).drop("_pid", "_mid")
