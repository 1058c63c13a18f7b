"""Random shards of equal row counts by a two-pass external shuffle.

The first pass scatters records over buckets that fit in memory, by a seeded
hash. The second shuffles each bucket with Fisher-Yates, Spark's own array
shuffle, which deals out the places that its records take. The buckets, one
after another, are a random order of all records, and each shard is a run of
that order; row counts differ by at most one. Whole records are moved once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import materialise, new_run_dir

SHARDS = 24
BUCKET_BYTES = 64 << 20
BUCKET_ROWS = 4096


def place_records(records: DataFrame, shards: int = SHARDS, bucket_bytes: int = BUCKET_BYTES, bucket_rows: int = BUCKET_ROWS,
                  seed: int = 7, by: list[str] | None = None) -> DataFrame:
    """Every record with its shard and its place in it: the input's columns, shard, slot (from 0, without gaps).

    ``records`` hold their ``size`` in bytes. The columns ``by``, all if none are named, tell records
    apart; repeated rows are records of their own. An empty input gives an empty
    result. Input columns named shard or slot are replaced.
    """
    records = records.drop("shard", "slot")
    columns = records.columns
    by = by or columns
    total, size = records.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    buckets = max(1, -(-total // bucket_rows), -(-size // bucket_bytes))
    scattered = records.select(F.pmod(F.xxhash64(F.lit(seed), *by), F.lit(buckets)).alias("bucket"), F.struct(*columns).alias("record"))
    partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A fixed layout and order make the seeded shuffle repeatable.
    counts = scattered.select("bucket").repartition(partitions, "bucket").groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).sortWithinPartitions("bucket")
    shuffled = materialise(counts.select("bucket", "n", F.shuffle(F.sequence(F.lit(0), F.col("n").cast("int") - 1), seed).alias("drawn")))
    # drawn: which record comes first, second and so on; places: where the first record goes, the second and so on.
    places = F.sort_array(F.transform("drawn", lambda record, at: F.struct(record.alias("record"), at.alias("at"))))["at"]

    # Rows before each bucket, in two steps, so that no task sees every bucket.
    counts = shuffled.select("bucket", F.floor(F.col("bucket") / 1024).alias("block"), "n")
    blocks = counts.groupBy("block").agg(F.sum("n").alias("rows"))
    before_block = blocks.select("block", (F.sum("rows").over(Window.orderBy("block")) - F.col("rows")).alias("before_block"))
    before = counts.join(before_block, "block").select("bucket", (
        F.col("before_block") + F.sum("n").over(Window.partitionBy("block").orderBy("bucket")) - F.col("n")).alias("before"))

    each, extra = divmod(total, shards)  # the first `extra` shards hold one row more
    edge = extra * (each + 1)
    place, in_larger = F.col("place"), F.col("place") < edge
    larger, other = F.lit(each + 1), F.lit(max(each, 1))
    in_bucket = Window.partitionBy("bucket").orderBy(*[F.col("record")[c] for c in by])
    return (scattered.withColumn("number", F.row_number().over(in_bucket) - 1)
            .join(shuffled.select("bucket", places.alias("places")).join(before, "bucket"), "bucket")
            .select("record.*", (F.col("before") + F.get("places", F.col("number"))).alias("place"))
            .select(*columns,
                    F.when(in_larger, F.floor(place / larger)).otherwise(extra + F.floor((place - edge) / other)).cast("int").alias("shard"),
                    F.when(in_larger, place % larger).otherwise((place - edge) % other).cast("bigint").alias("slot")))


def _measures() -> list[Column]:
    """A text's UTF-8 bytes plus 8 for the record's length, and its checksum; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    return [(F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")]


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> DataFrame:
    """Writes whole documents as Parquet, one folder per shard, and returns what was written, with shard and slot.

    The rows of a file are in slot order. ``path`` must not exist yet.
    """
    docs = docs.drop("shard", "slot")
    records = docs.select("doc_id", *_measures(), F.struct(*docs.columns).alias("document"))
    placed = place_records(records, shards, by=["doc_id", "size", "text_crc32"]).select("document.*", "slot", "shard")
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Writes documents into shards in the session's work folder; what they hold: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 bytes plus 8 for the record's length; a null text
    has none and counts as empty. The law is ``rows``: shards differ by at most one row.
    """
    written = write_shards(docs, new_run_dir(docs.sparkSession, "shards"), shards)
    return written.select("doc_id", *_measures(), F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
