"""Streaming imports and totals.

Any old booking date may be re-delivered, so no watermark is used: a
watermark would drop late rows, and the tolerant duplicate rule cannot be
expressed as a keyed state either. Imports therefore run as ``foreachBatch``
against the ledger store, which is the only state: each micro-batch is
matched against everything published so far and published with one rename.
A replayed micro-batch (after a stop between publishing and committing the
checkpoint) finds its rows already stored and appends nothing. Micro-batches
follow arrival order, so the result equals importing everything at once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.operators.categories import booking_lines
from ledgerflow.plans import importing, inbox
from ledgerflow.plans.store import LedgerStore
from ledgerflow.schema import INCOMING_SCHEMA, LEDGER_SCHEMA


def _is_file(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A file stream over a Parquet folder or a single Parquet file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path.endswith(".parquet") and _is_file(spark, path):
        parent, name = os.path.split(path.rstrip("/"))
        return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def stream_append_entries(spark: SparkSession, incoming_path: str, store: LedgerStore, aliases: DataFrame,
                          checkpoint: str, available_now: bool = True):
    """Append download batches as they arrive, micro-batch by micro-batch.
    Returns the started query."""
    source = stream_parquet(spark, incoming_path, INCOMING_SCHEMA)

    def append(batch: DataFrame, epoch_id: int) -> None:
        importing.append_new_entries(batch, store, aliases)

    writer = source.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_category_totals(spark: SparkSession, ledger_path: str, checkpoint: str, output: str,
                           available_now: bool = True):
    """Monthly category totals kept up to date while entries are appended.

    A streaming aggregation with its state in the checkpoint; no month is
    ever closed, so a late row with an old date updates its old month. Each
    trigger adds the totals that changed to the table at ``output``."""
    source = stream_parquet(spark, ledger_path, LEDGER_SCHEMA)
    lines = booking_lines(source)
    totals = lines.groupBy(
        "account_no", F.year("effective_date").alias("year"), F.month("effective_date").alias("month"),
        "level1", "level2", "level3",
    ).agg(F.sum("amount").cast("decimal(31,2)").alias("total"), F.count(F.lit(1)).alias("lines"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("epoch", F.lit(epoch_id).cast("bigint")).write.mode("append").parquet(output)

    writer = totals.writeStream.outputMode("update").foreachBatch(publish).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_totals(spark: SparkSession, output: str) -> DataFrame:
    """The newest total of every group written by :func:`stream_category_totals`."""
    keys = ["account_no", "year", "month", "level1", "level2", "level3"]
    newest = F.max_by(F.struct("total", "lines"), "epoch").alias("newest")
    return spark.read.parquet(output).groupBy(*keys).agg(newest).select(*keys, "newest.*")


def stream_inbox(files: DataFrame, store: LedgerStore, aliases: DataFrame, checkpoint: str, available_now: bool = True):
    """Import statement files continuously: each micro-batch is one run of the
    inbox, which records every file's status in the store. ``files`` is a stream of a table
    of files or of inbox folders (:func:`ledgerflow.plans.inbox.files_in_folders`)."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        inbox.import_inbox(batch, None, store, aliases)

    writer = files.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
