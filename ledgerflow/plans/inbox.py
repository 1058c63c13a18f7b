"""Draining the inbox: every delivered file read with the reader its format
names, rejects quarantined, entries normalised, known ones dropped, the rest
appended. All files of a format are read in parallel.

Files come as a table with their contents, or lie in folders named after their formats."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.importing import append_new_entries
from ledgerflow.plans.store import LedgerStore
from ledgerflow.session import stored
from ledgerflow.schema import ENTRY_COLUMNS, INCOMING_COLUMNS, INCOMING_SCHEMA
from ledgerflow.sources import delimited, downloads, mt940, mt940_lines, nested
from ledgerflow.sources.large_files import read_lines
from ledgerflow.sources.statements import DELIVERY, REJECT_COLUMNS, decode_statement_files


def _by_line(entries: DataFrame, rejects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """An entry's position is the line it begins at."""
    return entries.withColumnRenamed("line_no", "source_pos"), rejects


FILE_READERS = {
    "csv": delimited.ingest_bank_csv,
    "aqm": delimited.ingest_aqmoney_csv,
    "aqb-tran": delimited.ingest_transaction_export,
    "aqb-bal": delimited.ingest_balance_export,
    "aqb6": downloads.ingest_downloads,
    "btx": mt940.ingest_mt940,
    "mt940": lambda files: _by_line(*mt940_lines.ingest_mt940_lines(files)),
}
# Formats whose files may be read as numbered lines, and so have any size.
LINE_READERS = {
    "csv": delimited.ingest_bank_csv,
    "aqm": delimited.ingest_aqmoney_csv,
    "aqb-tran": delimited.ingest_transaction_export,
    "aqb-bal": delimited.ingest_balance_export,
    "mt940": lambda lines: _by_line(*mt940_lines.ingest_mt940_archive(lines)),
}
LARGE = 256 << 20  # bytes of a file that is not held in one row
# Download contexts carry no arrival time of their own; they are ordered
# ahead of the statement files of the same run.
CONTEXT_ARRIVAL = "1970-01-01 00:00:00"
REJECT_TYPES = ["string", "timestamp", "string", "bigint", "string", "string"]


def _placed(path: str) -> list[Column]:
    """source_file and inbox_format of a file in an inbox folder: its path within the inbox, and what follows the last dot of its folder's name."""
    place = F.concat_ws("/", F.slice(F.split(path, "/"), -2, 2))
    return [place.alias("source_file"), F.substring_index(F.substring_index(place, "/", 1), ".", -1).alias("inbox_format")]


def files_in_folders(spark: SparkSession, inbox: str, stream: bool = False, max_files: int | None = None) -> DataFrame:
    """The files in an inbox folder's sub-folders, with their contents: source_file, inbox_format, arrived_at, content, length.

    What follows the last dot of its sub-folder's name (``inbound.csv``) is a file's format; ``source_file`` is its path
    within the inbox, and its modification time counts as its arrival. Hidden files are left out, and so are files
    outside of sub-folders. With ``stream``, files are read as they arrive, ``max_files`` at a time.
    """
    reader = spark.readStream if stream else spark.read
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    # Spark looks up every path that a pattern matches on its own, so the pattern names the sub-folders, not their files.
    found = reader.schema(schema).format("binaryFile").option("recursiveFileLookup", "true").load(f"{inbox.rstrip('/')}/*")
    root = spark._jvm.org.apache.hadoop.fs.Path(inbox)
    above = root.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(root).toString().rstrip("/").count("/")
    found = found.where((F.size(F.split("path", "/")) - 1 - above).isin(2, 3))
    return found.select(*_placed("path"), F.col("modificationTime").alias("arrived_at"), "content", "length")


def lines_in_folders(spark: SparkSession, inbox: str, least: int = LARGE) -> DataFrame | None:
    """Numbered lines of the files with more than ``least`` bytes that can be read as lines, or None if there are none.

    A file of another format has to fit in one row, whatever its size."""
    large = files_in_folders(spark, inbox).where((F.col("length") > least) & F.col("inbox_format").isin(*LINE_READERS)).select("source_file").collect()
    if not large:
        return None
    lines = read_lines(spark, [f"{inbox.rstrip('/')}/{row['source_file']}" for row in large])
    return lines.select(*_placed("source_file"), "arrived_at", "line_no", "line")


def read_inbox(files: DataFrame, contexts: DataFrame | None = None, lines: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Entries (with their file's arrival time) and rejects of every known
    format; files of other formats are skipped. Each file is decoded once. ``lines`` are those of files too large for a row."""
    spark = files.sparkSession
    known = files.filter(F.col("inbox_format").isin(*FILE_READERS))
    entries = [spark.createDataFrame([], INCOMING_SCHEMA)]
    rejects = [spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in zip(REJECT_COLUMNS, REJECT_TYPES)))]
    for parts, readers in ((decode_statement_files(known), FILE_READERS), (lines, LINE_READERS)):
        if parts is None:
            continue
        parts = stored(parts, "inbox_format")
        for row in parts.select("inbox_format").distinct().collect():  # one row per format
            e, r = readers[row["inbox_format"]](parts.filter(F.col("inbox_format") == row["inbox_format"]))
            entries.append(e.select(*INCOMING_COLUMNS))
            rejects.append(r)
    if contexts is not None:
        entries.append(nested.ingest_account_context(contexts).select(*ENTRY_COLUMNS).withColumn(
            "arrived_at", F.lit(CONTEXT_ARRIVAL).cast("timestamp")))
    return reduce(DataFrame.unionByName, entries), reduce(DataFrame.unionByName, rejects)


def quarantine_rejects(files: DataFrame) -> DataFrame:
    """Every record that cannot be read, with file, arrival, position and reason."""
    return read_inbox(files)[1]


def _status_rows(files: DataFrame, entries: DataFrame, rejects: DataFrame) -> DataFrame:
    deliveries = files.select(*DELIVERY, "inbox_format").dropDuplicates(DELIVERY)
    e = entries.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("entries"))
    r = rejects.groupBy(*DELIVERY).agg(F.count(F.lit(1)).alias("rejects"))
    known = F.coalesce(F.col("inbox_format").isin(*FILE_READERS), F.lit(False))
    out = deliveries.join(e, DELIVERY, "left").join(r, DELIVERY, "left")
    return out.select(
        "source_file", "inbox_format", "arrived_at",
        F.when(~known, F.lit("skipped")).when(F.coalesce(F.col("rejects"), F.lit(0)) > 0, F.lit("failed")).otherwise(
            F.lit("loaded")).alias("status"),
        F.coalesce(F.col("entries"), F.lit(0)).cast("bigint").alias("entries"),
        F.coalesce(F.col("rejects"), F.lit(0)).cast("bigint").alias("rejects"),
    )


def file_status(files: DataFrame) -> DataFrame:
    """Per delivered file: format, loaded or failed (any rejected record
    fails the file, its good records still load), entries and rejects. Files of unknown formats are skipped."""
    return _status_rows(files, *read_inbox(files))


def import_folders(spark: SparkSession, inbox: str, store: LedgerStore, aliases: DataFrame, large: int = LARGE) -> DataFrame:
    """Drain inbox folders with files of any size; see :func:`files_in_folders` and :func:`import_inbox`."""
    files, lines = files_in_folders(spark, inbox), lines_in_folders(spark, inbox, large)
    if lines is None:
        return import_inbox(files, None, store, aliases)
    small = (F.col("length") <= large) | ~F.col("inbox_format").isin(*LINE_READERS)
    return import_inbox(files.where(small), None, store, aliases, lines)


def import_inbox(files: DataFrame, contexts: DataFrame | None, store: LedgerStore, aliases: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Read and validate the delivered files that this store hasn't loaded yet,
    drop entries the ledger already holds or the batch repeats, and append the rest.

    Records that can't be read go to the store's ``quarantine`` folder, with
    reasons, and each file's status to ``file_status``. A status is written last,
    so files of a run that stopped halfway are read again, and so are failed ones;
    entries that are already stored aren't added twice."""
    history = _history(store)
    if history is not None:
        loaded = history.where("status = 'loaded'").select(*DELIVERY).distinct()
        files, lines = (part if part is None else part.join(loaded, DELIVERY, "left_anti") for part in (files, lines))
    entries, rejects = (stored(part) for part in read_inbox(files, contexts, lines))
    appended = append_new_entries(entries, store, aliases, normalised=True)
    rejects.withColumn("read_at", F.current_timestamp()).write.mode("append").parquet(f"{store.location}/quarantine")
    delivered = [*DELIVERY, "inbox_format"]
    seen = files.select(*delivered) if lines is None else files.select(*delivered).union(lines.select(*delivered).distinct())
    _status_rows(seen, entries, rejects).withColumn("read_at", F.current_timestamp()).write.mode("append").parquet(
        f"{store.location}/file_status")
    return appended


def _history(store: LedgerStore) -> DataFrame | None:
    path = f"{store.location}/file_status"
    return store.spark.read.parquet(path) if store.exists(path) else None


def latest_status(store: LedgerStore) -> DataFrame | None:
    """Each file's status after its last reading, and how often it was read; None before the first import."""
    history = _history(store)
    if history is None:
        return None
    last = F.max_by(F.struct("inbox_format", "status", "entries", "rejects"), "read_at").alias("last")
    return history.groupBy(*DELIVERY).agg(last, F.count(F.lit(1)).alias("attempts")).select(*DELIVERY, "last.*", "attempts")
