"""The ledger store: immutable Parquet batches published by one rename.

Parquet has no UPDATE or MERGE, so stored rows never change. A store is a
folder with a ``batches`` sub-folder, whose folders are numbered in order: an
import adds a ``batch``, and edits add a ``ledger``, a whole new version that
takes the place of everything before it. Each writes its rows to a staging
folder and publishes them with one directory rename, so readers see a batch
whole or not at all and a rerun after a stop finds the published rows and
appends nothing twice. Batch files are sorted by booking date and account
inside each task so row-group statistics prune date-bounded reads. A store may sit on top of existing ledger tables
(``base``), which are read in place, never copied.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schema import LEDGER_COLUMNS, LEDGER_SCHEMA
from ledgerflow.sources.tables import check_ledger_shape


def _number(path: str) -> int:
    return int(path.rpartition("=")[2])


class LedgerStore:
    clustered = False  # by what duplicate matching compares

    def __init__(self, spark: SparkSession, location: str, base: list[str] | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.base = list(base or [])

    # Hadoop file system access works for local folders and cluster stores alike.
    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return fs.exists(p)

    def batch_paths(self) -> list[str]:
        root = f"{self.location}/batches"
        fs, p = self._fs(root)
        if not fs.exists(p):
            return []
        names = [str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory()]
        return [f"{root}/{n}" for n in sorted((n for n in names if n.startswith(("batch=", "ledger="))), key=_number)]

    def read(self) -> DataFrame:
        paths = self.base + self.batch_paths()
        whole = [i for i, path in enumerate(paths) if path.rpartition("/")[2].startswith("ledger=")]
        paths = paths[whole[-1]:] if whole else paths
        if not paths:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return check_ledger_shape(self.spark.read.parquet(*paths))

    def max_entry_id(self) -> int:
        value = self.read().agg(F.max("entry_id")).first()[0]
        return int(value) if value is not None else 0

    def publish(self, rows: DataFrame, whole: bool = False) -> str | None:
        """Write rows as one new batch, or as the whole ledger's new version;
        returns its folder, or None if empty."""
        # Sorting inside each task (no shuffle) gives every Parquet row group a
        # narrow booking-date range, so the date-bounded candidate scan of
        # later imports skips most of the stored rows.
        rows = rows.select(*LEDGER_COLUMNS).sortWithinPartitions("booking_date", "account_no")
        staging = f"{self.location}/_staging/{uuid.uuid4().hex}"
        rows.write.mode("error").parquet(staging)
        staged = self.spark.read.parquet(staging)
        if staged.limit(1).count() == 0:
            return None
        number = max(map(_number, self.batch_paths()), default=0) + 1
        target = f"{self.location}/batches/{'ledger' if whole else 'batch'}={number:08d}"
        fs, src = self._fs(staging)
        _, dst = self._fs(target)
        fs.mkdirs(dst.getParent())
        if not fs.rename(src, dst):
            raise RuntimeError(f"could not publish batch {staging} as {target}")
        return target

    def read_batch(self, path: str) -> DataFrame:
        return check_ledger_shape(self.spark.read.parquet(path))
