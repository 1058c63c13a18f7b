"""A lasting ledger: a table in the session's catalog, with its four report views stored as SQL.

The rows are clustered by what duplicate matching compares exactly, so an import
brings only its own batch to the stored rows, which stay where they are. These keys
spread the rows of a busy account, too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.store import LedgerStore
from ledgerflow.schema import LEDGER_COLUMNS, LEDGER_SCHEMA
from ledgerflow.sources.tables import check_ledger_shape

CLUSTER = ["account_no", "entry_type", "amount", "booking_date"]
MAX_FILES = 10_000  # of a first filling whose rows go straight from where they are read into their buckets
MAX_WRITERS = 256  # files that a task writes at once

# The report views; {ledger} is the name of the ledger.
CATEGORY_VIEW = """
SELECT entry_id, account_no, bank_code, entry_type, coalesce(corrected_date, value_date, booking_date) AS effective_date, currency, party_name1,
  inline(array_distinct(transform(
    concat(array(named_struct('amount', CAST(amount - coalesce(aggregate(splits, CAST(0 AS DECIMAL(21,2)), (total, s) ->
                                CAST(total + coalesce(s.amount, 0) AS DECIMAL(21,2))), 0) AS DECIMAL(21,2)), 'category', category)),
           transform(filter(coalesce(splits, array()), s -> s.amount <> 0), s -> named_struct('amount', CAST(s.amount AS DECIMAL(21,2)), 'category', s.category))),
    l -> named_struct('amount', l.amount, 'level1', substring_index(l.category, '/', 1), 'level2', substring_index(l.category, '/', 2),
                      'level3', substring_index(l.category, '/', 3)))))
FROM {ledger}"""

CASH_VIEW = "SELECT * FROM {ledger} WHERE lower(rtrim(account_no)) = 'bar'"

TODO_VIEW = """
SELECT entry_id, account_no, value_date, amount, party_name1, party_name2, booking_text, purpose, corrected_date, splits, category
FROM {ledger} WHERE entry_type = 'B' AND category IS NULL"""

BALANCE_VIEW = """
WITH days AS (
  SELECT account_no, bank_code, booking_date, sum(amount) AS total, count_if(entry_type = 'E') AS closings,
         coalesce(sum(amount) FILTER (WHERE entry_type > 'E'), 0) AS before_closing, bool_or(entry_type <= 'E') AS ends_at_closing
  FROM {ledger} WHERE entry_type = 'B' OR weekday(booking_date) = 5 GROUP BY ALL
), running AS (
  SELECT *, coalesce(sum(total) OVER w, 0) AS earlier FROM days
  WINDOW w AS (PARTITION BY account_no, bank_code ORDER BY booking_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), closed AS (
  SELECT *, CASE WHEN closings > 0 THEN earlier + before_closing END AS base FROM running
), balances AS (
  SELECT *, earlier + total - CASE WHEN ends_at_closing AND closings > 0 THEN base ELSE coalesce(last(base, true) OVER w, 0) END AS balance FROM closed
  WINDOW w AS (PARTITION BY account_no, bank_code ORDER BY booking_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), months AS (
  SELECT account_no, bank_code, year(booking_date) AS year, month(booking_date) AS month, max(booking_date) AS balance_date,
         max_by(balance, booking_date) AS balance
  FROM balances GROUP BY ALL
), moved AS (
  SELECT account_no, inline(array(named_struct('at', corrected_date, 'delta', amount), named_struct('at', booking_date, 'delta', CAST(-amount AS DECIMAL(11,2)))))
  FROM {ledger} WHERE corrected_date IS NOT NULL
), both AS (
  SELECT account_no, at, sum(delta) AS delta, CAST(NULL AS STRING) AS bank_code, CAST(NULL AS INT) AS year, NULL AS month, NULL AS balance FROM moved GROUP BY account_no, at
  UNION ALL SELECT account_no, balance_date, 0, bank_code, year, month, balance FROM months
), shifted AS (
  SELECT *, sum(delta) OVER (PARTITION BY account_no ORDER BY at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS shift FROM both
)
SELECT account_no, bank_code, year, month, at AS balance_date, CAST(balance AS DECIMAL(21,2)) AS balance,
       CAST(balance + coalesce(shift, 0) AS DECIMAL(21,2)) AS corrected_balance
FROM shifted WHERE year IS NOT NULL"""

REPORT_VIEWS = {"cat": CATEGORY_VIEW, "manual": CASH_VIEW, "balance": BALANCE_VIEW, "todo": TODO_VIEW}


class LedgerTable(LedgerStore):
    """A ledger store in a catalog table; imports and edits take it like any store.

    ``<name>_rows`` holds the rows of all versions, in folders of version and batch. ``name`` is a view of the newest version. Both last
    as long as the session's catalog: with a metastore, for all later sessions. Creating them again changes nothing; where the catalog was lost, it brings
    the stored rows back. A name that stood for a ledger at another location then stands for this one. ``buckets`` is fixed when the table is first created and should grow with the ledger.
    """

    clustered = True

    def __init__(self, spark: SparkSession, name: str, location: str, buckets: int = 64):
        super().__init__(spark, location)
        self.name, self.rows, self.buckets = name, f"{name}_rows", buckets

    def create(self, first: DataFrame | None = None) -> list[str]:
        """Creates what is missing of the table and its views, and fills a new table with ``first``; returns the names of the ledger and its reports."""
        fs, root = self._fs(f"{self.location}/rows")
        fs.mkdirs(root)
        if self.spark.catalog.tableExists(self.rows):
            place = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.rows}").where("col_name = 'Location'").first()["data_type"]
            if place.rstrip("/") != str(fs.makeQualified(root)).rstrip("/"):
                self.spark.sql(f"DROP TABLE {self.rows}")  # its files stay
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in LEDGER_SCHEMA.fields)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.rows} ({columns}, version INT, batch INT) USING parquet PARTITIONED BY (version, batch) "
                       f"CLUSTERED BY ({', '.join(CLUSTER)}) INTO {self.buckets} BUCKETS LOCATION '{fs.makeQualified(root)}'")
        self._refresh()
        if first is not None and self._newest() is None:
            self.publish(first, gathered=first.rdd.getNumPartitions() * self.buckets > MAX_FILES)
        views = {self.name: f"SELECT {', '.join(LEDGER_COLUMNS)} FROM {self.rows} WHERE version = (SELECT max(version) FROM {self.rows})"}
        views |= {f"{self.name}_{suffix}": text.format(ledger=self.name) for suffix, text in REPORT_VIEWS.items()}
        for view, text in views.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {text}")
        return list(views)

    def _refresh(self) -> None:
        """Makes the catalog see folders that were added, also those of a run that stopped before it could do so."""
        self.spark.sql(f"ALTER TABLE {self.rows} RECOVER PARTITIONS")

    def _newest(self) -> tuple[int, int] | None:
        """The last version, and its last batch."""
        found = []
        fs, root = self._fs(f"{self.location}/rows")
        for version in fs.listStatus(root):
            number = version.getPath().getName().partition("version=")[2]
            found += [(int(number), int(b.getPath().getName().partition("batch=")[2])) for b in fs.listStatus(version.getPath())] if number else []
        return max(found, default=None)

    def batch_paths(self) -> list[str]:
        newest = self._newest()
        return [f"{self.location}/rows/version={newest[0]}/batch={b}" for b in range(newest[1] + 1)] if newest else []

    def read(self) -> DataFrame:
        self._refresh()
        version = (self._newest() or (0, 0))[0]
        return check_ledger_shape(self.spark.table(self.rows).where(F.col("version") == version).drop("version", "batch"))

    def publish(self, rows: DataFrame, whole: bool = False, gathered: bool = True) -> str | None:
        """Adds rows as one new batch, or as the whole ledger's new version, with one rename; returns the folder, or None if there are none.

        A batch is written once, clustered like the table, before the rename makes it visible. Rows of a bucket are ``gathered``
        into one file; otherwise each task writes a file for each bucket, and no row is moved.
        """
        staging, name = f"{self.location}/staging-{uuid.uuid4().hex}", f"{self.rows}_{uuid.uuid4().hex[:8]}"
        rows = rows.select(*LEDGER_COLUMNS)
        conf, writers = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
        before = conf.get(writers)
        conf.set(writers, min(self.buckets, MAX_WRITERS))  # so tasks don't sort their rows by bucket first
        try:
            (rows.repartition(self.buckets, *CLUSTER) if gathered else rows).write.bucketBy(self.buckets, *CLUSTER).option("path", staging).saveAsTable(name)
        finally:
            conf.set(writers, before)
        empty = self.spark.table(name).isEmpty()
        self.spark.sql(f"DROP TABLE {name}")  # the files stay
        if empty:
            return None
        version, batch = self._newest() or (0, -1)
        target = f"{self.location}/rows/version={version + whole}/batch={0 if whole else batch + 1}"
        fs, source = self._fs(staging)
        _, place = self._fs(target)
        fs.mkdirs(place.getParent())
        if fs.exists(place) or not fs.rename(source, place):
            raise RuntimeError(f"could not publish {staging} as {target}")
        self._refresh()
        return target
