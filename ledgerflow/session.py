"""Spark session settings and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every ledgerflow job relies on: UTC dates, adaptive execution
# (runtime broadcast decisions, partition coalescing, skew-join splitting).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ledgerflow", extra: dict | None = None) -> SparkSession:
    """Session for local runs and tests; on a cluster use the cluster's session."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_WORK: dict = {}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session's ``spark.checkpoint.dir``; only when a session has
    none (a local test run) a folder under the system temp directory is used.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _WORK:
        return _WORK[key]
    current = sc.getConf().get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        import tempfile
        current = tempfile.mkdtemp(prefix="ledgerflow-")
    current = current.rstrip("/")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current + "/rdd")
    _WORK[key] = current
    return current


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused sub-folder of the work folder for one run."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (pandas UDFs).

    Zips the installed package once per Spark context and adds it with
    ``addPyFile``, as a deployment would with ``--py-files``.
    """
    import shutil
    import tempfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="ledgerflow-pkg-")
    archive = shutil.make_archive(os.path.join(folder, "ledgerflow"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="ledgerflow")
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def materialise(df):
    """Cut lineage: write the frame once to the shared checkpoint folder so
    later actions read it back instead of recomputing it (and a lost executor
    does not replay the whole chain)."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df, *partition_by: str):
    """The frame written once as Parquet in the shared work folder and read back.

    Steps that read it several times, or only some of its columns or
    partitions, don't repeat what made it."""
    path = new_run_dir(df.sparkSession, "step")
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df, max_rows: int):
    """Broadcast a side only after counting it below ``max_rows``; larger
    sides go through a normal shuffle join."""
    from pyspark.sql import functions as F

    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
