"""Merging another installation's ledger into the stored one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.ids import assign_ids
from ledgerflow.operators.matching import ledger_matches
from ledgerflow.plans.store import LedgerStore
from ledgerflow.schema import ANNOTATION_COLUMNS, LEDGER_COLUMNS
from ledgerflow.session import stored


def merge_ledger(store: LedgerStore, branch: DataFrame, aliases: DataFrame) -> DataFrame:
    """Adds the branch's entries that the store doesn't hold yet and publishes the whole as a new version, which is returned.

    An entry that is held already isn't added; if the stored one has no annotations at all, it takes over those that the branch's
    users have set, of several the one with the lowest id in the branch. Other entries keep all their columns and get new ids in
    the order of their old ones. Which entry matched which is added to the store's ``merged`` folder
    (branch_id, entry_id, rule_code). A second merge adds nothing.
    """
    ledger = store.read()
    # Matching knows deliveries by file and position; here an entry's id in the branch names it.
    batch = stored(branch.withColumn("source_file", F.lit("branch")).withColumn("source_pos", F.col("entry_id")))
    matches = stored(ledger_matches(batch, ledger, aliases).select(F.col("source_pos").alias("branch_id"), F.col("matched_id").alias("entry_id"), "rule_code"))

    set_by_users = F.greatest(*[F.col(c).isNotNull() for c in ANNOTATION_COLUMNS])
    given = branch.where(set_by_users).select(F.col("entry_id").alias("branch_id"), F.struct(*ANNOTATION_COLUMNS).alias("given"))
    given = matches.join(given, "branch_id").groupBy("entry_id").agg(F.min_by("given", "branch_id").alias("given"))
    kept = ledger.join(given, "entry_id", "left")
    kept = kept.withColumn("given", F.when(~set_by_users, F.col("given"))).withColumns({c: F.coalesce(F.col(c), F.col(f"given.{c}")) for c in ANNOTATION_COLUMNS})

    new = branch.join(matches.select(F.col("branch_id").alias("entry_id")), "entry_id", "left_anti").withColumnRenamed("entry_id", "branch_id")
    added = assign_ids(new, ["branch_id"], store.max_entry_id() + 1)
    store.publish(kept.select(*LEDGER_COLUMNS).unionByName(added.select(*LEDGER_COLUMNS)), whole=True)
    matches.write.mode("append").parquet(f"{store.location}/merged")
    return store.read()
