"""Recognising bookings that are already stored, even when their text differs.

A new entry and a stored one are *candidates* when account, type and amount
are equal and the stored booking date equals the new booking date or the new
value date (only the new row's value date is probed, so the relation is not
symmetric). A candidate pair is then judged field by field; the first rule
that applies decides:

====  ==============================================================  =====
step  condition                                                       code
====  ==============================================================  =====
1     bank codes differ and are not a merged-bank alias pair          -20
2     alias pair and equal booking dates                               21
3     booking_text present on both sides and different                -152
4     the same for party_name1                                        -112
5     the same for party_account                                      -132
6     the same for party_bank                                         -142
7     neither purpose key is a prefix of the other                    -900
8     otherwise                                                        900
====  ==============================================================  =====

Codes 21 and 900 mean duplicate. Empty fields match anything, purposes match
by prefix, so the rule is neither symmetric nor transitive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.columns import purpose_key
from ledgerflow.functions.key_bits import mark_partners, repeated_keys
from ledgerflow.operators.normalise import DELIVERIES_SQL, arrival_struct
from ledgerflow.schema import ARRIVAL_ORDER, DELIVERY_KEY
from ledgerflow.session import stored

DUPLICATE_CODES = (21, 900)
BLOCK = ["account_no", "entry_type", "amount"]
COMPARED_TEXTS = [("booking_text", -152), ("party_name1", -112), ("party_account", -132), ("party_bank", -142)]
MATCH_FIELDS = ["bank_code", "booking_date", "booking_text", "party_name1", "party_account", "party_bank", "pkey"]
MAX_ALIAS_ROWS = 100_000


def with_match_fields(df: DataFrame) -> DataFrame:
    return df.withColumn("pkey", purpose_key("purpose"))


def alias_pairs(aliases: DataFrame) -> DataFrame:
    """The merged-bank table as (bank_code, alias_code) pairs, both directions.

    The table lists merged banks and does not grow with the ledger; its size is
    checked before it is broadcast."""
    pairs = aliases.select("bank_code", "alias_code").unionByName(
        aliases.select(F.col("alias_code").alias("bank_code"), F.col("bank_code").alias("alias_code"))
    ).distinct()
    n = pairs.limit(MAX_ALIAS_ROWS + 1).count()
    return F.broadcast(pairs) if n <= MAX_ALIAS_ROWS else pairs


def rule_code(n: str = "n_", o: str = "o_", alias_col: str = "is_alias") -> F.Column:
    """The verdict of a (new, stored) pair whose fields carry prefixes n_, o_."""
    def c(p, name):
        return F.col(p + name)

    code = F.when(~c(n, "bank_code").eqNullSafe(c(o, "bank_code")) & ~F.col(alias_col), F.lit(-20)).when(
        F.col(alias_col) & c(n, "booking_date").eqNullSafe(c(o, "booking_date")), F.lit(21))
    for name, value in COMPARED_TEXTS:
        code = code.when(c(n, name).isNotNull() & c(o, name).isNotNull() & (c(n, name) != c(o, name)), F.lit(value))
    prefix = F.startswith(c(n, "pkey"), c(o, "pkey")) | F.startswith(c(o, "pkey"), c(n, "pkey"))
    return code.when(~prefix, F.lit(-900)).otherwise(F.lit(900))


def _probe_dates() -> F.Column:
    return F.array_distinct(F.filter(F.array(F.col("booking_date"), F.col("value_date")), lambda d: d.isNotNull()))


def _date_bounds(batch: DataFrame):
    """First and last date that the batch looks for, and whether a row lacks one of the exactly compared values."""
    lacking = F.coalesce(*[F.when(F.col(c).isNull(), True) for c in BLOCK], F.lit(False))
    row = batch.select(F.explode(_probe_dates()).alias("d"), lacking.alias("lacking")).agg(F.min("d"), F.max("d"), F.bool_or("lacking")).first()
    return tuple(row)


def sought_entries(batch: DataFrame, ledger: DataFrame) -> DataFrame:
    """The stored entries that a delivery may look for, with few others: what matching has to move of a ledger that isn't clustered."""
    sought = batch.select(F.explode(_probe_dates()).alias("date"), *BLOCK).select(F.xxhash64(*BLOCK, "date").alias("key"))
    return mark_partners(ledger, [F.xxhash64(*BLOCK, "booking_date")], sought, "sought").where("sought").drop("sought")


def candidate_pairs(batch: DataFrame, ledger: DataFrame, with_fields: bool = False) -> DataFrame:
    """(delivery, stored entry) pairs with equal account, type and amount and
    stored booking date equal to the new booking or value date, each once.

    The ledger scan is bounded by the batch's date range, which reaches
    partition and row-group pruning of the stored table.
    """
    probe_cols = DELIVERY_KEY + BLOCK
    if with_fields:
        probe_cols = probe_cols + [c for c in MATCH_FIELDS if c not in probe_cols]
        batch = with_match_fields(batch)
    probes = batch.select(*probe_cols, F.explode(_probe_dates()).alias("probe_date"))
    stored_cols = ["entry_id"] + BLOCK + (MATCH_FIELDS if with_fields else ["booking_date"])
    old = with_match_fields(ledger) if with_fields else ledger
    lo, hi, lacking = _date_bounds(batch)
    if lo is None:
        old = old.limit(0)
    else:
        old = old.filter(F.col("booking_date").between(F.lit(lo), F.lit(hi)))
    old = old.select(*[F.col(c).alias("o_" + c) for c in dict.fromkeys(stored_cols)])
    # Plain equality leaves a ledger that is clustered by these columns where it lies.
    cond = [probes[c].eqNullSafe(old["o_" + c]) if lacking else probes[c] == old["o_" + c] for c in BLOCK]
    cond.append(probes["probe_date"] == old["o_booking_date"])
    pairs = probes.join(old, cond, "inner")
    if not with_fields:
        return pairs.select(*DELIVERY_KEY, F.col("o_entry_id").alias("entry_id"))
    renamed = [F.col(c).alias("n_" + c) for c in MATCH_FIELDS]
    return pairs.select(*DELIVERY_KEY, F.col("o_entry_id").alias("entry_id"), *renamed,
                        *[F.col("o_" + c) for c in MATCH_FIELDS])


def judged_pairs(batch: DataFrame, ledger: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every candidate pair with its rule code and duplicate flag."""
    pairs = candidate_pairs(batch, ledger, with_fields=True)
    ap = alias_pairs(aliases)
    pairs = pairs.join(ap, (pairs["n_bank_code"] == ap["bank_code"]) & (pairs["o_bank_code"] == ap["alias_code"]),
                       "left").withColumn("is_alias", F.col("alias_code").isNotNull())
    return pairs.select(
        *DELIVERY_KEY, "entry_id",
        rule_code().alias("rule_code"),
    ).withColumn("is_duplicate", F.col("rule_code").isin(*DUPLICATE_CODES))


def ledger_matches(batch: DataFrame, ledger: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per delivery that duplicates stored rows: the lowest matching id and
    the code of that pair."""
    dup = judged_pairs(batch, ledger, aliases).filter("is_duplicate")
    return dup.groupBy(*DELIVERY_KEY).agg(
        F.min_by(F.struct("entry_id", "rule_code"), F.col("entry_id")).alias("m")
    ).select(*DELIVERY_KEY, F.col("m.entry_id").alias("matched_id"), F.col("m.rule_code").alias("rule_code"))


def new_entries(batch: DataFrame, ledger: DataFrame, aliases: DataFrame) -> DataFrame:
    """Deliveries matching no stored entry; the batch is not compared with
    itself here."""
    known = stored(ledger_matches(batch, ledger, aliases).select(*DELIVERY_KEY))
    key = F.xxhash64(*DELIVERY_KEY)
    marked = mark_partners(batch, [key], known.select(key.alias("key")), "maybe_known")
    unclear = marked.where("maybe_known").join(known, DELIVERY_KEY, "left_anti")
    return marked.where("not maybe_known").unionByName(unclear).select(*batch.columns)


# In-batch deduplication --------------------------------------------------------

def settled(links: DataFrame) -> DataFrame:
    """Whether each row is kept (id, kept), given links from rows to earlier ones that they match (later, earlier).

    A row is kept unless it matches an earlier row that is kept. That is settled in rounds, for all rows at
    once: the first rows of all are kept, and what is known of them settles those that link to them. Where a row
    depends on a single other one, links to it are passed on to that other one, so a chain of rows is
    settled in as many rounds as its length has binary digits.
    """
    # A link asks whether the earlier row is kept; the later row is kept if all answers are as wanted.
    links = links.select("later", "earlier", F.lit(False).alias("wanted")).distinct()
    known = stored(links.select(F.col("earlier").alias("id")).distinct().join(links.select(F.col("later").alias("id")), "id", "left_anti")
                   .withColumn("kept", F.lit(True)))
    found = [known]
    while not links.isEmpty():
        asked = stored(links.join(known.withColumnRenamed("id", "earlier"), "earlier", "left"))
        answer = F.col("kept") == F.col("wanted")
        state = asked.groupBy("later").agg(F.bool_or(~answer).alias("dropped"), F.bool_and(F.coalesce(answer, F.lit(False))).alias("all"))
        known = stored(state.where("dropped or all").select(F.col("later").alias("id"), F.col("all").alias("kept")))
        found.append(known)
        links = asked.where("kept is null").join(known.select(F.col("id").alias("later")), "later", "left_anti").drop("kept")
        single = links.groupBy(F.col("later").alias("earlier")).agg(
            F.count(F.lit(1)).alias("n"), F.first("earlier").alias("next"), F.first("wanted").alias("next_wanted")).where("n = 1").drop("n")
        passed_on = links.join(single, "earlier", "left")
        links = stored(passed_on.select("later", F.coalesce("next", "earlier").alias("earlier"), F.when(F.col("next").isNull(), F.col("wanted")).otherwise(
            F.col("wanted") == F.col("next_wanted")).alias("wanted")).distinct())
    return reduce(DataFrame.unionByName, found)


def earlier_matches(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Pairs of a row and an earlier one of the batch that it duplicates: later, earlier (ids) and rule_code.

    A row finds earlier ones on its booking date and its value date."""
    new_columns = [F.col(c).alias("n_" + c) for c in [*BLOCK, *MATCH_FIELDS]]
    dates = F.array_distinct(F.array(F.col("booking_date"), F.coalesce("value_date", "booking_date")))
    new = rows.select(F.col("id").alias("later"), *new_columns, F.explode(dates).alias("on"))
    old = rows.select(F.col("id").alias("earlier"), *[F.col(c).alias("o_" + c) for c in [*BLOCK, *MATCH_FIELDS]])
    same_block = [F.col("n_" + c).eqNullSafe(F.col("o_" + c)) for c in BLOCK]
    pairs = new.join(old, [*same_block, F.col("on").eqNullSafe(F.col("o_booking_date")), F.col("earlier") < F.col("later")])
    merged = alias_pairs(aliases).select(F.col("bank_code").alias("n_bank_code"), F.col("alias_code").alias("o_bank_code"), F.lit(True).alias("alias"))
    pairs = pairs.join(merged, ["n_bank_code", "o_bank_code"], "left").withColumn("is_alias", F.col("alias").isNotNull())
    return pairs.select("later", "earlier", rule_code().alias("rule_code")).where(F.col("rule_code").isin(*DUPLICATE_CODES))


def batch_fold(batch: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per delivery: kept or not under the in-batch rule, and for dropped rows
    the earliest kept row it matches with that pair's code.

    1. Rows equal in every compared field and both dates are one class: a
       later member always matches the first (and is blocked by whatever
       blocks the first), so only first members are compared. However many copies a
       booking has, they make no pairs.
    2. A join finds the earlier rows that each row duplicates (``earlier_matches``).
    3. Which of them are kept is settled in rounds (``settled``).
    """
    fields = dict.fromkeys([*BLOCK, *MATCH_FIELDS, "value_date"])
    rows = with_match_fields(batch).select(arrival_struct().alias("id"), *fields)
    rows = stored(rows.withColumn("same", F.md5(F.to_json(F.struct(*fields)))))
    firsts = stored(rows.groupBy("same").agg(F.min("id").alias("first")))
    reps = rows.join(firsts.select(F.col("first").alias("id")), "id", "left_semi").drop("same")
    pairs = stored(earlier_matches(reps, aliases))
    status = settled(pairs).withColumnRenamed("id", "first")
    kept_pairs = pairs.join(status.where("kept").select(F.col("first").alias("earlier")), "earlier", "left_semi")
    match = kept_pairs.groupBy(F.col("later").alias("first")).agg(F.min(F.struct("earlier", "rule_code")).alias("match"))

    # A copy is matched to its first member when that was kept, else to what the first member matched.
    judged = rows.join(firsts, "same").join(match, "first", "left")
    blocked, copy = F.col("match").isNotNull(), F.col("id") != F.col("first")
    of = F.when(blocked, F.col("match.earlier")).when(copy, F.col("first"))
    return judged.select(
        "id.source_file", "id.source_pos", (~blocked & ~copy).alias("kept"), of["source_file"].alias("matched_source_file"),
        of["source_pos"].alias("matched_source_pos"), F.when(blocked, F.col("match.rule_code")).when(copy, 900).otherwise(0).alias("rule_code"))


def dedupe_batch(batch: DataFrame, aliases: DataFrame) -> DataFrame:
    """Deliveries kept by the in-batch rule, in the batch's own columns.

    A delivery that shares its account, type, amount and dates with no other is kept without a comparison."""
    dates = [F.col("booking_date"), F.coalesce("value_date", "booking_date")]
    hashes = [F.xxhash64(*BLOCK, date) for date in dates]
    seen = batch.select(F.explode(F.array_distinct(F.array(*hashes))).alias("key"))
    marked = mark_partners(batch, hashes, repeated_keys(seen), "contested")
    contested = marked.where("contested").select(*batch.columns)
    kept = batch_fold(contested, aliases).filter("kept").select(*DELIVERY_KEY)
    alone = marked.where("not contested").select(*batch.columns).dropna(subset=DELIVERY_KEY)
    return alone.unionByName(contested.join(kept, DELIVERY_KEY, "left_semi"))


def surviving_entries(batch: DataFrame, ledger: DataFrame, aliases: DataFrame) -> DataFrame:
    """What an import appends: no stored match, then the in-batch rule."""
    fresh = stored(new_entries(batch, ledger, aliases))
    return dedupe_batch(fresh, aliases)


def import_audit(batch: DataFrame, ledger: DataFrame, aliases: DataFrame, dry_run: bool = False) -> DataFrame:
    """One verdict per delivery: ignored for a stored match (lowest id and its
    code), ignored for an earlier kept row of the batch (unless a dry run), or
    accepted with code 0."""
    known = stored(ledger_matches(batch, ledger, aliases))
    keys = batch.select(*DELIVERY_KEY)
    audit = keys.join(known, DELIVERY_KEY, "left")
    if dry_run:
        return audit.select(
            *DELIVERY_KEY,
            F.when(F.col("matched_id").isNotNull(), F.lit("ignored")).otherwise(F.lit("accepted")).alias("verdict"),
            F.coalesce(F.col("rule_code"), F.lit(0)).cast("int").alias("rule_code"),
            F.col("matched_id").cast("bigint").alias("matched_id"),
        )
    fresh = batch.join(known.select(*DELIVERY_KEY), DELIVERY_KEY, "left_anti")
    fold = batch_fold(fresh, aliases).select(
        *DELIVERY_KEY, F.col("kept"), "matched_source_file", "matched_source_pos",
        F.col("rule_code").alias("batch_code"))
    audit = audit.join(fold, DELIVERY_KEY, "left")
    ignored = F.col("matched_id").isNotNull() | (F.col("kept") == F.lit(False))
    return audit.select(
        *DELIVERY_KEY,
        F.when(ignored, F.lit("ignored")).otherwise(F.lit("accepted")).alias("verdict"),
        F.when(F.col("matched_id").isNotNull(), F.col("rule_code")).when(
            F.col("kept") == F.lit(False), F.col("batch_code")).otherwise(F.lit(0)).cast("int").alias("rule_code"),
        F.col("matched_id").cast("bigint").alias("matched_id"),
        F.when(F.col("matched_id").isNull(), F.col("matched_source_file")).alias("matched_source_file"),
        F.when(F.col("matched_id").isNull(), F.col("matched_source_pos")).cast("bigint").alias("matched_source_pos"),
    )


def possible_double_payments(batch: DataFrame) -> DataFrame:
    """Bookings delivered at two or more positions of one file with every
    imported field equal; the import keeps only one of them."""
    from ledgerflow.schema import IMPORTED_COLUMNS

    b = batch.filter(F.col("entry_type") == "B")
    return b.groupBy("source_file", *IMPORTED_COLUMNS).agg(
        F.min("source_pos").alias("first_pos"), F.count(F.lit(1)).alias("copies")
    ).filter(F.col("copies") >= 2).select(
        "source_file", "account_no", "bank_code", "booking_date", "amount", "party_name1", "first_pos", "copies")


# DuckDB statements in the plain form (correlated alias lookup, CASE chain),
# for checking the joins above.
_PAIRS_SQL = f"""
WITH {DELIVERIES_SQL},
stored AS (
  SELECT *, replace(coalesce(array_to_string(list_transform(purpose, lambda x: regexp_replace(x, '^SVWZ\\+', '')),
                                             ''), ''), ' ', '') AS pkey
  FROM ledger_entries
),
pairs AS (
  SELECT d.source_file, d.source_pos, s.entry_id,
    CASE
      WHEN d.bank_code IS DISTINCT FROM s.bank_code AND NOT EXISTS (
        SELECT 1 FROM bank_aliases a WHERE (a.bank_code = d.bank_code AND a.alias_code = s.bank_code)
                                        OR (a.alias_code = d.bank_code AND a.bank_code = s.bank_code)) THEN -20
      WHEN EXISTS (
        SELECT 1 FROM bank_aliases a WHERE (a.bank_code = d.bank_code AND a.alias_code = s.bank_code)
                                        OR (a.alias_code = d.bank_code AND a.bank_code = s.bank_code))
           AND d.booking_date = s.booking_date THEN 21
      WHEN d.booking_text <> s.booking_text THEN -152
      WHEN d.party_name1 <> s.party_name1 THEN -112
      WHEN d.party_account <> s.party_account THEN -132
      WHEN d.party_bank <> s.party_bank THEN -142
      WHEN NOT (starts_with(d.pkey, s.pkey) OR starts_with(s.pkey, d.pkey)) THEN -900
      ELSE 900 END AS rule_code
  FROM deliveries d JOIN stored s
    ON s.account_no = d.account_no AND s.entry_type = d.entry_type AND s.amount = d.amount
   AND (s.booking_date = d.booking_date OR s.booking_date = d.value_date)
)"""

DUPLICATE_CANDIDATES_SQL = _PAIRS_SQL + "\nSELECT source_file, source_pos, entry_id FROM pairs"

MATCH_VERDICTS_SQL = _PAIRS_SQL + """
SELECT source_file, source_pos, entry_id, CAST(rule_code AS INTEGER) AS rule_code,
       rule_code IN (21, 900) AS is_duplicate
FROM pairs"""

DRY_RUN_AUDIT_SQL = _PAIRS_SQL + """
, best AS (
  SELECT source_file, source_pos, min(entry_id) AS matched_id,
         arg_min(rule_code, entry_id) AS rule_code
  FROM pairs WHERE rule_code IN (21, 900) GROUP BY ALL
)
SELECT d.source_file, d.source_pos,
       CASE WHEN b.matched_id IS NULL THEN 'accepted' ELSE 'ignored' END AS verdict,
       CAST(coalesce(b.rule_code, 0) AS INTEGER) AS rule_code, b.matched_id
FROM deliveries d LEFT JOIN best b USING (source_file, source_pos)"""

NEW_ENTRIES_SQL = _PAIRS_SQL + """
SELECT source_file, source_pos, arrived_at, account_no, bank_code, entry_type, booking_date, value_date, currency,
       amount, booking_key, reference, txn_code, party_name1, party_name2, party_account, party_bank,
       booking_text, journal_no, purpose
FROM deliveries d
WHERE NOT EXISTS (SELECT 1 FROM pairs p WHERE p.source_file = d.source_file AND p.source_pos = d.source_pos
                  AND p.rule_code IN (21, 900))"""

POSSIBLE_DOUBLE_PAYMENTS_SQL = f"""
WITH {DELIVERIES_SQL}
SELECT source_file, account_no, bank_code, booking_date, amount, party_name1, min(source_pos) AS first_pos,
       count(*) AS copies
FROM deliveries WHERE entry_type = 'B'
GROUP BY source_file, account_no, bank_code, entry_type, booking_date, value_date, currency, amount, booking_key,
         reference, txn_code, party_name1, party_name2, party_account, party_bank, booking_text, journal_no, purpose
HAVING count(*) >= 2"""
