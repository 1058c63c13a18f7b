"""Import jobs against a brute-force sequential model of the import
rule: read deliveries one by one in arrival order, look up candidates,
compare, and insert before the next lookup."""

from collections import defaultdict

import pytest

from ledgerflow import jobs
from ledgerflow.functions.columns import purpose_key
from support import data_root

TEXTS = [("booking_text", -152), ("party_name1", -112), ("party_account", -132), ("party_bank", -142)]


def verdict(new, old, aliases):
    if new["bank_code"] != old["bank_code"] and (new["bank_code"], old["bank_code"]) not in aliases:
        return -20
    if (new["bank_code"], old["bank_code"]) in aliases and new["booking_date"] == old["booking_date"]:
        return 21
    for name, code in TEXTS:
        if new[name] is not None and old[name] is not None and new[name] != old[name]:
            return code
    a, b = new["pkey"], old["pkey"]
    return 900 if a.startswith(b) or b.startswith(a) else -900


def candidates(row, pool):
    dates = {row["booking_date"]}
    if row["value_date"] is not None:
        dates.add(row["value_date"])
    out = []
    for d in dates:
        out.extend(pool.get((row["account_no"], row["entry_type"], row["amount"], d), []))
    return out


def sequential(spark, root, batch):
    """Verdicts and judged pairs of reading a batch row by row."""
    rows = [r.asDict() for r in batch.withColumn("pkey", purpose_key("purpose")).orderBy("arrived_at", "source_file", "source_pos").collect()]
    ledger = [r.asDict() for r in jobs._ledger(spark, root).withColumn("pkey", purpose_key("purpose")).collect()]
    aliases = set()
    for r in jobs._aliases(spark, root).collect():
        aliases |= {(r[0], r[1]), (r[1], r[0])}
    stored = defaultdict(list)
    for row in ledger:
        stored[(row["account_no"], row["entry_type"], row["amount"], row["booking_date"])].append(row)
    audit, pairs, kept = {}, {}, defaultdict(list)
    for r in rows:
        key = (r["source_file"], r["source_pos"])
        hits = []
        for old in candidates(r, stored):
            code = verdict(r, old, aliases)
            pairs[key + (old["entry_id"],)] = code
            if code in (21, 900):
                hits.append((old["entry_id"], code))
        if hits:
            audit[key] = ("ignored", min(hits)[1], min(hits)[0], None, None)
            continue
        earlier = sorted(candidates(r, kept), key=lambda k: (k["arrived_at"], k["source_file"], k["source_pos"]))
        match = next(((k, c) for k in earlier for c in [verdict(r, k, aliases)] if c in (21, 900)), None)
        if match:
            k, c = match
            audit[key] = ("ignored", c, None, k["source_file"], k["source_pos"])
        else:
            audit[key] = ("accepted", 0, None, None, None)
            kept[(r["account_no"], r["entry_type"], r["amount"], r["booking_date"])].append(r)
    return audit, pairs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def model(request, spark):
    root = data_root(request.param)
    return root, *sequential(spark, root, jobs._batch(spark, root))


def test_lookback_refresh(spark, model):
    root, _, _ = model
    recent = jobs._batch(spark, root).where("booking_date >= date'2026-04-01'")
    audit, _ = sequential(spark, root, recent)
    got = {(r.source_file, r.source_pos) for r in jobs.lookback_refresh(spark, root).collect()}
    assert got == {k for k, v in audit.items() if v[0] == "accepted"} and got


def test_match_verdicts(spark, model):
    root, _, pairs = model
    got = {(r.source_file, r.source_pos, r.entry_id): r.rule_code for r in jobs.match_verdicts(spark, root).collect()}
    assert got == pairs


def test_import_audit(spark, model):
    root, audit, _ = model
    got = {(r.source_file, r.source_pos): tuple(r[2:]) for r in jobs.import_audit(spark, root).collect()}
    assert got == audit


def test_append_new_entries(spark, model):
    root, audit, _ = model
    appended = jobs.append_new_entries(spark, root).collect()
    accepted = {k for k, v in audit.items() if v[0] == "accepted"}
    assert {(r.source_file, r.source_pos) for r in appended} == accepted
    max_id = jobs._ledger(spark, root).agg({"entry_id": "max"}).first()[0]
    ordered = sorted(appended, key=lambda r: r.entry_id)
    assert [r.entry_id for r in ordered] == list(range(max_id + 1, max_id + 1 + len(ordered)))
    assert all(r.corrected_date is None and r.category is None and r.splits is None for r in appended)


def test_new_entries_and_dry_run(spark, model):
    root, _, pairs = model
    dup = {k[:2] for k, c in pairs.items() if c in (21, 900)}
    fresh = {(r.source_file, r.source_pos) for r in jobs.new_entries(spark, root).collect()}
    dry = {(r.source_file, r.source_pos): r.verdict for r in jobs.dry_run_audit(spark, root).collect()}
    assert fresh == {k for k, v in dry.items() if v == "accepted"}
    assert dup == {k for k, v in dry.items() if v == "ignored"}
