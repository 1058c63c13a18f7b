"""Transfers between own accounts, one after the other; every row here and in the tables counts."""

import datetime as dt
import random
from collections import defaultdict

from ledgerflow import jobs
from ledgerflow.operators import transfers
from support import canon, data_root, duck_rows, ledger_frame, spark_rows


def choose(rows):
    """Outgoing rows choose in order and take the first free fitting row."""
    bare = lambda a: (a or "").replace(" ", "").lstrip("0") or None
    rows = sorted((r for r in rows if r["entry_type"] == "B"), key=lambda r: (r["booking_date"], r["entry_id"]))
    own = {bare(r["account_no"]) for r in rows} - {None}
    free = defaultdict(list)
    for r in rows:
        free[bare(r["party_account"]), bare(r["account_no"]), r["currency"], r["amount"]].append(r)
    out = {}
    for r in rows:
        sender, receiver = bare(r["account_no"]), bare(r["party_account"])
        if r["amount"] < 0 and receiver in own and receiver != sender:
            fits = [i for i in free[sender, receiver, r["currency"], -r["amount"]] if 0 <= (i["booking_date"] - r["booking_date"]).days <= 5] if sender else []
            if fits:
                free[sender, receiver, r["currency"], -r["amount"]].remove(fits[0])
            out[r["entry_id"]] = (r["account_no"], r["party_account"], canon(-r["amount"]), r["booking_date"],
                                  fits[0]["entry_id"] if fits else None, fits[0]["booking_date"] if fits else None)
    return out


def got(frame):
    rows = frame.collect()
    assert len({r.out_entry_id for r in rows}) == len(rows)
    return {r.out_entry_id: (r.from_account, r.to_account, canon(r.amount), r.out_date, r.in_entry_id, r.in_date) for r in rows}


def test_transfers_of_the_branch_ledger(spark):
    root = data_root("sf0.01")
    want = choose([r.asDict() for r in jobs._branch(spark, root).collect()])
    assert got(jobs.internal_transfers(spark, root)) == want
    assert {v[4] is None for v in want.values()} == {True, False}
    assert spark_rows(jobs.internal_transfers(spark, root).select(*transfers.OUTGOING)) == duck_rows(root, transfers.OUTGOING_TRANSFERS_SQL)


def test_busy_route_and_odd_accounts(spark):
    rng = random.Random(1)  # rows made up for this test
    accounts = ["0000000001", "1", " 2", "02", "3", None, "", "0", "x"]
    rows = [dict(entry_id=i, entry_type=rng.choice("BBBBE"), currency="EUR", amount=rng.choice([-5, 5, -5, 5, -7, 7, 0]), account_no=rng.choice(accounts[:5]),
                 party_account=rng.choice(accounts), booking_date=str(dt.date(2024, 1, 1) + dt.timedelta(rng.choice([0, 40]) + rng.randrange(25)))) for i in range(900)]
    frame = ledger_frame(spark, rows)
    assert got(transfers.internal_transfers(frame)) == choose([r.asDict() for r in frame.collect()])
    assert transfers.internal_transfers(frame.limit(0)).count() == 0
