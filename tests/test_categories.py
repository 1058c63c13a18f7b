"""Category lines: residual plus split lines, merged or not."""

from decimal import Decimal

from ledgerflow.operators import categories
from support import ledger_frame

BASE = dict(account_no="0000004711", bank_code="10000000", currency="EUR", entry_type="B",
            booking_date="2024-03-01")


def _ledger(spark):
    rows = [
        dict(entry_id=1, amount="-100.00", category="Home/Rent/Flat/A", splits=[("Food", Decimal("-30.00"))]),
        dict(entry_id=2, amount="-60.00", category="Car",
             splits=[("Food", Decimal("-20.00")), ("Food", Decimal("-20.00"))]),
        dict(entry_id=3, amount="-10.00", category=None,
             splits=[("Gift", Decimal("-10.00")), ("Misc", Decimal("0.00")), (None, None)]),
        dict(entry_id=4, amount="5.00", category="home/x ", splits=None, entry_type="E"),
    ]
    return ledger_frame(spark, [{**BASE, **r} for r in rows])


def _lines(df):
    return sorted((r.entry_id, str(r.amount), r.level3) for r in df.collect())


def test_merged_lines(spark):
    assert _lines(categories.category_lines(_ledger(spark))) == sorted([
        (1, "-70.00", "Home/Rent/Flat"), (1, "-30.00", "Food"),
        (2, "-20.00", "Car"), (2, "-20.00", "Food"),
        (3, "0.00", None), (3, "-10.00", "Gift"),
        (4, "5.00", "home/x "),
    ])


def test_unmerged_lines_add_up(spark):
    lines = categories.category_lines(_ledger(spark), distinct=False).collect()
    assert len([r for r in lines if r.entry_id == 2 and r.level1 == "Food"]) == 2
    totals = {}
    for r in lines:
        totals[r.entry_id] = totals.get(r.entry_id, Decimal(0)) + r.amount
    assert totals == {1: Decimal("-100"), 2: Decimal("-60"), 3: Decimal("-10"), 4: Decimal("5")}


def test_levels_repeat_short_paths(spark):
    got = {r.entry_id: (r.level1, r.level2, r.level3)
           for r in categories.category_lines(_ledger(spark)).collect() if r.entry_id == 1 and r.amount < -50}
    assert got[1] == ("Home", "Home/Rent", "Home/Rent/Flat")


def test_rollup_depths_sum_to_total(spark):
    rows = categories.category_rollup(_ledger(spark)).collect()
    by_depth = {}
    for r in rows:
        by_depth.setdefault(r.depth, Decimal(0))
        by_depth[r.depth] += r.total
    assert set(by_depth) == {0, 1, 2, 3}
    assert len(set(by_depth.values())) == 1
    assert by_depth[0] == Decimal("-170.00")
