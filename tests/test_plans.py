"""Plan shape of the report jobs: pruned scans, no Python, no cartesian
product, no window over all rows of an account."""

import pytest

from ledgerflow import jobs
from support import data_root

REPORTS = [jobs.monthly_balance_report, jobs.running_balance, jobs.category_lines, jobs.category_month_totals,
           jobs.snapshot_reconciliation, jobs.account_digest, jobs.counterparty_totals]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_report_plans(spark, job):
    plan = plan_text(job(spark, data_root("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_balance_scan_reads_only_needed_columns(spark):
    df = jobs.monthly_balance_report(spark, data_root("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "purpose" not in plan and "splits" not in plan


def test_running_balance_windows_are_per_day(spark):
    plan = jobs.running_balance(spark, data_root("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    # Row-level windows partition by the day as well as the account.
    for line in plan.splitlines():
        if "Window [" in line and "sum(amount" in line:
            assert "booking_date" in line.split("], [")[1]
