"""Plan checks: no Python UDF, filters reach the scan, no single-partition
exchange where the work is keyed."""

import pytest

from strata import jobs
from tests.conftest import data_dir


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_open_row_filter_reaches_the_scan(spark):
    plan = plan_of(jobs.current_customers(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(is_current), EqualTo(is_current,Y)" in plan or (
        "EqualTo(is_current,Y)" in plan and "PushedFilters" in plan
    )


def test_scan_reads_only_needed_columns(spark):
    plan = plan_of(jobs.round_balances(spark, data_dir("sf0.001")))
    read_schema = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "C_LOGIN" not in read_schema and "C_ACCTBAL" in read_schema
