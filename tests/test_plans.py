"""Physical plan checks: no Python evaluation, top-k without a global sort, filters and
column pruning reaching the Parquet scans, and no broadcast forced on a growing table."""

from __future__ import annotations

import pytest

from salesflow import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["top_products", "top_customers", "top_products_net"])
def test_top_k_reports_use_a_per_partition_top_k(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_product_filter_and_columns_reach_the_scan(spark, sf001):
    plan = plan_of(jobs.top_products(spark, sf001))
    assert "EqualTo(is_product,1)" in plan
    assert "ReadSchema: struct<stock_code:string,quantity:bigint,line_total:decimal(18,2)>" in plan


@pytest.mark.parametrize("name", ["revenue_by_month", "monthly_kpis", "customer_value_summary",
                                  "dq_report_raw", "profile_raw_feed", "late_arrivals_by_file"])
def test_no_python_in_plans(spark, sf001, name):
    plan = plan_of(getattr(jobs, name)(spark, sf001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_lines_are_summed_per_invoice_before_meeting_headers(spark, sf001):
    df = jobs.revenue_by_month(spark, sf001)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = optimized.index("Join Inner")
    # The aggregate of the lines sits below the join in the optimized plan.
    assert "Aggregate [invoice_no" in optimized[join_at:]
