"""Quality rules, warehouse modelling and integrity checks on hand-built lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesflow.operators import clean, integrity, quality
from tests.builders import feed, line


def clean_rows(spark, *rows):
    return clean.clean_sales(clean.route(clean.type_feed(clean.map_na_tokens(feed(spark, *rows)))))


def failures(df):
    return {r.rule_name: r.rows_failed for r in quality.quality_report(df).collect()}


def test_report_rule_order_and_status(spark):
    report = quality.quality_report(clean_rows(spark, line(), line(quantity=0, stock_code="X"))).collect()
    assert [r.rule_name for r in report][:4] == [
        "required_columns_not_null", "quantity_positive", "unit_price_positive", "invoice_no_eight_digits"]
    by_name = {r.rule_name: r for r in report}
    assert by_name["quantity_positive"].status == "FAIL"
    assert by_name["stock_code_looks_like_product"].status == "WARN"
    assert by_name["quantity_positive"].pass_rate == 50.0


def test_two_failures_in_many_rows_warn_with_rate_100(spark):
    rows = [line(stock_code=str(10000 + i)) for i in range(1000)] + [line(quantity=20000), line(quantity=20001)]
    r = {x.rule_name: x for x in quality.quality_report(clean_rows(spark, *rows)).collect()}
    assert (r["quantity_at_most_10000"].rows_failed, r["quantity_at_most_10000"].pass_rate,
            r["quantity_at_most_10000"].status) == (2, 99.8, "WARN")


def test_boundaries_pass_and_one_more_fails(spark):
    ok = clean_rows(spark, line(quantity=10000, unit_price=1000.0, invoice_date="2024-12-31 23:59:59"))
    f = failures(ok)
    assert f["quantity_at_most_10000"] == f["unit_price_at_most_1000"] == f["invoice_date_in_range"] == 0
    bad = clean_rows(spark, line(quantity=10001, unit_price=1000.0001, invoice_date="2025-01-01 00:00:00"))
    f = failures(bad)
    assert f["quantity_at_most_10000"] == f["unit_price_at_most_1000"] == f["invoice_date_in_range"] == 1


def test_null_price_fails_only_the_required_rule(spark):
    f = failures(clean_rows(spark, line(unit_price=None)))
    assert f["required_columns_not_null"] == 1
    assert f["unit_price_positive"] == 0 and f["line_total_consistent"] == 0


def test_line_total_tolerance_is_one_cent(spark):
    rows = clean_rows(spark, line())
    off1 = rows.withColumn("line_total", F.col("line_total") + F.lit(0.01).cast("decimal(18,2)"))
    off2 = rows.withColumn("line_total", F.col("line_total") + F.lit(0.02).cast("decimal(18,2)"))
    assert failures(off1)["line_total_consistent"] == 0
    assert failures(off2)["line_total_consistent"] == 1


def test_duplicate_rule_lists_surplus_copies(spark):
    rows = clean_rows(spark, line(), line(stock_code="10002"))
    tripled = rows.unionByName(rows).unionByName(rows.filter("stock_code = '10001'"))
    listed = quality.failing_rows(tripled, quality.rule_by_name("no_duplicate_rows")).collect()
    assert sorted(r.stock_code for r in listed) == ["10001", "10001", "10002"]
    assert failures(tripled)["no_duplicate_rows"] == 3


def test_gate_summary(spark):
    report = quality.quality_report(clean_rows(spark, line(), line(quantity=0, stock_code="10002")))
    g = quality.gate_summary(report).collect()[0]
    assert (g.passed + g.warned + g.failed, g.gate) == (12, "FAIL")


def test_report_by_file_counts_duplicates_within_a_file(spark):
    rows = [line(), line(), line(source_file="b.csv")]
    typed = clean.with_derived(clean.type_feed(clean.map_na_tokens(feed(spark, *rows))))
    r = {(x.source_file, x.rule_name): x for x in
         quality.quality_report_by(typed, "source_file", key_columns=quality.SALES_KEY).collect()}
    assert r[("pos_export_1.csv", "no_duplicate_rows")].rows_failed == 1
    assert r[("b.csv", "no_duplicate_rows")].rows_failed == 0
    assert len(r) == 24


def test_null_customer_counts_as_a_second_customer(spark):
    rows = clean_rows(spark, line(), line(stock_code="10002", customer_id=None))
    c = integrity.invoice_conflicts(rows).collect()
    assert [(r.invoice_no, r.customers, r.countries) for r in c] == [("10000001", 2, 1)]


@pytest.mark.parametrize("second, status", [("2024-01-10 10:00:00", "PASS"), ("2024-01-10 10:00:01", "FAIL")])
def test_time_gap_of_one_hour_passes(spark, second, status):
    rows = clean_rows(spark, line(), line(stock_code="10002", invoice_date=second))
    g = integrity.invoice_time_gaps(rows).collect()[0]
    assert (g.invoices_with_several_times, g.status) == (1, status)


def test_foreign_keys_and_constraints(spark):
    from salesflow.schemas import WAREHOUSE
    inv = spark.createDataFrame([("1", None, 5, "X"), ("1", None, 6, "X"), ("2", None, None, "Y")],
                                WAREHOUSE["wh_invoices"])
    items = spark.createDataFrame([("1", "A", 1, None, None), ("3", "B", 0, None, None),
                                   ("3", None, -1, None, None)], WAREHOUSE["wh_invoice_lines"])
    cust = spark.createDataFrame([(5,), (5,)], WAREHOUSE["wh_customers"])
    prod = spark.createDataFrame([("A", "a", 1)], WAREHOUSE["wh_products"])
    fk = {(r.relation, r.missing_key, r.rows) for r in integrity.foreign_key_check(inv, items, cust, prod).collect()}
    assert fk == {("invoices.customer_id->customers", "6", 1), ("invoice_items.invoice_no->invoices", "3", 2),
                  ("invoice_items.stock_code->products", "B", 1)}
    cc = {r.constraint_name: r.violations for r in integrity.constraint_check(prod, cust, inv, items).collect()}
    assert cc == {"products.stock_code unique": 0, "customers.customer_id unique": 1,
                  "invoices.invoice_no unique": 1, "products.is_product not null": 0,
                  "invoice_items.quantity positive": 2, "invoice_items.unit_price positive": 0}


@pytest.fixture(params=["-1", "10m"])
def broadcast_limit(spark, request):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield
    spark.conf.set(name, before)


def test_duplicates_are_exact_with_and_without_broadcast(spark, broadcast_limit):
    rows = clean_rows(spark, line(), line(stock_code="10002"), line(stock_code="10003", customer_id=None))
    doubled = rows.unionByName(rows.filter("stock_code <> '10003'")).unionByName(rows.filter("stock_code = '10001'"))
    assert failures(doubled)["no_duplicate_rows"] == 3
    typed = doubled.withColumn("month", F.lit(None).cast("string"))
    by = {r.rule_name: r.rows_failed for r in
          quality.quality_report_by(typed, "month", key_columns=quality.SALES_KEY).collect()}
    assert by["no_duplicate_rows"] == 3
