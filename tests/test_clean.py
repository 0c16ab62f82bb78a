"""Typing, deduplication, routing and reconciliation on hand-built lines."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from salesflow.operators import clean, profile, quality
from tests.builders import feed, line


def routed(spark, *rows):
    typed = clean.type_feed(clean.map_na_tokens(feed(spark, *rows)))
    return clean.route(typed)


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_base_line_is_clean_with_exact_total_and_month(spark):
    r = one(routed(spark, line()))
    assert r.route == "clean"
    assert r.line_total == Decimal("3.00")
    assert r.invoice_month == "2024-01"
    assert r.has_customer is True


def test_na_tokens_become_null_but_blanks_and_padding_stay(spark):
    raw = clean.map_na_tokens(feed(spark, line(description="NA", country=" NA"), line(description="  ")))
    got = {(r.description, r.country) for r in raw.collect()}
    assert got == {(None, " NA"), ("  ", "France")}


def test_stripping_removes_unicode_whitespace_only_at_the_edges(spark):
    typed = clean.type_feed(clean.map_na_tokens(feed(spark, line(
        invoice_no=" 10000001\t", description="　RED  MUG "))))
    r = one(typed)
    assert (r.invoice_no, r.description) == ("10000001", "RED  MUG")


def test_both_date_layouts_parse_to_local_time(spark):
    typed = clean.type_feed(clean.map_na_tokens(feed(spark, line(invoice_date="12/1/2010 8:26"),
                                                     line(invoice_date="2010-12-01 08:26:00"))))
    dates = {r.invoice_date for r in typed.collect()}
    assert len(dates) == 1 and str(dates.pop()) == "2010-12-01 08:26:00"


def test_unparseable_date_fails_the_job(spark):
    with pytest.raises(PySparkException):
        clean.type_feed(clean.map_na_tokens(feed(spark, line(invoice_date="junk")))).collect()


def test_fractional_customer_fails_the_job(spark):
    with pytest.raises(PySparkException):
        clean.type_feed(clean.map_na_tokens(feed(spark, line(customer_id=12001.5)))).collect()


def test_tab_copy_is_a_duplicate_after_typing_but_not_before(spark):
    rows = [line(), line(description="\tMUG")]
    assert one(profile.profile_duplicates(clean.map_na_tokens(feed(spark, *rows)))).duplicate_rows == 0
    r = one(routed(spark, *rows))
    assert r.copies == 2


def test_identical_anonymous_rows_keep_one_copy(spark):
    r = one(routed(spark, line(customer_id=None), line(customer_id=None)))
    assert (r.copies, r.has_customer, r.route) == (2, False, "clean")


@pytest.mark.parametrize("changes, expected", [
    (dict(invoice_no="C10000001", description=None, unit_price=0.0), ("cancellation", None)),
    (dict(invoice_no="c10000001"), ("rejected", "invalid_invoice_format")),
    (dict(invoice_no="1000000"), ("rejected", "invalid_invoice_format")),
    (dict(invoice_no=None), ("rejected", "invalid_invoice_format")),
    (dict(invoice_no="１００００００１"), ("rejected", "invalid_invoice_format")),
    (dict(invoice_no="A10000001", description=None, unit_price=0.0, quantity=-1),
     ("rejected", "missing_description")),
    (dict(description="   "), ("rejected", "missing_description")),
    (dict(unit_price=0.0, quantity=-1), ("rejected", "price_zero_or_negative")),
    (dict(quantity=-1), ("rejected", "negative_quantity_not_cancellation")),
    (dict(quantity=0), ("clean", None)),
    (dict(unit_price=None), ("clean", None)),
    (dict(quantity=None), ("clean", None)),
])
def test_routing_and_first_reject_reason(spark, changes, expected):
    r = one(routed(spark, line(**changes)))
    assert (r.route, r.reject_reason) == expected


@pytest.mark.parametrize("price, total", [(0.125, "0.12"), (0.375, "0.38"), (0.135, "0.14")])
def test_line_total_rounds_half_to_even(spark, price, total):
    assert one(routed(spark, line(quantity=1, unit_price=price))).line_total == Decimal(total)


def test_route_counts_reconcile_and_count_duplicates(spark):
    rows = [line(), line(), line(invoice_no="C10000002"), line(quantity=-5), line(stock_code="10002")]
    typed = clean.type_feed(clean.map_na_tokens(feed(spark, *rows)))
    counts = {r.route: r.rows for r in clean.route_counts(typed, clean.route(typed)).collect()}
    assert counts == {"raw": 5, "duplicate": 1, "cancellation": 1, "rejected": 1, "clean": 2}


def test_route_counts_fail_when_input_count_differs(spark):
    rows = [line(), line(stock_code="10002")]
    typed = clean.type_feed(clean.map_na_tokens(feed(spark, *rows)))
    fewer = typed.limit(1)
    with pytest.raises(PySparkException):
        clean.route_counts(fewer, clean.route(typed)).collect()


def test_empty_feed_gives_zero_routes_and_passing_rules(spark):
    typed = clean.type_feed(clean.map_na_tokens(feed(spark)))
    counts = {r.route: r.rows for r in clean.route_counts(typed, clean.route(typed)).collect()}
    assert set(counts.values()) == {0}
    report = quality.quality_report(clean.clean_sales(clean.route(typed))).collect()
    assert len(report) == 12
    assert all(r.status == "PASS" and r.pass_rate is None and r.rows_failed == 0 for r in report)


def test_cleaning_twice_removes_nothing(spark):
    rows = [line(), line(), line(quantity=0), line(invoice_no="C1"), line(description=None)]
    clean_rows = clean.clean_sales(routed(spark, *rows))
    counts = {r.route: r.rows for r in clean.recleaned_route_counts(clean_rows).collect()}
    assert counts == {"raw": 2, "duplicate": 0, "cancellation": 0, "rejected": 0, "clean": 2}


def test_reject_reason_counts_order(spark):
    rows = [line(quantity=-1), line(quantity=-2), line(unit_price=0.0), line(description=None),
            line(description=None, stock_code="2")]
    counts = clean.reject_reason_counts(clean.rejected(routed(spark, *rows))).collect()
    assert [(r.reject_reason, r.rows) for r in counts] == [
        ("missing_description", 2), ("negative_quantity_not_cancellation", 2), ("price_zero_or_negative", 1)]


def test_typing_plan_has_no_python(spark):
    typed = clean.type_feed(clean.map_na_tokens(feed(spark, line())))
    plan = typed._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
