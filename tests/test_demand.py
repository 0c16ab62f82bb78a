"""Weekly demand forecasts: their rows against a plain count, their error against a simple mean."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from salesflow import jobs
from salesflow.operators import demand
from salesflow.schemas import WAREHOUSE
from tests.test_reports import item

MONDAY = dt.date(2024, 1, 1)


def _forecast(spark, invoices, items, products):
    tables = [spark.createDataFrame(rows, WAREHOUSE[name]) for name, rows in
              (("wh_invoices", invoices), ("wh_invoice_lines", items), ("wh_products", products))]
    return {(r["stock_code"], r["week_start"]): r for r in demand.forecast_demand(demand.weekly_sales(*tables)).collect()}


def test_weeks_products_and_units(spark):
    def at(days: int) -> dt.datetime:
        return dt.datetime.combine(MONDAY, dt.time(23, 59)) + dt.timedelta(days=days)

    # The sale on day 48, a Sunday, fills week 6; that of day 49 begins a week that is not full.
    invoices = [("1", at(0), 1, "UK"), ("2", at(21), 1, "UK"), ("2", at(40), 1, "UK"), ("2", None, 1, "UK"), ("3", at(48), 1, "UK"),
                ("4", None, 1, "UK"), ("5", at(49), 1, "UK")]
    items = [item("1", "A", 6, "1"), item("1", "FEE", 6, "1"), item("1", "a", 1, "1"), item("2", "A", 2, "1"), item("2", "A", 3, "1"),
             item("2", "NEW", 9, "1"), item("2", "A", -4, "1"), item("3", "A", 7, "1"), item("4", "B", 5, "1"), item("5", "A", 1, "1"),
             item("6", "A", 50, "1"), ("1", None, None, None, None)]
    got = _forecast(spark, invoices, items, [("A", None, 1), ("NEW", None, 1), ("B", None, 1), ("FEE", None, 0)])
    weeks = [MONDAY + dt.timedelta(weeks=k) for k in range(3, 11)]
    assert set(got) == {("A", w) for w in weeks}
    assert [got["A", w]["units"] for w in weeks] == [5, 0, 0, 7, None, None, None, None]
    assert [got["A", w]["kind"] for w in weeks] == ["test"] * 4 + ["future"] * 4
    # Six units in three weeks, then 18 in seven.
    assert [got["A", w]["forecast"] for w in weeks] == pytest.approx([2.0] * 4 + [18 / 7] * 4)


def test_no_sales_or_none_before_the_tested_weeks(spark):
    assert _forecast(spark, [], [], []) == {}
    first = [("1", dt.datetime(2024, 1, 7), 1, "UK")]
    assert _forecast(spark, first, [item("1", "A", 6, "1")], [("A", None, 1)]) == {}


def test_season_of_the_year_before():
    sales = {MONDAY + dt.timedelta(weeks=k): 300 if 50 <= k % 52 < 56 else 100 for k in range(100)}
    assert demand.expected_sales(sales, MONDAY + dt.timedelta(weeks=100))[3] == pytest.approx((3 * 100 + 2 * 300) / 5)


def test_error_is_below_that_of_recent_means(spark, sf01):
    weekly: dict[str, Counter] = defaultdict(Counter)
    tables = [spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("wh_invoices", "wh_invoice_lines", "wh_products")]
    for r in demand.weekly_sales(*tables).collect():
        weekly[r["stock_code"]][r["week"]] += r["units"]
    tested = [r for r in jobs.forecast_product_demand(spark, sf01).collect() if r["kind"] == "test"]
    start = min(r["week_start"] for r in tested)
    error = recent = 0.0
    for r in tested:
        assert r["units"] == weekly[r["stock_code"]][r["week_start"]] and r["forecast"] >= 0
        mean = sum(weekly[r["stock_code"]][start - dt.timedelta(weeks=k)] for k in range(1, 5)) / 4
        error += (r["forecast"] - r["units"]) ** 2
        recent += (mean - r["units"]) ** 2
    assert error < 0.95 * recent
