"""Reports over small hand-built warehouse tables, including their row order."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesflow.operators import reports
from salesflow.schemas import WAREHOUSE


def tables(spark, invoices=(), items=(), cancels=(), products=()):
    return (spark.createDataFrame(list(invoices), WAREHOUSE["wh_invoices"]),
            spark.createDataFrame(list(items), WAREHOUSE["wh_invoice_lines"]),
            spark.createDataFrame(list(cancels), WAREHOUSE["wh_cancel_lines"]),
            spark.createDataFrame(list(products), WAREHOUSE["wh_products"]))


def d(x):
    return Decimal(str(x))


def ts(text):
    return dt.datetime.fromisoformat(text)


def item(inv, code, qty, price):
    return (inv, code, qty, d(price), (d(price) * qty).quantize(Decimal("0.01")))


def test_revenue_by_month_counts_duplicate_headers_twice_and_orders_months(spark):
    inv, items, _, _ = tables(spark, invoices=[
        ("1", ts("2024-01-31 23:59:00"), 7, "UK"), ("1", ts("2024-01-31 23:59:00"), 7, "UK"),
        ("2", ts("2023-12-01 10:00:00"), None, "FR"), ("9", ts("2024-02-01 00:00:00"), 8, "UK")],
        items=[item("1", "A", 1, "10.00"), item("2", "A", 3, "0.335"), item("4", "A", 1, "5")])
    rows = [tuple(r) for r in reports.revenue_by_month(inv, items).collect()]
    assert rows == [("2023-12", 1.0, 1, 1.0), ("2024-01", 20.0, 1, 20.0)]


def test_average_order_value_rounds_half_up(spark):
    inv, items, _, _ = tables(spark, invoices=[("1", ts("2024-01-01 00:00:00"), 1, "UK"),
                                               ("2", ts("2024-01-02 00:00:00"), 1, "UK")],
                              items=[item("1", "A", 1, "0.01"), item("2", "A", 1, "0.04")])
    assert reports.revenue_by_month(inv, items).collect()[0].avg_order_value == 0.03


def test_top_products_breaks_ties_by_code_and_skips_fees(spark):
    codes = [f"{20000 + i}" for i in range(11)]
    _, items, _, products = tables(
        spark, items=[item("1", c, 1, "5") for c in codes] + [item("1", "POST", 1, "100")],
        products=[(c, f"P{c}", 1) for c in codes] + [("POST", "POSTAGE", 0)])
    top = reports.top_products(items, products).collect()
    assert [r.stock_code for r in top] == codes[:10]


def test_cancellation_of_unsold_code_in_a_month_without_sales(spark):
    inv, items, cancels, products = tables(
        spark, invoices=[("1", ts("2024-01-05 10:00:00"), 1, "UK")], items=[item("1", "A", 1, "2")],
        cancels=[("C2", ts("2024-02-05 10:00:00"), 1, "D", -1, d("3"), d("-3.00")),
                 ("C3", None, None, "A", -1, d("2"), d("-2.00"))],
        products=[("A", "a", 1)])
    rate = {r.month: tuple(r)[1:] for r in reports.cancellation_rate(inv, cancels).collect()}
    assert rate == {None: (0, 1, 100.0), "2024-01": (1, 0, 0.0), "2024-02": (0, 1, 100.0)}
    net = [tuple(r) for r in reports.net_revenue_by_month(inv, items, cancels).collect()]
    assert net == [(None, 0.0, -2.0, -2.0), ("2024-01", 2.0, 0.0, 2.0), ("2024-02", 0.0, -3.0, -3.0)]
    assert [r.stock_code for r in reports.top_products_net(items, cancels, products).collect()] == ["A"]
    unmatched = [tuple(r) for r in reports.unmatched_cancellation_codes(cancels, products).collect()]
    assert unmatched == [("D", 1, -1, -3.0)]


def test_country_share_uses_all_lines_and_anonymous_country_has_no_customers(spark):
    inv, items, _, _ = tables(spark, invoices=[("1", ts("2024-01-01 00:00:00"), None, "X"),
                                               ("2", ts("2024-01-01 00:00:00"), 5, "Y")],
                              items=[item("1", "A", 1, "1"), item("2", "A", 1, "2"), item("3", "A", 1, "1")])
    rows = [tuple(r) for r in reports.revenue_by_country(inv, items).collect()]
    assert rows == [("Y", 2.0, 1, 50.0), ("X", 1.0, 0, 25.0)]


def test_monthly_kpis_agree_with_their_sources(spark):
    inv, items, cancels, _ = tables(
        spark, invoices=[("1", ts("2024-01-05 10:00:00"), 1, "UK"), ("2", ts("2024-03-01 10:00:00"), 2, "UK")],
        items=[item("1", "A", 2, "2.5")],
        cancels=[("C2", ts("2024-02-05 10:00:00"), 1, "A", -1, d("2.5"), d("-2.50"))])
    k = {r.month: r for r in reports.monthly_kpis(inv, items, cancels).collect()}
    assert (k["2024-01"].gross_revenue, k["2024-01"].invoices, k["2024-01"].avg_order_value) == (5.0, 1, 5.0)
    assert (k["2024-02"].cancellations, k["2024-02"].invoices, k["2024-02"].avg_order_value) == (-2.5, 0, None)
    assert (k["2024-03"].normal_invoices, k["2024-03"].gross_revenue) == (1, 0.0)


def test_customer_value_summary(spark):
    inv, items, cancels, _ = tables(
        spark, invoices=[("1", ts("2024-01-05 10:00:00"), 1, "UK"), ("2", ts("2024-03-01 10:00:00"), 1, "UK")],
        items=[item("1", "A", 2, "2.5")],
        cancels=[("C2", ts("2024-02-05 10:00:00"), 1, "A", -1, d("2.5"), d("-2.50")),
                 ("C3", ts("2024-02-05 10:00:00"), 9, "A", -1, d("1"), d("-1.00"))])
    s = {r.customer_id: tuple(r)[1:6] for r in reports.customer_value_summary(inv, items, cancels).collect()}
    assert s == {1: (5.0, -2.5, 2.5, 1, 1), 9: (0.0, -1.0, -1.0, 0, 1)}


def test_customer_cohorts_and_cancellation_rates(spark):
    inv, items, cancels, products = tables(
        spark, invoices=[("1", ts("2024-01-05 10:00:00"), 1, "UK"), ("2", ts("2024-03-01 10:00:00"), 1, "UK"),
                         ("3", ts("2024-03-02 10:00:00"), 2, "UK"), ("4", None, 3, "UK")],
        items=[item("1", "A", 4, "1"), item("2", "A", 1, "1"), item("3", "B", 2, "2"), item("4", "A", 1, "1")],
        cancels=[("C9", ts("2024-03-05 10:00:00"), 1, "A", -1, d("1"), d("-1.00")),
                 ("C8", ts("2024-03-05 10:00:00"), 1, "Z", -2, d("1"), d("-2.00"))],
        products=[("A", "a", 1), ("B", "b", 1), ("Z", "z", 1)])
    cohorts = [tuple(r) for r in reports.customer_cohorts(inv, items).collect()]
    assert cohorts == [("2024-01", "2024-01", 0, 1, 1, 4.0), ("2024-01", "2024-03", 2, 1, 1, 1.0),
                       ("2024-03", "2024-03", 0, 1, 1, 4.0)]
    rates = [tuple(r) for r in reports.product_cancellation_rates(items, cancels, products).collect()]
    assert rates == [("A", "a", 6, 1, 16.67, 6.0, -1.0), ("B", "b", 2, 0, 0.0, 4.0, 0.0),
                     ("Z", "z", 0, 2, None, 0.0, -2.0)]
