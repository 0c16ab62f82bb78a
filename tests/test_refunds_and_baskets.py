"""Cancellations traced to sales, and products bought together, against plain loops."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from salesflow import jobs
from salesflow.operators import baskets, refunds
from salesflow.schemas import WAREHOUSE
from tests.compare import duckdb_for


def plain_matches(invoices, items, cancels):
    """Every cancellation looks through all sales of its customer and code."""
    late = dt.datetime.max
    headers = {}
    for number, at, customer, *_ in invoices:
        rank = (at is None, at or late, customer is None, customer or 0)
        headers[number] = min(headers.get(number, rank), rank)
    left = defaultdict(int)
    for number, code, quantity, *_ in items:
        left[number, code] += quantity or 0
    returned = defaultdict(lambda: [None, 0, 0])
    for number, at, customer, code, quantity, _, total in cancels:
        entry = returned[number, customer, code]
        entry[0] = min(filter(None, [entry[0], at]), default=None)
        entry[1] -= quantity or 0
        entry[2] += total or 0
    out = []
    for (number, customer, code), (at, units, amount) in sorted(returned.items(), key=lambda x: (x[1][0] or late, x[0][0])):
        todo = units
        if None not in (customer, code, at) and units > 0:
            sales = [(sold_at, invoice) for invoice, (undated, sold_at, unknown, who) in headers.items()
                     if not undated and not unknown and who == customer and sold_at <= at and left.get((invoice, code), 0) > 0]
            for sold_at, invoice in sorted(sales, reverse=True):
                if back := min(todo, left[invoice, code]):
                    out.append((number, customer, code, invoice, sold_at, back, float(amount) * back / units))
                    left[invoice, code] -= back
                    todo -= back
        if todo or units <= 0:
            out.append((number, customer, code, None, None, todo, float(amount) * (todo / units if units > 0 else 1)))
    return out


def assert_same(got, want):
    def order(rows):
        return sorted(rows, key=lambda r: repr(r[:6]))
    got, want = order(map(tuple, got)), order(want)
    assert [r[:6] for r in got] == [r[:6] for r in want]
    assert all(math.isclose(a[6], b[6], abs_tol=1e-9) for a, b in zip(got, want))


def test_cancellations_use_up_the_latest_sales_first(spark):
    rng = random.Random(3)

    def time(days):
        return dt.datetime(2024, 1, 1) + dt.timedelta(days=rng.randrange(days), hours=rng.randrange(2))
    invoices = [(f"{i:08d}", rng.choice([time(30), None]) if i % 9 == 0 else time(30), rng.choice([1, 2, 3, None]), "UK") for i in range(400)]
    invoices += [(i, at and at + dt.timedelta(days=1), 2, c) for i, at, _, c in invoices[:40]]  # headers stored twice
    items = [(rng.choice(invoices)[0], rng.choice(["A", "a", "B", None]), rng.choice([1, 2, 5, 9, -2, 0, None]), None, None) for _ in range(900)]
    cancels = [(f"C{rng.randrange(150):04d}", rng.choice([time(40), time(40), None]), rng.choice([1, 2, 3, None]),
                rng.choice(["A", "B", "B", None]), rng.choice([-1, -3, -8, -40, 2, None]), None, rng.choice([Decimal("-9.99"), None]))
               for _ in range(300)]
    tables = [spark.createDataFrame(rows, WAREHOUSE[name]) for name, rows in
              [("wh_invoices", invoices), ("wh_invoice_lines", items), ("wh_cancel_lines", cancels)]]
    assert_same(refunds.match_cancellations(*tables).collect(), plain_matches(invoices, items, cancels))


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_stored_cancellations_are_matched(spark, request, table):
    folder = request.getfixturevalue(table)
    con = duckdb_for(folder)
    stored = [con.execute(f"SELECT * FROM {name}").fetchall() for name in ("wh_invoices", "wh_invoice_lines", "wh_cancel_lines")]
    assert_same(jobs.match_cancellations(spark, folder).collect(), plain_matches(*stored))


def test_pairs_at_exactly_the_least_share_count(spark):
    # 700 baskets: 7 hold A and B, 6 hold A and C; every line is stored twice, fees and unknown codes don't count.
    held = [["A"]] * 687 + [["B", "A", "FEE", "?"]] * 7 + [["C", "A", None]] * 6 + [["FEE"]] * 5
    lines = [(f"{i:08d}", code, 1, None, None) for i, codes in enumerate(held) for code in codes * 2]
    items = spark.createDataFrame(lines, WAREHOUSE["wh_invoice_lines"])
    products = spark.createDataFrame([("A", None, 1), ("B", None, 1), ("C", None, 1), ("FEE", None, 0)], WAREHOUSE["wh_products"])
    assert [tuple(r) for r in baskets.products_bought_together(items, products).collect()] == [
        ("A", "B", 7, pytest.approx(0.01), pytest.approx(0.01), 1.0, pytest.approx(1.0))]
    assert baskets.products_bought_together(items.limit(0), products).count() == 0


@pytest.mark.parametrize("table", ["sf01", "odd"])
def test_pairs_equal_reference_sql(spark, request, table):
    folder = request.getfixturevalue(table)
    want = duckdb_for(folder).execute(baskets.PRODUCTS_BOUGHT_TOGETHER_SQL).fetchall()
    got = [tuple(r) for r in jobs.products_bought_together(spark, folder).collect()]
    assert [r[:3] for r in sorted(got)] == [r[:3] for r in sorted(want)]
    assert all(a[3:] == pytest.approx(b[3:]) for a, b in zip(sorted(got), sorted(want)))
