"""Constraints passed on to children, price checks, and customers with equal values."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from salesflow import plans
from salesflow.operators import customers, integrity, prices
from salesflow.plans import constraints, stages
from salesflow.schemas import SALES_LINES, WAREHOUSE
from salesflow.sources.snapshots import SnapshotStore, new_version
from tests.test_reports import d, item


def test_refusals_pass_on_from_parents_to_children(spark, tmp_path):
    day = dt.datetime(2024, 1, 2)
    tables = {name: spark.createDataFrame(rows, stages.WAREHOUSE_TABLES[name]) for name, rows in {
        "customers": [(1,), (1,), (2,), (None,)], "products": [("A", None, 1), ("A", "MUG", 1), ("B", "CUP", 1)],
        "invoices": [("1", day, 1, "UK"), ("1", day - dt.timedelta(1), 2, "UK"), ("1", None, 9, "UK"), ("2", day, 9, "UK"), ("3", day, None, "UK")],
        "invoice_items": [item("1", "A", 1, "2"), item("1", "A", 1, "2"), item("2", "A", 1, "2"), item("3", "a", 1, "2"),
                          item("2", "A", 0, "2"), item("3", "B", -1, "2"), (None, None, None, None, None)]}.items()}
    store = SnapshotStore(spark, str(tmp_path))
    got = constraints.enforce(spark, tables, store, new_version(), "k")
    assert {tuple(r) for r in got.collect()} == {
        ("customers", "kept", 3), ("customers", "duplicate_key", 1), ("products", "kept", 2), ("products", "duplicate_key", 1),
        ("invoices", "kept", 2), ("invoices", "missing_parent", 2), ("invoices", "duplicate_key", 1),
        ("invoice_items", "kept", 3), ("invoice_items", "missing_parent", 2), ("invoice_items", "check_failed", 2)}
    kept = {name: store.read(name, schema) for name, schema in stages.WAREHOUSE_TABLES.items() if name in tables}
    assert {r["invoice_no"]: r["invoice_date"] for r in kept["invoices"].collect()} == {"1": day - dt.timedelta(1), "3": day}
    assert kept["products"].where("stock_code = 'A'").first()["description"] == "MUG"
    found = integrity.constraint_check(kept["products"], kept["customers"], kept["invoices"], kept["invoice_items"])
    assert found.where("violations > 0").count() == 0
    assert integrity.foreign_key_check(kept["invoices"], kept["invoice_items"], kept["customers"], kept["products"]).count() == 0


def test_usual_prices_stay_within_the_allowed_error(spark):
    rng = random.Random(9)
    paid = {"A": [rng.randrange(1, 90_000) for _ in range(40_000)], "B": [5] * 900 + [7] * 100, "C": [3]}
    items = spark.createDataFrame([("1", code, 1, d(cents) / 100, None) for code, all_ in paid.items() for cents in all_]
                                  + [("1", "C", 0, d(9), None), ("1", "C", 1, None, None)], WAREHOUSE["wh_invoice_lines"])
    for row in prices.usual_prices(items).collect():
        history = [d(c) / 100 for c in paid[row["stock_code"]]]
        assert row["history_lines"] == len(history)
        for share, name in ((0.25, "low_quartile"), (0.5, "median_price"), (0.75, "high_quartile")):
            assert sum(p < row[name] for p in history) <= (share + 0.01) * len(history)
            assert sum(p <= row[name] for p in history) >= (share - 0.01) * len(history)


def test_unusual_delivered_prices_are_counted_and_kept(spark, sf001):
    got = {r["stock_code"]: r for r in plans.check_delivered_prices(spark, sf001).collect()}
    sold = defaultdict(list)
    for r in plans.clean_sales_rows(spark, sf001).collect():
        sold[r["stock_code"]].append(r["unit_price"])
    assert set(got) == set(sold) - {None}
    stored = plans.stages.default_store(spark, "prices", sf001).current()["unusual_prices"]
    unusual = 0
    for code, r in got.items():
        paid = [p for p in sold[code] if p is not None]
        assert r["checked"] == len(paid)
        if r["history_lines"]:
            reach = d("1.5") * (r["high_quartile"] - r["low_quartile"])
            assert r["unusual"] == sum(not r["low_quartile"] - reach <= p <= r["high_quartile"] + reach for p in paid)
            unusual += r["unusual"]
        else:
            assert r["unusual"] is None and r["median_price"] is None
    assert spark.read.parquet(stored).count() == unusual
    assert set(SALES_LINES.names) < set(spark.read.parquet(stored).columns)


@pytest.mark.parametrize("count", [0, 1, 4, 57])
def test_equal_customers_get_equal_scores(spark, count):
    rng = random.Random(count)
    latest = dt.datetime(2024, 6, 30, 12)
    rows = [(i, rng.choice([1, 1, 1, 2, 5]), rng.choice([0.0, -2.5, 10.0, 99.99, None]),
             rng.choice([latest, latest - dt.timedelta(days=rng.randrange(9), hours=13), None])) for i in range(count)] + [(99, 0, 1.0, latest)]
    summary = spark.createDataFrame(rows, "customer_id long, orders long, net_revenue double, last_order timestamp_ntz")
    invoices = spark.createDataFrame([("1", latest, 1, "UK")], WAREHOUSE["wh_invoices"])
    got = customers.rfm_scores(summary, invoices).collect()
    days = {i: float("inf") if last is None else (latest - last).days for i, _, _, last in rows[:count]}

    def scores(value):
        return {i: 1 + 5 * sum(other < own for other in value.values()) // count for i, own in value.items()}
    want = [scores(v) for v in ({i: -n for i, n in days.items()}, {r[0]: r[1] for r in rows[:count]}, {r[0]: r[2] or 0.0 for r in rows[:count]})]
    assert {r["customer_id"]: tuple(r)[4:] for r in got} == {i: tuple(w[i] for w in want) for i in range(count)}
