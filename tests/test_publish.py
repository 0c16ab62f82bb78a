"""The warehouse and its reports opened by name, with plain SQL."""

from __future__ import annotations

from collections import Counter

import pytest

from salesflow import jobs, plans
from salesflow.plans.publish import DATABASE
from salesflow.plans.stages import REPORTS
from salesflow.schemas import WAREHOUSE
from salesflow.sources.tables import read_table

NAMES = dict(zip(("customers", "products", "invoices", "invoice_items", "cancellation_items"), WAREHOUSE))


@pytest.mark.parametrize("table", ["sf001", "odd", "sf001"])  # the last one replaces what the others published
def test_published_names_give_tables_and_reports(spark, request, table):
    folder, before = request.getfixturevalue(table), spark.catalog.currentDatabase()
    spark.createDataFrame([(1,)], "a long").createOrReplaceTempView("invoices")  # the caller's own, and not meant
    rows = {r["name"]: (r["kind"], r["rows"]) for r in plans.publish_warehouse(spark, folder).collect()}
    assert spark.catalog.currentDatabase() == before and spark.table("invoices").columns == ["a"]
    spark.catalog.dropTempView("invoices")
    other = spark.newSession()  # opens them by name alone
    for name, stored in NAMES.items():
        published, source = other.table(f"{DATABASE}.{name}"), read_table(spark, folder, stored)
        assert published.schema == source.schema
        assert Counter(published.collect()) == Counter(source.collect()) and rows.pop(name) == ("table", source.count())
    for name in REPORTS:
        want = getattr(jobs, name)(spark, folder).collect()
        assert other.sql(f"SELECT * FROM {DATABASE}.{name}").collect() == want
        assert rows.pop(name) == ("view", len(want))
    assert not rows
