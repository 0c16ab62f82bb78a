"""Stages, end-to-end refresh, restart after a stop, CSV reports and the warehouse merge,
on a small hand-built data folder."""

from __future__ import annotations

import csv
import os
import tempfile

import pytest

from salesflow.operators import clean
from salesflow.plans import refresh, stages
from salesflow.schemas import WAREHOUSE
from salesflow.sources.snapshots import SnapshotStore, new_version
from salesflow.sources.tables import read_feed, read_table
from tests.builders import feed, line, write_data_dir

# A made-up feed: two invoices, a repeat, a cancellation, a reject and an anonymous sale.
FEED = [
    line(), line(), line(stock_code="10002", quantity=3, unit_price=0.5),
    line(invoice_no="10000002", customer_id=None, country="United Kingdom", invoice_date="2/3/2024 14:05"),
    line(invoice_no="C10000002", quantity=-1, customer_id=None, country="United Kingdom",
         invoice_date="2024-02-10 10:00:00"),
    line(invoice_no="10000003", description=None),
]


@pytest.fixture()
def data_dir(spark):
    return write_data_dir(spark, tempfile.mkdtemp(prefix="data-") + "/d", FEED)


def store(spark):
    return SnapshotStore(spark, tempfile.mkdtemp(prefix="store-"))


def stage_rows(df):
    return [tuple(r) for r in df.collect()]


def tables_of(st: SnapshotStore):
    current = st.current()
    out = {}
    for name, schema in stages.WAREHOUSE_TABLES.items():
        out[name] = sorted(map(tuple, st.read(name, schema, current[name]).collect()), key=repr)
    return out


def test_refresh_runs_all_stages_and_writes_ordered_reports(spark, data_dir):
    st = store(spark)
    result = stage_rows(refresh.refresh(spark, read_feed(spark, data_dir), st, "k"))
    assert result == [("clean", "OK", 3), ("validate", "OK", 12), ("load", "OK", 3), ("report", "OK", 8)]
    for report in stages.REPORTS:
        assert os.path.basename(st.current()[report]) == f"{report}.csv" and os.path.isfile(st.current()[report])
    with open(st.current()["revenue_by_month"], newline="") as f:
        rows = list(csv.reader(f))
    assert rows == [["month", "revenue", "invoices", "avg_order_value"],
                    ["2024-01", "4.50", "1", "4.50"], ["2024-02", "3.00", "1", "3.00"]]


def test_failed_gate_keeps_the_previous_warehouse(spark, data_dir):
    st = store(spark)
    refresh.refresh(spark, read_feed(spark, data_dir), st, "k")
    before = tables_of(st)
    bad_dir = write_data_dir(spark, tempfile.mkdtemp(prefix="data-") + "/d",
                             FEED + [line(invoice_no="10000005", quantity=0)])
    result = stage_rows(refresh.refresh(spark, read_feed(spark, bad_dir), st, "k2"))
    assert result == [("clean", "OK", 4), ("validate", "FAILED", None), ("load", "SKIPPED", None),
                      ("report", "SKIPPED", None)]
    assert tables_of(st) == before


def test_every_copy_of_a_line_is_counted(spark, monkeypatch):
    monkeypatch.setattr(clean, "_COPIES_AT_ONCE", 3)
    st = store(spark)
    counts = stages.run_clean(spark, feed(spark, *[line()] * 10, *FEED), st, new_version(), "k").route_counts
    assert counts == {"raw": 16, "duplicate": 11, "cancellation": 1, "rejected": 1, "clean": 3}


def test_validation_returns_all_rows_and_is_not_done_after_a_failure(spark):
    folder = write_data_dir(spark, tempfile.mkdtemp(prefix="data-") + "/d", FEED + [line(invoice_no="10000005", quantity=0)])
    st = store(spark)
    stages.run_clean(spark, read_feed(spark, folder), st, new_version(), "k")
    rows = stages.run_validate(spark, st, new_version(), "k", gate=False)
    assert [r["rule_name"] for r in rows if r["status"] == "FAIL"] == ["quantity_positive"] and len(rows) == 12
    assert st.last_commit("validate", "k") is None
    verdict = spark.read.parquet(st.current()["quality_verdict"]).first()
    assert (verdict["passed"] + verdict["warned"] + verdict["failed"], verdict["failed"], verdict["gate"]) == (12, 1, "FAIL")


class Stop(Exception):
    pass


def test_resume_after_a_stop_equals_one_uninterrupted_run(spark, data_dir):
    whole = store(spark)
    refresh.refresh(spark, read_feed(spark, data_dir), whole, "k")

    stopped = store(spark)

    def stop_at_load(stage):
        if stage == "load":
            # Leave a half-written table behind, as a crash in the middle of a write would.
            sales = stopped.read("sales_clean", stages.STAGE_DATASETS["sales_clean"])
            stopped.write("customers", sales.select("customer_id"), new_version())
            raise Stop()

    with pytest.raises(Stop):
        refresh.refresh(spark, read_feed(spark, data_dir), stopped, "k", before_stage=stop_at_load)
    resumed = stage_rows(refresh.refresh(spark, read_feed(spark, data_dir), stopped, "k", reuse=True))
    assert resumed == [("clean", "OK", 3), ("validate", "OK", 12), ("load", "OK", 3), ("report", "OK", 8)]
    assert tables_of(stopped) == tables_of(whole)
    clean_commits = [c for c in stopped.commits() if c.stage == "clean"]
    assert len(clean_commits) == 1


def test_resuming_one_delivery_after_another_loads_its_own_lines(spark, data_dir):
    """Two deliveries share a store: the second replaces the first one's tables, and resuming the
    stopped first one afterwards builds on its own cleaned lines."""
    both, alone = store(spark), store(spark)
    other = write_data_dir(spark, tempfile.mkdtemp(prefix="data-") + "/d", [line(invoice_no="10000077", quantity=3)])

    def stop_at_report(stage):
        if stage == "report":
            raise Stop()

    with pytest.raises(Stop):
        refresh.refresh(spark, read_feed(spark, data_dir), both, "first", before_stage=stop_at_report)
    refresh.refresh(spark, read_feed(spark, other), both, "second")
    assert [r.invoice_no for r in both.read("invoices", WAREHOUSE["wh_invoices"]).collect()] == ["10000077"]
    refresh.refresh(spark, read_feed(spark, data_dir), both, "first", reuse=True)
    refresh.refresh(spark, read_feed(spark, data_dir), alone, "first")
    assert tables_of(both.built_from("first")) == tables_of(alone)
    # The resumed delivery's tables and reports are the current ones again.
    assert tables_of(both) == tables_of(alone)
    assert all(both.current()[report] == both.built_from("first").current()[report] for report in stages.REPORTS)


def test_stage_datasets_have_declared_schemas(spark, data_dir):
    st = store(spark)
    stages.run_clean(spark, read_feed(spark, data_dir), st, new_version(), "k")
    for name, schema in stages.STAGE_DATASETS.items():
        # Also what the files themselves hold, partition folders included.
        assert spark.read.parquet(st.current()[name]).schema == schema
    assert os.path.isdir(st.root + "/_commits")
    assert read_table(spark, data_dir, "retail_lines").count() == len(FEED)


def test_load_stops_before_writing_when_an_invoice_has_two_customers(spark):
    rows = FEED + [line(stock_code="10003", customer_id=12002.0)]
    folder = write_data_dir(spark, tempfile.mkdtemp(prefix="data-") + "/d", rows)
    st = store(spark)
    stages.run_clean(spark, read_feed(spark, folder), st, new_version(), "k")
    with pytest.raises(stages.StageCheckError):
        stages.run_load(spark, st, new_version(), "k")
    assert "customers" not in st.current()
    assert [c.stage for c in st.commits()] == ["clean"]
