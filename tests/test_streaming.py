"""Streamed cleaning over a landing folder of export files, one file per micro-batch."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salesflow.operators import clean, quality
from salesflow.schemas import RAW_FEED
from salesflow.streaming import FeedBatchWriter, run_feed_stream, run_kpi_stream, stream_clean_feed
from tests.builders import line

ARROW_SCHEMA = pa.schema([
    ("invoice_no", pa.string()), ("stock_code", pa.string()), ("description", pa.string()),
    ("quantity", pa.int64()), ("invoice_date", pa.string()), ("unit_price", pa.float64()),
    ("customer_id", pa.float64()), ("country", pa.string()), ("source_file", pa.string()),
    ("ingest_ts", pa.timestamp("us", tz="UTC")),
])

# Three export files (made up for the test): in-file repeats, a whole line delivered again
# in a later file with the other date layout, a late line for an old month, a cancellation
# and a reject.
FILES = [
    [line(source_file="f1"), line(source_file="f1"), line(stock_code="10002", source_file="f1"),
     line(invoice_no="C10000009", quantity=-1, source_file="f1")],
    [line(source_file="f2"), line(invoice_no="10000002", invoice_date="2024-03-01 10:00:00", source_file="f2"),
     line(invoice_no="10000003", quantity=-4, source_file="f2")],
    [line(invoice_date="1/10/2024 9:00", source_file="f3"),
     line(invoice_no="10000004", invoice_date="2023-12-24 08:00:00", source_file="f3"),
     line(invoice_no="10000002", stock_code="10009", invoice_date="2024-03-01 10:00:00", source_file="f3")],
]


def land(folder: str, index: int) -> None:
    rows = [dict(zip([f.name for f in RAW_FEED.fields], r)) for r in FILES[index]]
    path = os.path.join(folder, f"export_{index}.parquet")
    pq.write_table(pa.Table.from_pylist(rows, schema=ARROW_SCHEMA), path)
    os.utime(path, (1_700_000_000 + index * 100, 1_700_000_000 + index * 100))


def batch_views(spark, folder):
    raw = spark.read.schema(RAW_FEED).parquet(folder)
    typed = clean.type_feed(clean.map_na_tokens(raw))
    routed = clean.route(typed)
    return typed, routed


def as_set(df):
    return {tuple(r) for r in df.collect()}


@pytest.mark.parametrize("compact_every", [50, 1])
def test_stream_equals_batch_cleaning(spark, compact_every):
    landing, state = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    for i in range(3):
        land(landing, i)
    writer = run_feed_stream(spark, landing, state, monthly=True, file_quality=True, max_files_per_trigger=1,
                             compact_every=compact_every)
    typed, routed = batch_views(spark, landing)
    assert as_set(writer.route_counts()) == as_set(clean.route_counts(typed, routed))
    assert as_set(writer.dataset("clean")) == as_set(clean.clean_sales(routed))
    assert as_set(writer.dataset("cancellation")) == as_set(clean.cancellations(routed))
    assert as_set(writer.dataset("rejected")) == as_set(clean.rejected(routed))
    batches = [c for c in writer.store.commits() if c.stage == "batch"]
    assert len(batches) == 3
    assert len(writer._committed("lines")) == (3 if compact_every == 50 else 1)

    sales = clean.clean_sales(routed).filter(F.col("invoice_month").isNotNull())
    expected_months = sales.groupBy(F.col("invoice_month").alias("month")).agg(
        F.round(F.sum("line_total"), 2).cast("double").alias("revenue"),
        F.count_distinct("invoice_no").alias("invoices"))
    assert as_set(writer.monthly_revenue()) == as_set(expected_months)

    by_file = quality.quality_report_by(clean.with_derived(typed), "source_file", key_columns=quality.SALES_KEY)
    assert as_set(writer.file_quality_report()) == as_set(by_file)


def test_restart_from_checkpoint_loses_and_repeats_nothing(spark):
    landing, state = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    land(landing, 0)
    land(landing, 1)
    run_feed_stream(spark, landing, state, monthly=True, max_files_per_trigger=1)
    land(landing, 2)
    again = run_feed_stream(spark, landing, state, monthly=True, max_files_per_trigger=1)
    typed, routed = batch_views(spark, landing)
    assert as_set(again.route_counts()) == as_set(clean.route_counts(typed, routed))
    assert as_set(again.dataset("clean")) == as_set(clean.clean_sales(routed))
    # Running once more with nothing new changes nothing.
    third = run_feed_stream(spark, landing, state, monthly=True, max_files_per_trigger=1)
    assert as_set(third.route_counts()) == as_set(again.route_counts())


def test_file_delivered_months_late_is_read(spark):
    landing, state = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    land(landing, 1)
    run_feed_stream(spark, landing, state)
    land(landing, 0)
    os.utime(os.path.join(landing, "export_0.parquet"), (1_690_000_000, 1_690_000_000))
    again = run_feed_stream(spark, landing, state)
    assert as_set(again.route_counts()) == as_set(clean.route_counts(*batch_views(spark, landing)))


def test_replaced_file_is_read_again(spark, tmp_path):
    landing, other = tmp_path / "retail_lines.parquet", tmp_path / "other"
    landing.mkdir()
    other.mkdir()
    land(str(landing), 0)
    land(str(other), 1)
    first = as_set(stream_clean_feed(spark, str(tmp_path)))
    assert as_set(stream_clean_feed(spark, str(tmp_path))) == first
    shutil.copyfile(other / "export_1.parquet", landing / "export_0.parquet")
    replaced = as_set(stream_clean_feed(spark, str(tmp_path)))
    assert replaced != first and replaced == as_set(clean.route_counts(*batch_views(spark, str(landing))))
    land(str(landing), 2)
    assert as_set(stream_clean_feed(spark, str(tmp_path))) == as_set(clean.route_counts(*batch_views(spark, str(landing))))


def test_quality_counts_all_lines_of_a_file_split_over_batches(spark, tmp_path, monkeypatch):
    rest = [line(source_file="f1"), line(stock_code="10005", source_file="f1")]
    monkeypatch.setattr(f"{__name__}.FILES", [FILES[0], rest])
    landing = tmp_path / "landing"
    landing.mkdir()
    land(str(landing), 0)
    land(str(landing), 1)
    writer = run_feed_stream(spark, str(landing), str(tmp_path / "state"), file_quality=True, max_files_per_trigger=1)
    typed, _ = batch_views(spark, str(landing))
    by_file = quality.quality_report_by(clean.with_derived(typed), "source_file", key_columns=quality.SALES_KEY)
    assert as_set(writer.file_quality_report()) == as_set(by_file)


def test_replayed_batch_is_skipped(spark):
    state = tempfile.mkdtemp(prefix="stream-")
    writer = FeedBatchWriter(spark, state)
    batch = spark.createDataFrame(FILES[0], RAW_FEED)
    writer(batch, 0)
    writer(batch, 0)
    counts = {r.route: r.rows for r in writer.route_counts().collect()}
    assert counts == {"raw": 4, "duplicate": 1, "cancellation": 1, "rejected": 0, "clean": 2}
    # A fresh writer on the same folder (a restarted query) also skips it.
    FeedBatchWriter(spark, state)(batch, 0)
    assert {r.route: r.rows for r in FeedBatchWriter(spark, state).route_counts().collect()} == counts


def test_dashboard_follows_late_lines_across_batches_and_restarts(spark, tmp_path, monkeypatch):
    late = [line(stock_code="10003", invoice_date="2023-12-31 23:59:00", source_file="f4"),  # moves an invoice to another month
            line(invoice_no="C10000009", quantity=-1, source_file="f4"),
            line(invoice_no="C10000009", quantity=-2, invoice_date=None, source_file="f4")]
    monkeypatch.setattr(f"{__name__}.FILES", [*FILES, late])
    steps, whole = tmp_path / "steps", tmp_path / "whole"
    steps.mkdir()
    whole.mkdir()
    for index in range(4):
        land(str(steps), index)
        land(str(whole), index)
        if index in (1, 3):  # two files a run, one per batch
            got = run_kpi_stream(spark, str(steps), str(tmp_path / "state"), max_files_per_trigger=1).collect()
    assert as_set(run_kpi_stream(spark, str(whole), str(tmp_path / "other"))) == {tuple(r) for r in got}
    assert {r["month"]: tuple(r)[1:] for r in got} == {
        "2023-12": (12.0, 0.0, 12.0, 2, 6.0, 0, 0.0), "2024-01": (0.0, -1.5, -1.5, 0, None, 1, 100.0),
        "2024-03": (6.0, 0.0, 6.0, 1, 6.0, 0, 0.0), None: (0.0, -3.0, -3.0, 0, None, 1, 100.0)}
