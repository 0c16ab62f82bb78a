"""Streaming jobs over the feed: cleaning, monthly revenue and dashboard, and per-file quality.

Each ``(spark, data_dir)`` job streams ``retail_lines`` from ``data_dir`` to completion
(``availableNow``), keeping its state and checkpoint at a lasting place, so that the next
run reads new files only, and returns the result view. If a file that was read has changed
since, all files are read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesflow.config import DEFAULT
from salesflow.sources.tables import table_path
from salesflow.session import stored_at
from salesflow.streaming.feed import FeedBatchWriter, StreamState, feed_stream, run_feed_stream
from salesflow.streaming.kpis import run_kpi_stream

__all__ = ["FeedBatchWriter", "feed_stream", "run_feed_stream", "run_kpi_stream", "stream_clean_feed",
           "stream_file_quality", "stream_monthly_kpis", "stream_revenue_by_month"]


def _source(data_dir: str) -> str:
    """The feed as a pattern that only its own name matches: a pattern may name one file, which a plain
    path of a stream may not, or a folder of delivered files."""
    path = table_path(data_dir, "retail_lines")
    return f"{path[:-1]}[{path[-1]}]"


def _run(spark: SparkSession, data_dir: str, purpose: str, **kwargs) -> FeedBatchWriter:
    source = _source(data_dir)
    state = StreamState(spark, stored_at(spark, purpose, data_dir), source)
    writer = run_feed_stream(spark, source, state.path, DEFAULT, **kwargs)
    state.note()
    return writer


def stream_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route counts after streaming the feed through deduplication and routing."""
    return _run(spark, data_dir, "stream-clean").route_counts()


def stream_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue and invoices of the streamed clean lines, updated by late lines."""
    return _run(spark, data_dir, "stream-months", monthly=True).monthly_revenue()


def stream_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rule counts per export file, maintained as files stream in."""
    return _run(spark, data_dir, "stream-files", file_quality=True).file_quality_report()


def stream_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly gross, cancellations, net and cancellation rate, corrected as late lines arrive."""
    source = _source(data_dir)
    state = StreamState(spark, stored_at(spark, "stream-dashboard", data_dir), source)
    result = run_kpi_stream(spark, source, state.path)
    state.note()
    return result
