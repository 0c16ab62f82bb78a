"""Jobs that write and verify stored outputs: the clean, validate, load and report stages,
the end-to-end refresh and its restart, and the warehouse merge.

Each ``(spark, data_dir)`` function reads ``retail_lines`` (and the stored ``wh_*`` tables
where needed) from ``data_dir`` and keeps its outputs in a snapshot store at a fixed place. Each
commit names the input it was built from, and a stage reads only what its own input gave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.config import DEFAULT
from salesflow.operators import prices, quality
from salesflow.plans import constraints, publish, refresh, stages
from salesflow.schemas import QUALITY_REPORT, REJECTED_LINES, SALES_LINES, WAREHOUSE
from salesflow.sources.csv import read_csv
from salesflow.sources.snapshots import SnapshotStore, new_version
from salesflow.sources.tables import read_feed, read_table, table_path, written_once

__all__ = [
    "cancellation_lines", "check_delivered_prices", "clean_raw_feed", "clean_sales_rows", "cleaned", "constraints",
    "end_to_end_refresh", "enforce_warehouse_constraints", "export_stage_csv", "load_warehouse",
    "product_price_history", "publish", "publish_warehouse", "refresh", "rejected_lines", "resume_interrupted_refresh",
    "run_reports", "run_sql_reports", "stages", "validate_clean_sales",
]


def _feed_key(spark: SparkSession, data_dir: str) -> str:
    return stages.input_key(spark, [table_path(data_dir, "retail_lines")], DEFAULT)


def _pipeline(spark: SparkSession, data_dir: str) -> tuple[SnapshotStore, str]:
    key = _feed_key(spark, data_dir)
    return stages.default_store(spark, "pipeline", data_dir), key


def _ensure_clean(spark: SparkSession, data_dir: str) -> tuple[SnapshotStore, str]:
    """The pipeline store with a published clean stage for this input (run once if absent)."""
    store, key = _pipeline(spark, data_dir)
    if store.last_commit("clean", key) is None:
        stages.run_clean(spark, read_feed(spark, data_dir), store, new_version(), key)
    return store.built_from(key), key


def cleaned(spark: SparkSession, data_dir: str) -> SnapshotStore:
    """Store holding the clean stage's datasets for the feed in ``data_dir``.

    The stage runs once per input fingerprint (files, sizes, modification times, settings,
    library version); later calls read what it wrote."""
    return _ensure_clean(spark, data_dir)[0]


def clean_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean stage: write the three datasets as a new version and return the reconciled
    route counts (raw, duplicate, cancellation, rejected, clean)."""
    store, key = _pipeline(spark, data_dir)
    stages.run_clean(spark, read_feed(spark, data_dir), store, new_version(), key)
    return store.built_from(key).read("route_counts", stages.ROUTE_COUNTS)


def clean_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written clean sales dataset."""
    store, _ = _ensure_clean(spark, data_dir)
    return store.read("sales_clean", SALES_LINES)


def cancellation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written cancellations dataset."""
    store, _ = _ensure_clean(spark, data_dir)
    return store.read("cancellations", SALES_LINES)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written rejected dataset, each row with its reason."""
    store, _ = _ensure_clean(spark, data_dir)
    return store.read("rejected", REJECTED_LINES)


def validate_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate stage: rule report over the stored clean sales, saved and returned whatever its
    verdict. After a failed error rule the stage does not count as done."""
    store, key = _ensure_clean(spark, data_dir)
    stages.run_validate(spark, store, new_version(), key, gate=False)
    order = F.array(*[F.lit(r.name) for r in quality.default_rules()])
    return store.read("quality_report", QUALITY_REPORT).orderBy(F.array_position(order, F.col("rule_name")))


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stage: pre-check, store the five warehouse tables, verify them on re-read."""
    store, key = _ensure_clean(spark, data_dir)
    return stages.run_load(spark, store, new_version(), key)


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stage over the stored ``wh_*`` tables: one ordered CSV file per report."""
    key = stages.input_key(spark, [table_path(data_dir, t) for t in WAREHOUSE], DEFAULT)
    store = stages.default_store(spark, "reports", data_dir)
    tables = {
        "invoices": read_table(spark, data_dir, "wh_invoices"),
        "invoice_items": read_table(spark, data_dir, "wh_invoice_lines"),
        "cancellation_items": read_table(spark, data_dir, "wh_cancel_lines"),
        "products": read_table(spark, data_dir, "wh_products"),
    }
    return stages.run_reports_stage(spark, store, new_version(), key, tables)


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, validate, gate, load, verify and report from the raw feed, in order."""
    key = _feed_key(spark, data_dir)
    store = stages.default_store(spark, "refresh", data_dir)
    return refresh.refresh(spark, read_feed(spark, data_dir), store, key)


def resume_interrupted_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finish an interrupted refresh of the same input: published stages are reused, the
    rest run; the result equals one uninterrupted run."""
    key = _feed_key(spark, data_dir)
    store = stages.default_store(spark, "refresh", data_dir)
    return refresh.refresh(spark, read_feed(spark, data_dir), store, key, reuse=True)


def run_sql_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stage written in SQL: run the shipped report SQL files over the stored
    ``wh_*`` tables (as views ``invoices``, ``invoice_items``, ``cancellation_items``,
    ``products``, ``customers``) and save one CSV file each; returns (report, rows)."""
    key = stages.input_key(spark, [table_path(data_dir, t) for t in WAREHOUSE], DEFAULT)
    store = stages.default_store(spark, "sql-reports", data_dir)
    tables = {
        "invoices": read_table(spark, data_dir, "wh_invoices"),
        "invoice_items": read_table(spark, data_dir, "wh_invoice_lines"),
        "cancellation_items": read_table(spark, data_dir, "wh_cancel_lines"),
        "products": read_table(spark, data_dir, "wh_products"),
        "customers": read_table(spark, data_dir, "wh_customers"),
    }
    return stages.run_sql_reports(spark, store, new_version(), key, tables, stages.report_sql_files())


def export_stage_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand off the clean stage's three datasets as CSV files and return the clean sales
    read back from CSV with their declared schema (equal to the clean sales dataset)."""
    store, key = _ensure_clean(spark, data_dir)
    paths = stages.export_stage_csv(store, new_version(), key)
    return read_csv(spark, paths["sales_clean_csv"], SALES_LINES)


def _stored(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The stored tables under the names they have in the warehouse."""
    return {name: read_table(spark, data_dir, table) for name, table in zip(
        ("customers", "products", "invoices", "invoice_items", "cancellation_items"), WAREHOUSE)}


def enforce_warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ``wh_*`` tables anew without rows that break their keys and checks."""
    key = stages.input_key(spark, [table_path(data_dir, t) for t in WAREHOUSE], DEFAULT)
    store = stages.default_store(spark, "constrained", data_dir)
    return constraints.enforce(spark, _stored(spark, data_dir), store, new_version(), key)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each product cost from when to when; stored as the table ``price_history``."""
    key = stages.input_key(spark, [table_path(data_dir, t) for t in ("wh_invoices", "wh_invoice_lines")], DEFAULT)
    tables, store, version = _stored(spark, data_dir), stages.default_store(spark, "prices", data_dir), new_version()
    history = prices.price_history(tables["invoices"], tables["invoice_items"])
    path = store.write("price_history", history, version)
    store.commit(version, "price_history", key, {"price_history": path})
    return store.read("price_history", history.schema, path)


def check_delivered_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered sales with unusual prices per product; the lines are stored as ``unusual_prices``."""
    cleaned_feed, key = _ensure_clean(spark, data_dir)
    sales = cleaned_feed.read("sales_clean", SALES_LINES)
    store, version = stages.default_store(spark, "prices", data_dir), new_version()
    usual = written_once(prices.usual_prices(_stored(spark, data_dir)["invoice_items"]))
    store.commit(version, "unusual_prices", key, {
        "unusual_prices": store.write("unusual_prices", prices.unusual_lines(sales, usual), version)})
    return prices.check_delivered_prices(sales, usual)


def publish_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored ``wh_*`` tables and the eight reports under fixed names in the catalog."""
    key = stages.input_key(spark, [table_path(data_dir, t) for t in WAREHOUSE], DEFAULT)
    return publish.publish(spark, _stored(spark, data_dir), stages.default_store(spark, "published", data_dir), new_version(), key)
