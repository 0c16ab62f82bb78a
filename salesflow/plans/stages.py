"""The pipeline stages: clean, validate, load and report.

Each stage reads its inputs with declared schemas, writes new versions of its outputs into a
:class:`~salesflow.sources.snapshots.SnapshotStore` and publishes them with one commit after
its checks have passed, so a failed stage leaves every earlier output as it was. Only small
check results (counts, twelve rule rows) come back to the Python driver.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow import __version__
from salesflow.config import DEFAULT, Settings
from salesflow.operators import clean, integrity, model, quality, reports
from salesflow.operators import reference_sql as _sql
from salesflow.schemas import (
    CANCELLATION_ITEMS,
    CUSTOMERS,
    FEED_COLUMNS,
    INVOICE_ITEMS,
    INVOICES,
    PRODUCTS,
    QUALITY_REPORT,
    REJECTED_LINES,
    SALES_LINES,
)
from salesflow.sources.csv import ROWS_PER_FILE, STAGE_OPTIONS
from salesflow.sources.reports import CSV_OPTIONS, as_report_csv
from salesflow.sources.snapshots import SnapshotStore
from salesflow.sources.tables import spread, written_once
from salesflow.session import SMALL_TASKS, defaults, stored_at

ROUTE_COUNTS = T.StructType([T.StructField("route", T.StringType()), T.StructField("rows", T.LongType())])
REASON_COUNTS = T.StructType([T.StructField("reject_reason", T.StringType()),
                              T.StructField("rows", T.LongType())])
AUDIT = T.StructType([T.StructField("metric", T.StringType()), T.StructField("reject_reason", T.StringType()),
                      T.StructField("rows", T.LongType())])
LOAD_CHECKS = T.StructType([
    T.StructField("check", T.StringType()), T.StructField("actual", T.DecimalType(38, 2)),
    T.StructField("expected", T.DecimalType(38, 2)), T.StructField("ok", T.BooleanType())])
REPORT_ROWS = T.StructType([T.StructField("report", T.StringType()), T.StructField("rows", T.LongType())])

# Stage dataset name -> declared schema.
STAGE_DATASETS = {"sales_clean": SALES_LINES, "cancellations": SALES_LINES, "rejected": REJECTED_LINES}
WAREHOUSE_TABLES = {  # in load order: parents first
    "customers": CUSTOMERS, "products": PRODUCTS, "invoices": INVOICES,
    "invoice_items": INVOICE_ITEMS, "cancellation_items": CANCELLATION_ITEMS,
}
REPORTS = ("revenue_by_month", "top_products", "top_customers", "revenue_by_country",
           "cancellation_rate", "net_revenue_by_month", "top_products_net", "non_product_codes")


class StageCheckError(RuntimeError):
    """A stage's own check failed; nothing of the stage was published."""


def _code_fingerprint() -> str:
    """Hash of the source that the stages are made of, so outputs of changed code are never reused."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    digest = hashlib.sha256()
    for folder in (os.path.join(root, name) for name in ("", "functions", "operators", "plans", "sources")):
        files = os.listdir(folder)
        for name in sorted(f for f in files if f.endswith(".py")):
            with open(os.path.join(folder, name), "rb") as handle:
                digest.update(name.encode() + handle.read())
    return digest.hexdigest()[:16]


CODE_FINGERPRINT = _code_fingerprint()


def input_key(spark: SparkSession, paths: list[str], settings: Settings = DEFAULT) -> str:
    """Fingerprint of the input files (path, size, modification time), the settings and
    the library code. Computed on the executors as an order-free hash sum."""
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    summary = files.agg(F.count(F.lit(1)).alias("n"),
                        F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
                        .alias("h")).first()
    text = "|".join([__version__, CODE_FINGERPRINT, repr(settings), str(summary["n"]), str(summary["h"])])
    return hashlib.sha256(text.encode()).hexdigest()[:20]


def default_store(spark: SparkSession, purpose: str, data_dir: str) -> SnapshotStore:
    """The lasting store of what is built from ``data_dir`` for a purpose."""
    return SnapshotStore(spark, stored_at(spark, purpose, data_dir))


def concurrently(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark actions from parallel threads and return their results.

    Small writes are dominated by per-job latency, so submitting them together lets the
    scheduler overlap them on the cluster's free task slots."""
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


# ------------------------------------------------------------------------- clean

@dataclass(frozen=True)
class CleanOutcome:
    version: str
    route_counts: dict[str, int]


def run_clean(spark: SparkSession, raw: DataFrame, store: SnapshotStore, version: str, key: str,
              settings: Settings = DEFAULT) -> CleanOutcome:
    """Type, deduplicate and route the raw feed; write sales_clean, cancellations and
    rejected in one pass; reconcile the route counts; publish.

    The typed lines are stored first, so that only those that may have copies are shuffled whole.
    All delivered lines are then written once, surplus copies included, partitioned by dataset and reject
    reason, so copies are looked for only once. Clean sales and cancellations stay where they are;
    only the rejected lines are written again, with the columns they are handed out with. The
    reconciliation compares an independent count of the input with what was written."""
    typed = clean.type_feed(clean.map_na_tokens(spread(raw), settings.feed), settings.feed)
    dataset = F.create_map(*[F.lit(x) for kv in clean.DATASETS.items() for x in kv])[F.col("route")]
    reasons = [name for name, _ in clean.REJECT_RULES]
    placed = F.when(F.col("copy") > 0, "duplicates").otherwise(F.concat_ws("-", dataset, "reject_reason"))
    with defaults(spark, SMALL_TASKS):
        routed = clean.route_lines(clean.count_stored_copies(written_once(typed.select(*FEED_COLUMNS))))
        staged_path = store.write("clean_stage", clean.each_copy(routed).select(*clean.SALES_COLUMNS, placed.alias("dataset")),
                                  version, partition_by=("dataset",))
    written = spark.read.schema(T.StructType([*SALES_LINES.fields, T.StructField("dataset", T.StringType())])).parquet(staged_path)
    rows = {r["dataset"]: r["count"] for r in written.groupBy("dataset").count().collect()}
    counts = clean.reconciled(raw.count(), {
        "duplicate": rows.get("duplicates", 0), clean.CANCELLATION: rows.get("cancellations", 0), clean.CLEAN: rows.get("sales_clean", 0),
        clean.REJECTED: sum(rows.get(f"rejected-{reason}", 0) for reason in reasons)})
    tables = {name: f"{staged_path}/dataset={name}" for name in ("sales_clean", "cancellations")}
    # A reason that no line has leaves no folder, which reads as an empty frame.
    refused = [store.read("rejected", SALES_LINES, f"{staged_path}/dataset=rejected-{reason}").withColumn("reject_reason", F.lit(reason))
               for reason in reasons]
    tables["rejected"] = store.write("rejected", reduce(DataFrame.union, refused).select(*clean.REJECTED_COLUMNS), version)
    sales = store.read("sales_clean", SALES_LINES, tables["sales_clean"])
    rejected = store.read("rejected", REJECTED_LINES, tables["rejected"])
    small = {
        "route_counts": spark.createDataFrame(
            [(r, counts[r]) for r in clean.ROUTE_ORDER], ROUTE_COUNTS),
        "reject_reason_counts": clean.reject_reason_counts(rejected),
        "post_clean_audit": clean.post_clean_audit(sales, rejected),
    }
    tables.update(concurrently({
        name: (lambda name=name, df=df: store.write(name, df.coalesce(1), version))
        for name, df in small.items()}))
    store.commit(version, "clean", key, tables, rows=counts["clean"])
    return CleanOutcome(version, counts)


# ---------------------------------------------------------------------- validate

def run_validate(spark: SparkSession, store: SnapshotStore, version: str, key: str,
                 settings: Settings = DEFAULT, gate: bool = True) -> list:
    """Check the stored clean sales against the quality rules, save the report, then gate.

    The report is saved with the numbers of passed, warned and failed rules. Returns the twelve report
    rows. When an error rule fails, the stage does not count as done, and with ``gate`` set it raises
    :class:`QualityGateError`, so that no later stage starts."""
    store = store.built_from(key)
    sales = store.read("sales_clean", SALES_LINES)
    report = quality.quality_report(sales, quality.default_rules(settings.quality))
    path = store.write("quality_report", report.coalesce(1), version)
    saved = store.read("quality_report", QUALITY_REPORT, path)
    csv_path = store.write_file("quality_report.csv", as_report_csv(saved), version, **CSV_OPTIONS)
    verdict_path = store.write("quality_verdict", quality.gate_summary(saved).coalesce(1), version)
    rows = saved.collect()
    # The report is published whatever the verdict; the stage counts as done only when
    # the gate passes, so a restart re-checks a failed gate.
    store.commit(version, "quality_report", key,
                 {"quality_report": path, "quality_report_csv": csv_path, "quality_verdict": verdict_path}, rows=len(rows))
    if any(r["status"] == quality.FAIL for r in rows):
        if gate:
            raise quality.QualityGateError(rows)
        return rows
    store.commit(version, "validate", key, {}, rows=len(rows))
    return rows


# -------------------------------------------------------------------------- load

def _load_checks(spark: SparkSession, sales: DataFrame, cancels: DataFrame, summary: DataFrame,
                 stored: dict[str, DataFrame]) -> DataFrame:
    """Stored row counts and control total against their sources, computed in one job.

    Invoice and customer counts come from the per-invoice summary (one row per invoice,
    and, once the pre-checks passed, at most one customer each), so only the stock-code
    count needs a distinct aggregate over the lines."""
    dec = T.DecimalType(38, 2)

    def tagged(df: DataFrame, side: str, **values) -> DataFrame:
        return df.agg(*[v.cast(dec).alias(k) for k, v in values.items()]).select(F.inline(F.array(*[
            F.struct(F.lit(k).alias("check"), F.lit(side).alias("side"), F.col(k).alias("value"))
            for k in values])))

    total = F.round(F.coalesce(F.sum("line_total"), F.lit(0)), 2)
    parts = [tagged(stored[t], "actual", **{f"{t} rows": F.count(F.lit(1))}) for t in WAREHOUSE_TABLES]
    parts.append(tagged(stored["invoice_items"], "actual", **{"sum of line_total": total}))
    parts.append(tagged(sales, "expected", **{
        "invoice_items rows": F.count(F.lit(1)),
        "products rows": F.count_distinct("stock_code"),
        "sum of line_total": total,
    }))
    parts.append(tagged(summary, "expected", **{
        "invoices rows": F.count(F.lit(1)),
        "customers rows": F.count_distinct("customer_id"),
    }))
    parts.append(tagged(cancels, "expected", **{"cancellation_items rows": F.count(F.lit(1))}))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    values = {(r["check"], r["side"]): r["value"] for r in stacked.collect()}
    order = ["invoice_items rows", "cancellation_items rows", "customers rows", "products rows",
             "invoices rows", "sum of line_total"]
    rows = [(c, values[(c, "actual")], values[(c, "expected")], values[(c, "actual")] == values[(c, "expected")])
            for c in order]
    return spark.createDataFrame(rows, LOAD_CHECKS)


def run_load(spark: SparkSession, store: SnapshotStore, version: str, key: str,
             settings: Settings = DEFAULT) -> DataFrame:
    """Pre-check invoices, build and store the five warehouse tables, verify the stored
    tables, and publish all five together. Returns the verification rows."""
    return publish_load(store, version, key, prepare_load(spark, store.built_from(key), version, settings))


@dataclass(frozen=True)
class PreparedLoad:
    """Written and verified warehouse tables that nobody sees until they are published."""

    tables: dict[str, str]
    item_rows: int


def publish_load(store: SnapshotStore, version: str, key: str, prepared: PreparedLoad) -> DataFrame:
    store.commit(version, "load", key, prepared.tables, rows=prepared.item_rows)
    return store.read("load_checks", LOAD_CHECKS, prepared.tables["load_checks"])


def prepare_load(spark: SparkSession, store: SnapshotStore, version: str,
                 settings: Settings = DEFAULT) -> PreparedLoad:
    """Everything of the load stage except publishing: pre-checks, the five tables written as
    new versions, and their verification. Raises :class:`StageCheckError` on a failed check."""
    sales = store.read("sales_clean", SALES_LINES)
    cancels = store.read("cancellations", SALES_LINES)
    # One per-invoice aggregate feeds both pre-checks and the header table; it is written
    # once so the checks and the build do not recompute it.
    summary_path = store.write("invoice_summary", model.invoice_summary(sales), version)
    summary = spark.read.parquet(summary_path)
    # Both pre-checks in one pass over the per-invoice summary.
    conflicts = summary.agg(F.count_if("conflicting").alias("conflicts"))
    gaps = integrity.invoice_time_gaps(summary, settings.max_invoice_gap_seconds)
    pre = conflicts.unionByName(gaps, allowMissingColumns=True).agg(
        F.max("conflicts").alias("conflicts"), F.max("status").alias("status"),
        F.max("max_gap_seconds").alias("max_gap_seconds")).first()
    if pre["conflicts"]:
        raise StageCheckError(f"{pre['conflicts']} invoices carry more than one customer or country")
    if pre["status"] == integrity.FAIL:
        raise StageCheckError(f"invoice lines are {pre['max_gap_seconds']} seconds apart")
    built = {
        "customers": model.build_customers(sales),
        "products": model.build_products(sales),
        "invoices": model.build_invoices(summary),
        "invoice_items": model.build_invoice_items(sales),
        "cancellation_items": model.build_cancellation_items(cancels),
    }
    # Parents first, then the line tables; tables of one level are written together. Readers
    # see none of them until the single commit below.
    paths = concurrently({name: (lambda name=name: store.write(name, built[name], version))
                          for name in ("customers", "products", "invoices")})
    paths.update(concurrently({name: (lambda name=name: store.write(name, built[name], version))
                               for name in ("invoice_items", "cancellation_items")}))
    stored = {name: store.read(name, WAREHOUSE_TABLES[name], paths[name]) for name in WAREHOUSE_TABLES}
    check_rows = _load_checks(spark, sales, cancels, summary, stored).collect()
    if not all(r["ok"] for r in check_rows):
        raise StageCheckError("stored tables do not match their sources: "
                              + ", ".join(r["check"] for r in check_rows if not r["ok"]))
    orphans = integrity.foreign_key_check(stored["invoices"], stored["invoice_items"],
                                          stored["customers"], stored["products"])
    if orphans.limit(1).count() > 0:
        raise StageCheckError("stored tables have orphan references")
    checks_path = store.write("load_checks", spark.createDataFrame(check_rows, LOAD_CHECKS).coalesce(1),
                              version)
    return PreparedLoad({**paths, "load_checks": checks_path}, int(check_rows[0]["actual"]))


# ------------------------------------------------------------------------ report

def build_reports(invoices: DataFrame, items: DataFrame, cancels: DataFrame,
                  products: DataFrame, settings: Settings = DEFAULT) -> dict[str, DataFrame]:
    return {
        "revenue_by_month": reports.revenue_by_month(invoices, items),
        "top_products": reports.top_products(items, products, settings.top_n),
        "top_customers": reports.top_customers(invoices, items, settings.top_n),
        "revenue_by_country": reports.revenue_by_country(invoices, items),
        "cancellation_rate": reports.cancellation_rate(invoices, cancels),
        "net_revenue_by_month": reports.net_revenue_by_month(invoices, items, cancels),
        "top_products_net": reports.top_products_net(items, cancels, products, settings.top_n),
        "non_product_codes": reports.non_product_codes(products),
    }


def run_reports_stage(spark: SparkSession, store: SnapshotStore, version: str, key: str,
                      tables: dict[str, DataFrame], settings: Settings = DEFAULT) -> DataFrame:
    """Write every report as one ordered CSV file with a header; publish them together.

    ``tables`` holds ``invoices``, ``invoice_items``, ``cancellation_items`` and ``products``.
    Returns (report, rows) with the data rows read back from each written file."""
    built = build_reports(tables["invoices"], tables["invoice_items"], tables["cancellation_items"],
                          tables["products"], settings)
    paths = concurrently({
        name: (lambda name=name: store.write_file(f"{name}.csv", as_report_csv(built[name]), version, **CSV_OPTIONS))
        for name in REPORTS})
    # Data rows of every written file, read back in one job.
    counted = [spark.read.options(header="true").csv(paths[name]).agg(F.count(F.lit(1)).alias("rows"))
               .select(F.lit(name).alias("report"), "rows") for name in REPORTS]
    stacked = counted[0]
    for c in counted[1:]:
        stacked = stacked.unionByName(c)
    rows = {r["report"]: int(r["rows"]) for r in stacked.collect()}
    counts = [(name, rows[name]) for name in REPORTS]
    store.commit(version, "report", key, paths, rows=len(counts))
    return spark.createDataFrame(counts, REPORT_ROWS)


# ------------------------------------------------------------------- CSV hand-off

def export_stage_csv(store: SnapshotStore, version: str, key: str) -> dict[str, str]:
    """Write the published stage datasets as CSV (header, values unchanged) and publish
    them together as ``<dataset>_csv``."""
    store = store.built_from(key)
    paths = concurrently({
        f"{name}_csv": (lambda name=name, schema=schema: store.write(
            f"{name}_csv", store.read(name, schema), version, fmt="csv", maxRecordsPerFile=str(ROWS_PER_FILE), **STAGE_OPTIONS))
        for name, schema in STAGE_DATASETS.items()})
    store.commit(version, "clean_csv", key, paths)
    return paths


def run_sql_reports(spark: SparkSession, store: SnapshotStore, version: str, key: str,
                    tables: dict[str, DataFrame], sql_files: list[str]) -> DataFrame:
    """Run report queries kept as Spark SQL files and save each as one CSV file.

    ``tables`` are registered as temporary views under their names (for example
    ``invoices``, ``invoice_items``, ``cancellation_items``, ``products``); each file runs in
    name order and its result is written under the file's stem, less any leading number.
    Returns (report, rows)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    built = {}
    for path in sorted(sql_files, key=os.path.basename):
        # A leading number only orders the files: '01_revenue_by_month.sql' is 'revenue_by_month'.
        stem = re.sub(r"^[0-9]+_", "", os.path.splitext(os.path.basename(path))[0])
        with open(path, encoding="utf-8") as handle:
            built[stem] = spark.sql(handle.read())
    paths = concurrently({
        stem: (lambda stem=stem, df=df: store.write_file(f"{stem}.csv", as_report_csv(df), version, **CSV_OPTIONS))
        for stem, df in built.items()})
    counts = [(stem, spark.read.options(header="true").csv(paths[stem]).count()) for stem in built]
    store.commit(version, "sql_reports", key, paths, rows=len(counts))
    return spark.createDataFrame(counts, REPORT_ROWS)


# Report queries shipped as Spark SQL files, run by :func:`run_sql_reports`.
REPORT_SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "report_sql")


def report_sql_files(folder: str = REPORT_SQL_DIR) -> list[str]:
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".sql"))


# Reference SQL (DuckDB) over the stored tables, used by the tests: the load checks on data
# whose checks pass (actual equals expected).
LOAD_CHECKS_SQL = f"""{_sql.WITH_CLEAN},
expected AS (
  SELECT 'invoice_items rows' AS "check", CAST(count(*) AS DECIMAL(38,2)) AS v FROM clean
  UNION ALL SELECT 'cancellation_items rows', CAST(count(*) AS DECIMAL(38,2)) FROM cancels
  UNION ALL SELECT 'customers rows', CAST(count(DISTINCT customer_id) AS DECIMAL(38,2)) FROM clean
  UNION ALL SELECT 'products rows', CAST(count(DISTINCT stock_code) AS DECIMAL(38,2)) FROM clean
  UNION ALL SELECT 'invoices rows', CAST(count(DISTINCT invoice_no) AS DECIMAL(38,2)) FROM clean
  UNION ALL SELECT 'sum of line_total', CAST(round(coalesce(sum(line_total), 0), 2) AS DECIMAL(38,2)) FROM clean)
SELECT "check", v AS actual, v AS expected, true AS ok FROM expected"""
