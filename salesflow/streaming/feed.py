"""Structured Streaming versions of the clean stage, monthly revenue and per-file quality.

The feed is read as a file stream (export files in arrival order) and every micro-batch is
handled by :class:`FeedBatchWriter` through ``foreachBatch``:

* lines are typed, counted per distinct line, and compared with every line already stored
  by earlier batches (NULL equal to NULL). Only the stored months the batch touches are read,
  because equal lines have equal dates; a copy arriving any number of batches later is still
  a duplicate. New lines are routed and appended to the clean, cancellation and rejected
  datasets;
* months touched by new clean lines are recomputed from the stored clean lines, so late
  lines update their month;
* export files touched by the batch get their quality rule counts recomputed from all their
  stored rows, however the file was split into batches.

Exactly once: each batch writes into fresh version folders and then appends one commit
record carrying the batch id. A replayed batch whose commit exists is skipped, and the
folders of an attempt that died before its commit are never read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.config import DEFAULT, Settings
from salesflow.functions import money
from salesflow.operators import clean, quality
from salesflow.operators import reference_sql as _sql
from salesflow.schemas import FEED_COLUMNS, RAW_FEED, REJECTED_LINES, SALES_LINES, TYPED_FEED
from salesflow.session import SMALL_TASKS, defaults
from salesflow.sources.snapshots import SnapshotStore, missing_path, new_version
from salesflow.sources.tables import spread, written_once

BATCH = "batch"
LINES_KEY = (*FEED_COLUMNS, "invoice_month")

# Schemas of the tables the stream keeps (partition columns included, so their types are
# declared rather than inferred from folder names).
STORED_LINES = T.StructType(list(SALES_LINES.fields) + [
    T.StructField("reject_reason", T.StringType()), T.StructField("route", T.StringType())])
ROUTE_TOTALS = T.StructType([T.StructField(c, T.LongType()) for c in
                             ("raw", "duplicate", "cancellation", "rejected", "clean")])
MONTH_STATE = T.StructType([
    T.StructField("month", T.StringType()), T.StructField("amount", T.DecimalType(28, 2)),
    T.StructField("invoices", T.LongType()), T.StructField("version", T.StringType())])
FILE_ROWS = T.StructType(list(TYPED_FEED.fields) + [
    T.StructField("has_customer", T.BooleanType()), T.StructField("line_total", T.DecimalType(18, 2)),
    T.StructField("invoice_month", T.StringType())])
FILE_QUALITY = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("rule_name", T.StringType()),
    T.StructField("rows_checked", T.LongType()), T.StructField("rows_failed", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("version", T.StringType())])


def _null_safe(left: DataFrame, right: DataFrame, cols) -> Column:
    cond = None
    for c in cols:
        eq = left[c].eqNullSafe(right[c])
        cond = eq if cond is None else cond & eq
    return cond


def _within(col: str, values: list) -> Column:
    """Membership that also matches NULL when NULL is among ``values`` (partition pruning)."""
    present = [v for v in values if v is not None]
    cond = F.col(col).isin(present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(col).isNull()
    return cond


COMPACTION = "compaction"


class FeedBatchWriter:
    """``foreachBatch`` handler that keeps the streamed outputs under ``root``.

    Every ``compact_every`` batches the per-batch versions of each table are rewritten as
    one version and published by a compaction record, so the number of folders a batch
    has to list stays bounded however long the stream runs."""

    def __init__(self, spark: SparkSession, root: str, settings: Settings = DEFAULT,
                 monthly: bool = False, file_quality: bool = False, compact_every: int = 50):
        self.spark = spark
        self.store = SnapshotStore(spark, root)
        self.settings = settings
        self.monthly = monthly
        self.file_quality = file_quality
        self.compact_every = compact_every

    # -- state written by committed batches
    def _committed(self, table: str) -> list[str]:
        """Paths holding ``table``: the latest compacted version and every batch version
        published after it, in commit order."""
        paths: list[str] = []
        for c in self.store.commits():
            if table not in c.tables:
                continue
            if c.stage == COMPACTION:
                paths = [c.tables[table]]
            elif c.stage == BATCH:
                paths.append(c.tables[table])
        return paths

    def _compact(self) -> None:
        version = new_version()
        tables = {}
        for table, (schema, partitions) in STATE_TABLES.items():
            current = self._read(table, schema)
            if current is not None:
                tables[table] = self.store.write(table, current, version, partition_by=partitions)
        last = max(int(c.input_key) for c in self.store.commits() if c.stage == BATCH)
        self.store.commit(version, COMPACTION, str(last), tables)

    def _read(self, table: str, schema: T.StructType, extra: list[str] = ()) -> DataFrame | None:
        """Union of the committed versions of ``table`` (plus ``extra`` paths), read as one
        table partitioned by version folder."""
        paths = self._committed(table) + list(extra)
        if not paths:
            return None
        with_version = T.StructType(list(schema.fields) + [T.StructField("v", T.StringType())])
        return (self.spark.read.schema(with_version).option("basePath", f"{self.store.root}/{table}")
                .parquet(*paths).drop("v"))

    def lines(self) -> DataFrame | None:
        """Every stored line (with route and derived columns) of all committed batches."""
        return self._read("lines", STORED_LINES)

    # -- the handler
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        done = {c.input_key for c in self.store.commits() if c.stage == BATCH}
        if str(batch_id) in done:
            return  # already published by an earlier attempt
        version = new_version()
        typed = clean.type_feed(clean.map_na_tokens(spread(batch), self.settings.feed), self.settings.feed)
        tables: dict[str, str] = {}
        # The lines are typed once and stored, because the steps below read them several times.
        if self.file_quality:
            tables["file_rows"] = self.store.write("file_rows", clean.with_derived(typed), version, partition_by=("source_file",))
            typed = self.store.read("file_rows", FILE_ROWS, tables["file_rows"])
        else:
            typed = written_once(typed.select(*FEED_COLUMNS))
        tables.update(self._append_lines(typed, version))
        if self.monthly:
            tables.update(self._update_months(version, tables))
        if self.file_quality:
            tables.update(self._update_files(version, tables))
        self.store.commit(version, BATCH, str(batch_id), tables)
        if len(self._committed("lines")) > self.compact_every:
            self._compact()

    def _append_lines(self, typed: DataFrame, version: str) -> dict[str, str]:
        per_line = clean.with_derived(clean.count_stored_copies(typed))
        stored = self.lines()
        if stored is not None:
            # Equal lines have equal dates, so only the stored months this batch touches can
            # hold earlier copies; the month list is small (one entry per month).
            months = [r[0] for r in clean.with_derived(typed).select("invoice_month").distinct().collect()]
            seen = (stored.filter(_within("invoice_month", months)).select(*LINES_KEY)
                    .withColumn("_seen", F.lit(True)))
            tagged = per_line.join(seen, _null_safe(per_line, seen, LINES_KEY), "left").select(
                per_line["*"], F.coalesce(seen["_seen"], F.lit(False)).alias("_seen"))
            fresh_lines = tagged.filter(~F.col("_seen")).drop("_seen")
        else:
            fresh_lines = per_line
        fresh = clean.route_lines(fresh_lines.drop(*clean.SALES_COLUMNS[8:]))
        lines_path = self.store.write("lines", fresh.drop("copies"), version,
                                      partition_by=("route", "invoice_month"))
        raw = typed.count()
        written = self.spark.read.schema(STORED_LINES).parquet(lines_path).groupBy("route").count()
        routes = {r["route"]: r["count"] for r in written.collect()}
        new = sum(routes.values())
        row = [(raw, raw - new, routes.get(clean.CANCELLATION, 0), routes.get(clean.REJECTED, 0),
                routes.get(clean.CLEAN, 0))]
        counts_df = self.spark.createDataFrame(
            row, "raw long, duplicate long, cancellation long, rejected long, clean long")
        return {"lines": lines_path, "counts": self.store.write("counts", counts_df.coalesce(1), version)}

    def _update_months(self, version: str, tables: dict[str, str]) -> dict[str, str]:
        new_clean = self.spark.read.schema(STORED_LINES).parquet(tables["lines"]).filter(
            F.col("route") == clean.CLEAN)
        months = [r[0] for r in new_clean.select("invoice_month").distinct().collect() if r[0] is not None]
        if not months:
            return {}
        lines = self._read("lines", STORED_LINES, [tables["lines"]]).filter(
            (F.col("route") == clean.CLEAN) & _within("invoice_month", months))
        monthly = lines.groupBy(F.col("invoice_month").alias("month")).agg(
            F.sum("line_total").cast("decimal(28,2)").alias("amount"),
            F.count_distinct("invoice_no").alias("invoices"))
        return {"months": self.store.write("months", monthly.withColumn("version", F.lit(version)), version)}

    def _update_files(self, version: str, tables: dict[str, str]) -> dict[str, str]:
        files = [r[0] for r in self.spark.read.schema(FILE_ROWS).parquet(tables["file_rows"])
                 .select("source_file").distinct().collect()]
        all_rows = self._read("file_rows", FILE_ROWS, [tables["file_rows"]]).filter(
            _within("source_file", files)).drop("ingest_ts")
        report = quality.quality_report_by(all_rows, "source_file",
                                           quality.default_rules(self.settings.quality),
                                           key_columns=quality.SALES_KEY)
        return {"file_quality": self.store.write("file_quality", report.withColumn("version", F.lit(version)),
                                                 version)}

    # -- final views
    def route_counts(self) -> DataFrame:
        counts = self._read("counts", ROUTE_TOTALS)
        cols = ["raw", "duplicate", clean.CANCELLATION, clean.REJECTED, clean.CLEAN]
        if counts is None:
            totals = self.spark.createDataFrame([tuple([0] * 5)], ", ".join(f"`{c}` long" for c in cols))
        else:
            totals = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
        return totals.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("route"), F.col(c).alias("rows")) for c in cols])))

    def dataset(self, route: str) -> DataFrame:
        schema = REJECTED_LINES if route == clean.REJECTED else SALES_LINES
        lines = self.lines()
        if lines is None:
            return self.spark.createDataFrame([], schema)
        picked = lines.filter(F.col("route") == route)
        return picked.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    def monthly_revenue(self) -> DataFrame:
        months = self._read("months", MONTH_STATE)
        if months is None:
            return self.spark.createDataFrame([], "month string, revenue double, invoices bigint")
        latest = months.groupBy("month").agg(F.max_by(F.struct("amount", "invoices"), "version").alias("m"))
        return latest.select("month", money(F.col("m.amount")).alias("revenue"),
                             F.col("m.invoices").cast("bigint").alias("invoices")).orderBy("month")

    def file_quality_report(self) -> DataFrame:
        reports = self._read("file_quality", FILE_QUALITY)
        if reports is None:
            return self.spark.createDataFrame(
                [], "source_file string, rule_name string, rows_checked bigint, rows_failed bigint, status string")
        latest = reports.groupBy("source_file", "rule_name").agg(
            F.max_by(F.struct("rows_checked", "rows_failed", "status"), "version").alias("r"))
        return latest.select("source_file", "rule_name", "r.rows_checked", "r.rows_failed", "r.status")


# Tables the stream keeps: schema and partition columns.
STATE_TABLES = {
    "lines": (STORED_LINES, ("route", "invoice_month")),
    "counts": (ROUTE_TOTALS, ()),
    "months": (MONTH_STATE, ()),
    "file_rows": (FILE_ROWS, ("source_file",)),
    "file_quality": (FILE_QUALITY, ()),
}


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed as a file stream with its declared schema, oldest files first."""
    # The source skips files that are this much older than the newest one; deliveries may be late.
    reader = spark.readStream.schema(RAW_FEED).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


STREAMED = "streamed"
STREAMED_FILES = T.StructType([T.StructField("path", T.StringType()), T.StructField("length", T.LongType()),
                               T.StructField("modificationTime", T.TimestampType())])


class StreamState:
    """Where a stream over ``source_path`` keeps its state under ``root``.

    The source never reads a path twice, so the files are noted with their size and time before and
    after each run. Once one of them has changed, the stream starts over in a fresh folder."""

    def __init__(self, spark: SparkSession, root: str, source_path: str):
        self.spark, self.source_path = spark, source_path
        self.store = SnapshotStore(spark, root)
        last = self.store.last_commit(STREAMED)
        self.path = last.input_key if last else self._fresh()
        noted = self._noted()
        if noted is not None:
            now = self._present().select("path", F.struct("length", "modificationTime").alias("now"))
            if not noted.join(now, "path").where(F.struct("length", "modificationTime") != F.col("now")).isEmpty():
                self.path = self._fresh()
        self.note()

    def _fresh(self) -> str:
        return f"{self.store.root}/state-{new_version()}"

    def _present(self) -> DataFrame:
        try:
            return self.spark.read.format("binaryFile").load(self.source_path).select(*STREAMED_FILES.names)
        except AnalysisException as error:
            if not missing_path(error):
                raise
            return self.spark.createDataFrame([], STREAMED_FILES)

    def _noted(self) -> DataFrame | None:
        paths = [c.tables[STREAMED] for c in self.store.commits() if c.stage == STREAMED and c.input_key == self.path]
        return self.spark.read.schema(STREAMED_FILES).parquet(*paths) if paths else None

    def note(self) -> None:
        """Note the files that are not noted yet."""
        noted, new = self._noted(), self._present()
        if noted is not None:
            new = new.join(noted, "path", "left_anti")
            if new.isEmpty():
                return
        version = new_version()
        self.store.commit(version, STREAMED, self.path, {STREAMED: self.store.write(STREAMED, new, version)})


def run_feed_stream(spark: SparkSession, source_path: str, root: str, settings: Settings = DEFAULT,
                    monthly: bool = False, file_quality: bool = False,
                    max_files_per_trigger: int | None = None, compact_every: int = 50) -> FeedBatchWriter:
    """Process everything available at ``source_path`` and stop; restartable from the
    checkpoint under ``root``. Returns the writer, whose views give the results."""
    writer = FeedBatchWriter(spark, root, settings, monthly=monthly, file_quality=file_quality,
                             compact_every=compact_every)
    with defaults(spark, SMALL_TASKS):
        query = (feed_stream(spark, source_path, max_files_per_trigger).writeStream
                 .foreachBatch(writer)
                 .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
                 .trigger(availableNow=True)
                 .start())
        query.awaitTermination()
    return writer


# Reference SQL (DuckDB) over the stored tables, used by the tests: the streamed monthly
# revenue equals the batch computation over the clean sales.

STREAM_REVENUE_BY_MONTH_SQL = f"""{_sql.WITH_CLEAN}
SELECT invoice_month AS month, {_sql.money('sum(line_total)')} AS revenue, count(DISTINCT invoice_no) AS invoices
FROM clean WHERE invoice_month IS NOT NULL GROUP BY invoice_month"""
