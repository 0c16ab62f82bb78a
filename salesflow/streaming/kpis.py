"""The monthly dashboard kept current while lines stream in.

Spark's state store remembers the lines seen, so that a copy counts once however late it comes. The new
lines of a batch are summed per document and stored. The dashboard adds these sums up: a late line may
move its whole invoice into another month, and a batch costs as much as its own lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.config import DEFAULT, Settings
from salesflow.functions import money, month_label, percent, round_half_up_div, to_cents
from salesflow.operators import clean
from salesflow.operators import reference_sql as _sql
from salesflow.schemas import FEED_COLUMNS
from salesflow.session import SMALL_TASKS, defaults
from salesflow.sources.snapshots import SnapshotStore, new_version
from salesflow.streaming.feed import feed_stream

# What the new lines of a batch add to a document; those of a cancellation by the month they were made in.
DOCUMENTS = T.StructType([
    T.StructField("invoice_no", T.StringType()), T.StructField("cancelled", T.BooleanType()), T.StructField("month", T.StringType()),
    T.StructField("earliest", T.TimestampNTZType()), T.StructField("cents", T.LongType())])
_DIGEST = ("_digest_1", "_digest_2")
# The lines seen outgrow the memory of the executors, so they are kept on disk.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
BATCH = "batch"


def document_lines(raw: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Clean and cancellation lines of a feed, copies included, as the dashboard needs them."""
    typed = clean.type_feed(clean.map_na_tokens(raw, settings.feed), settings.feed)
    routed = clean.route_lines(typed.select(*FEED_COLUMNS)).where(F.col("route") != clean.REJECTED)
    return routed.select("invoice_no", (F.col("route") == clean.CANCELLATION).alias("cancelled"), "invoice_date",
                         F.coalesce(to_cents(F.col("line_total")), F.lit(0)).cast("long").alias("cents"),
                         *[F.xxhash64(F.lit(seed), *[F.struct(F.col(c).isNull(), c) for c in FEED_COLUMNS]).alias(name)
                           for seed, name in enumerate(_DIGEST)])


def sum_documents(lines: DataFrame) -> DataFrame:
    """What distinct lines add to each document."""
    month = F.when(F.col("cancelled"), month_label(F.col("invoice_date")))
    return lines.groupBy("invoice_no", "cancelled", month.alias("month")).agg(
        F.min("invoice_date").alias("earliest"), F.sum("cents").alias("cents"))


def run_kpi_stream(spark: SparkSession, source_path: str, root: str, settings: Settings = DEFAULT,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in everything that is new at ``source_path`` and return the dashboard.

    Restarts go on from the checkpoint under ``root``; a batch that is run again is stored once."""
    store = SnapshotStore(spark, f"{root.rstrip('/')}/documents")

    def keep(batch: DataFrame, number: int) -> None:
        if store.last_commit(BATCH, str(number)) is None:
            version = new_version()
            store.commit(version, BATCH, str(number), {f"batch-{number}": store.write(BATCH, sum_documents(batch), version)})
    lines = document_lines(feed_stream(spark, source_path, max_files_per_trigger), settings).dropDuplicates(list(_DIGEST))
    with defaults(spark, SMALL_TASKS | STATE_ON_DISK):
        lines.writeStream.foreachBatch(keep).option(
            "checkpointLocation", f"{root.rstrip('/')}/_checkpoint").trigger(availableNow=True).start().awaitTermination()
    paths = list(store.current().values())
    return dashboard(spark.read.schema(DOCUMENTS).parquet(*paths) if paths else spark.createDataFrame([], DOCUMENTS))


def dashboard(documents: DataFrame) -> DataFrame:
    """One row per month with an invoice or a cancellation line."""
    # A whole invoice counts in the month of its earliest line.
    invoices = documents.where("not cancelled").groupBy("invoice_no").agg(F.min("earliest").alias("earliest"), F.sum("cents").alias("cents"))
    sold = invoices.groupBy(month_label(F.col("earliest")).alias("month")).agg(F.sum("cents").alias("gross"), F.count("*").alias("invoices"))
    back = documents.where("cancelled").groupBy("month").agg(F.sum("cents").alias("cancelled"), F.count_distinct("invoice_no").alias("documents"))
    months = sold.unionByName(back, allowMissingColumns=True).groupBy("month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("gross", "cancelled", "invoices", "documents")])
    average = round_half_up_div(F.col("gross"), F.col("invoices"))

    def amount(cents: Column) -> Column:
        return money(cents.cast("decimal(38,0)") / 100)
    return months.select(
        "month", amount(F.col("gross")).alias("gross_revenue"), amount(F.col("cancelled")).alias("cancellations"),
        amount(F.col("gross") + F.col("cancelled")).alias("net_revenue"), F.col("invoices").alias("normal_invoices"),
        amount(average).alias("avg_order_value"), F.col("documents").alias("cancelled_invoices"),
        percent(F.col("documents"), F.col("invoices") + F.col("documents")).alias("cancellation_rate_pct"))


# Reference SQL (DuckDB) over the stored tables, used by the tests.
STREAM_MONTHLY_KPIS_SQL = f"""{_sql.WITH_CLEAN},
docs AS (SELECT strftime(min(invoice_date), '%Y-%m') AS month, coalesce(sum(line_total), 0) AS gross, 0 AS back, 1 AS sold, NULL AS document
         FROM clean GROUP BY invoice_no
         UNION ALL SELECT strftime(invoice_date, '%Y-%m'), 0, coalesce(line_total, 0), 0, invoice_no FROM cancels),
m AS (SELECT month, sum(gross) AS gross, sum(back) AS back, sum(sold) AS sold, count(DISTINCT document) AS documents FROM docs GROUP BY month)
SELECT month, {_sql.money('gross')} AS gross_revenue, {_sql.money('back')} AS cancellations, {_sql.money('gross + back')} AS net_revenue,
       CAST(sold AS BIGINT) AS normal_invoices, {_sql.money('CAST(gross / nullif(sold, 0) AS DECIMAL(28,8))')} AS avg_order_value,
       documents AS cancelled_invoices, {_sql.pct('documents', 'CAST(sold + documents AS BIGINT)')} AS cancellation_rate_pct
FROM m"""
