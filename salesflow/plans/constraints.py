"""The stored warehouse written anew under its keys and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesflow.operators import integrity
from salesflow.plans.stages import WAREHOUSE_TABLES
from salesflow.sources.snapshots import SnapshotStore

OUTCOME_ROWS = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("outcome", T.StringType()),
                             T.StructField("rows", T.LongType())])


def enforce(spark: SparkSession, tables: dict[str, DataFrame], store: SnapshotStore, version: str, key: str) -> DataFrame:
    """Write customers, products, invoices and invoice items, each split into kept and refused rows.

    Parents go first, and children are held against the parents as they were written, so a refusal
    passes on to the rows that refer to it. Each table is written once, in one folder per outcome;
    ``<table>`` is published as the kept rows and ``<table>_refused`` as all rows with their outcome.
    Returns the rows of each table and outcome."""
    kept: dict[str, DataFrame] = {}
    paths, counts = {}, []

    def write(name: str, judged: DataFrame) -> None:
        schema = WAREHOUSE_TABLES[name]
        path = store.write(f"judged_{name}", judged.select(*schema.names, "outcome"), version, partition_by=("outcome",))
        paths.update({name: f"{path}/outcome={integrity.KEPT}", f"{name}_refused": path})
        kept[name] = store.read(name, schema, paths[name])
        written = spark.read.schema(T.StructType([*schema.fields, T.StructField("outcome", T.StringType())])).parquet(path)
        rows = {r["outcome"]: r["count"] for r in written.groupBy("outcome").count().collect()}
        counts.extend((name, outcome, n) for outcome, n in ({integrity.KEPT: 0} | rows).items())

    write("customers", integrity.judge_rows(tables["customers"], ("customer_id",)))
    write("products", integrity.judge_rows(tables["products"], ("stock_code",), (F.col("description").asc_nulls_last(), F.col("is_product"))))
    write("invoices", integrity.judge_rows(
        tables["invoices"], ("invoice_no",), (F.col("invoice_date").asc_nulls_last(), F.col("customer_id"), F.col("country")),
        parents={"customer_id": kept["customers"]}))
    write("invoice_items", integrity.judge_rows(
        tables["invoice_items"], failed=(F.col("quantity") <= 0) | (F.col("unit_price") <= 0),
        parents={"invoice_no": kept["invoices"], "stock_code": kept["products"]}))
    store.commit(version, "constraints", key, paths)
    return spark.createDataFrame(counts, OUTCOME_ROWS)


# Reference SQL (DuckDB) over the stored tables, used by the tests.
OUTCOME_ROWS_SQL = """
WITH i AS (SELECT *, CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM wh_customers WHERE customer_id IS NOT NULL)
                          THEN 'missing_parent' ELSE 'kept' END AS o FROM wh_invoices),
good AS (SELECT DISTINCT invoice_no FROM i WHERE o = 'kept'),
l AS (SELECT CASE WHEN coalesce(quantity <= 0, false) OR coalesce(unit_price <= 0, false) THEN 'check_failed'
                  WHEN (invoice_no IS NOT NULL AND invoice_no NOT IN (SELECT invoice_no FROM good WHERE invoice_no IS NOT NULL))
                    OR (stock_code IS NOT NULL AND stock_code NOT IN (SELECT stock_code FROM wh_products WHERE stock_code IS NOT NULL))
                  THEN 'missing_parent' ELSE 'kept' END AS o FROM wh_invoice_lines),
counted AS (
  SELECT 'customers' AS table_name, 'kept' AS outcome, count(DISTINCT customer_id) AS rows FROM wh_customers
  UNION ALL SELECT 'customers', 'duplicate_key', count(*) - count(DISTINCT customer_id) FROM wh_customers
  UNION ALL SELECT 'products', 'kept', count(DISTINCT stock_code) FROM wh_products
  UNION ALL SELECT 'products', 'duplicate_key', count(*) - count(DISTINCT stock_code) FROM wh_products
  UNION ALL SELECT 'invoices', 'kept', count(*) FROM good
  UNION ALL SELECT 'invoices', 'missing_parent', count_if(o = 'missing_parent') FROM i
  UNION ALL SELECT 'invoices', 'duplicate_key', count_if(o = 'kept') - (SELECT count(*) FROM good) FROM i
  UNION ALL SELECT 'invoice_items', o, count(*) FROM l GROUP BY o)
SELECT * FROM counted WHERE rows > 0 OR outcome = 'kept'"""
