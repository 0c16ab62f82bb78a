"""Integrity checks: invoice consistency before loading, keys and constraints of the stored
warehouse, and the comparison of a feed with what is already stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.config import DEFAULT
from salesflow.functions import seconds_between
from salesflow.operators import reference_sql as _sql
from salesflow.operators.model import invoice_summary

PASS, FAIL = "PASS", "FAIL"


def _summary(clean_or_summary: DataFrame) -> DataFrame:
    if "conflicting" in clean_or_summary.columns:
        return clean_or_summary
    return invoice_summary(clean_or_summary)


def invoice_conflicts(clean: DataFrame) -> DataFrame:
    """Invoices whose lines carry more than one customer or country (NULL is a value),
    with the exact numbers of distinct customers and countries.

    Conflicting invoices are found with plain aggregates; the distinct counts are then
    computed for those invoices only."""
    flagged = invoice_summary(clean).filter("conflicting").select("invoice_no")
    lines = clean.join(flagged, "invoice_no", "left_semi")
    counted = lines.groupBy("invoice_no").agg(
        F.count_distinct(F.struct("customer_id")).cast("bigint").alias("customers"),
        F.count_distinct(F.struct("country")).cast("bigint").alias("countries"))
    return counted.filter((F.col("customers") > 1) | (F.col("countries") > 1))


def invoice_time_gaps(clean_or_summary: DataFrame,
                      max_gap_seconds: int = DEFAULT.max_invoice_gap_seconds) -> DataFrame:
    """How many invoices have lines at different times, the largest spread in seconds and
    whether it stays within ``max_gap_seconds``."""
    s = _summary(clean_or_summary)
    gaps = s.select(seconds_between(F.col("invoice_date"), F.col("last_date")).alias("gap"))
    return gaps.agg(
        F.count_if(F.col("gap") > 0).alias("invoices_with_several_times"),
        F.max("gap").cast("bigint").alias("max_gap_seconds"),
    ).withColumn("status", F.when(F.col("max_gap_seconds") > max_gap_seconds, FAIL).otherwise(PASS))


def _orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str, relation: str) -> DataFrame:
    # Count child rows per key first, so the anti join moves one row per distinct key.
    per_key = child.filter(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("rows"))
    keys = parent.select(F.col(pk).alias(fk)).filter(F.col(fk).isNotNull()).distinct()
    return per_key.join(keys, fk, "left_anti").select(
        F.lit(relation).alias("relation"), F.col(fk).cast("string").alias("missing_key"),
        F.col("rows").cast("bigint"))


def foreign_key_check(invoices: DataFrame, items: DataFrame, customers: DataFrame,
                      products: DataFrame) -> DataFrame:
    """Orphan references: header customers, item invoices and item stock codes that have
    no parent row. NULL references are allowed. No rows means no orphans."""
    return (_orphans(invoices, "customer_id", customers, "customer_id",
                     "invoices.customer_id->customers")
            .unionByName(_orphans(items, "invoice_no", invoices, "invoice_no",
                                  "invoice_items.invoice_no->invoices"))
            .unionByName(_orphans(items, "stock_code", products, "stock_code",
                                  "invoice_items.stock_code->products")))


def _surplus(df: DataFrame, key: str, name: str) -> DataFrame:
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("violations")
                      ).select(F.lit(name).alias("constraint_name"), "violations")


KEPT, CHECK_FAILED, MISSING_PARENT, DUPLICATE_KEY = "kept", "check_failed", "missing_parent", "duplicate_key"


def judge_rows(table: DataFrame, key: tuple[str, ...] = (), first: tuple[Column, ...] = (), failed: Column | None = None,
               parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Add ``outcome`` to every row: ``kept``, or the first constraint that it breaks.

    ``failed`` marks rows that fail a check. ``parents`` has, per referencing column, a table with the
    kept keys in its only column; NULL refers to nothing. Of the rows left with one ``key``, the one that
    comes ``first`` stays; rows with a NULL key all do."""
    missing = F.lit(False)
    for i, (column, parent) in enumerate((parents or {}).items()):
        known = parent.select(F.col(parent.columns[0]).alias(f"_parent{i}")).where(f"_parent{i} is not null").distinct()
        table = table.join(known, F.col(column) == F.col(f"_parent{i}"), "left")
        missing = missing | (F.col(column).isNotNull() & F.col(f"_parent{i}").isNull())
    failed = F.lit(False) if failed is None else F.coalesce(failed, F.lit(False))
    judged = table.withColumn("outcome", F.when(failed, CHECK_FAILED).when(missing, MISSING_PARENT).otherwise(KEPT)).drop(
        *(f"_parent{i}" for i in range(len(parents or {}))))
    if not key:
        return judged
    turn = F.row_number().over(Window.partitionBy("outcome", *key).orderBy(*(first or key)))
    return judged.withColumn("_turn", turn).withColumn("outcome", F.when(
        (F.col("outcome") == KEPT) & (F.col("_turn") > 1) & F.col(key[0]).isNotNull(), DUPLICATE_KEY).otherwise(F.col("outcome"))).drop("_turn")


def constraint_check(products: DataFrame, customers: DataFrame, invoices: DataFrame,
                     items: DataFrame) -> DataFrame:
    """Violations of the warehouse constraints: unique keys, a non-NULL product flag and
    positive item quantities and prices (NULL passes, as in a check constraint)."""
    flag = products.agg(F.count_if(F.col("is_product").isNull()).cast("bigint").alias("violations")
                        ).select(F.lit("products.is_product not null").alias("constraint_name"),
                                 "violations")
    item_checks = items.agg(
        F.count_if(F.col("quantity") <= 0).cast("bigint").alias("q"),
        F.count_if(F.col("unit_price") <= 0).cast("bigint").alias("p"),
    ).select(F.inline(F.array(
        F.struct(F.lit("invoice_items.quantity positive").alias("constraint_name"),
                 F.col("q").alias("violations")),
        F.struct(F.lit("invoice_items.unit_price positive").alias("constraint_name"),
                 F.col("p").alias("violations")))))
    return (_surplus(products, "stock_code", "products.stock_code unique")
            .unionByName(_surplus(customers, "customer_id", "customers.customer_id unique"))
            .unionByName(_surplus(invoices, "invoice_no", "invoices.invoice_no unique"))
            .unionByName(flag).unionByName(item_checks))


def product_split(products: DataFrame) -> DataFrame:
    """Stored products per product flag, NULL flag first."""
    return (products.groupBy("is_product").agg(F.count(F.lit(1)).alias("products"))
            .orderBy(F.asc_nulls_first("is_product")))


ITEM_VALUE = ("stock_code", "quantity", "unit_price", "line_total")


def redelivered_invoices(clean: DataFrame, invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Feed invoices that are already stored, with stored and feed line counts and whether
    the lines differ as multisets of (stock_code, quantity, unit_price, line_total)."""
    stored_ids = invoices.select("invoice_no").distinct()
    feed = clean.join(stored_ids, "invoice_no", "left_semi")
    feed_ids = feed.select("invoice_no").distinct()
    stored = items.join(feed_ids, "invoice_no", "left_semi")
    key = ["invoice_no", *ITEM_VALUE]
    f = feed.groupBy(*key).agg(F.count(F.lit(1)).alias("feed_n")).alias("f")
    s = stored.groupBy(*key).agg(F.count(F.lit(1)).alias("stored_n")).alias("s")
    cond = None
    for c in key:
        eq = F.col(f"f.{c}").eqNullSafe(F.col(f"s.{c}"))
        cond = eq if cond is None else cond & eq
    both = f.join(s, cond, "full").select(
        F.coalesce(F.col("f.invoice_no"), F.col("s.invoice_no")).alias("invoice_no"),
        F.coalesce(F.col("feed_n"), F.lit(0)).alias("feed_n"),
        F.coalesce(F.col("stored_n"), F.lit(0)).alias("stored_n"))
    return both.groupBy("invoice_no").agg(
        F.sum("stored_n").cast("bigint").alias("stored_lines"),
        F.sum("feed_n").cast("bigint").alias("feed_lines"),
        F.max(F.col("stored_n") != F.col("feed_n")).alias("changed"))


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the stored tables, used by the tests.

INVOICE_CONFLICTS_SQL = f"""{_sql.WITH_CLEAN},
c AS (SELECT invoice_no, count(DISTINCT coalesce(CAST(customer_id AS VARCHAR), '<null>')) AS customers,
             count(DISTINCT CASE WHEN country IS NULL THEN '<null>' ELSE 'v' || country END) AS countries
      FROM clean GROUP BY invoice_no)
SELECT * FROM c WHERE customers > 1 OR countries > 1"""

INVOICE_TIME_GAPS_SQL = f"""{_sql.WITH_CLEAN},
g AS (SELECT invoice_no, date_diff('second', min(invoice_date), max(invoice_date)) AS gap
      FROM clean GROUP BY invoice_no)
SELECT count_if(gap > 0) AS invoices_with_several_times, CAST(max(gap) AS BIGINT) AS max_gap_seconds,
       CASE WHEN max(gap) > 3600 THEN 'FAIL' ELSE 'PASS' END AS status FROM g"""

FOREIGN_KEY_CHECK_SQL = """
SELECT 'invoices.customer_id->customers' AS relation, CAST(customer_id AS VARCHAR) AS missing_key, count(*) AS rows
FROM wh_invoices WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM wh_customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'invoice_items.invoice_no->invoices', invoice_no, count(*) FROM wh_invoice_lines
WHERE invoice_no IS NOT NULL AND invoice_no NOT IN (SELECT invoice_no FROM wh_invoices WHERE invoice_no IS NOT NULL)
GROUP BY invoice_no
UNION ALL
SELECT 'invoice_items.stock_code->products', stock_code, count(*) FROM wh_invoice_lines
WHERE stock_code IS NOT NULL AND stock_code NOT IN (SELECT stock_code FROM wh_products WHERE stock_code IS NOT NULL)
GROUP BY stock_code"""

CONSTRAINT_CHECK_SQL = """
SELECT 'products.stock_code unique' AS constraint_name,
       CAST((SELECT count(*) FROM wh_products WHERE stock_code IS NOT NULL)
            - (SELECT count(DISTINCT stock_code) FROM wh_products) AS BIGINT) AS violations
UNION ALL SELECT 'customers.customer_id unique',
       CAST((SELECT count(*) FROM wh_customers WHERE customer_id IS NOT NULL)
            - (SELECT count(DISTINCT customer_id) FROM wh_customers) AS BIGINT)
UNION ALL SELECT 'invoices.invoice_no unique',
       CAST((SELECT count(*) FROM wh_invoices WHERE invoice_no IS NOT NULL)
            - (SELECT count(DISTINCT invoice_no) FROM wh_invoices) AS BIGINT)
UNION ALL SELECT 'products.is_product not null', (SELECT count_if(is_product IS NULL) FROM wh_products)
UNION ALL SELECT 'invoice_items.quantity positive', (SELECT count_if(quantity <= 0) FROM wh_invoice_lines)
UNION ALL SELECT 'invoice_items.unit_price positive', (SELECT count_if(unit_price <= 0) FROM wh_invoice_lines)"""

PRODUCT_SPLIT_SQL = "SELECT is_product, count(*) AS products FROM wh_products GROUP BY is_product ORDER BY is_product NULLS FIRST"

REDELIVERED_INVOICES_SQL = f"""{_sql.WITH_CLEAN},
both_ids AS (SELECT DISTINCT invoice_no FROM clean WHERE invoice_no IN (SELECT invoice_no FROM wh_invoices)),
f AS (SELECT invoice_no, stock_code, quantity, unit_price, line_total, count(*) AS n FROM clean
      WHERE invoice_no IN (SELECT invoice_no FROM both_ids) GROUP BY ALL),
s AS (SELECT invoice_no, stock_code, quantity, unit_price, line_total, count(*) AS n FROM wh_invoice_lines
      WHERE invoice_no IN (SELECT invoice_no FROM both_ids) GROUP BY ALL),
j AS (SELECT coalesce(f.invoice_no, s.invoice_no) AS invoice_no, coalesce(f.n, 0) AS fn, coalesce(s.n, 0) AS sn
      FROM f FULL JOIN s ON f.invoice_no IS NOT DISTINCT FROM s.invoice_no
        AND f.stock_code IS NOT DISTINCT FROM s.stock_code AND f.quantity IS NOT DISTINCT FROM s.quantity
        AND f.unit_price IS NOT DISTINCT FROM s.unit_price AND f.line_total IS NOT DISTINCT FROM s.line_total)
SELECT invoice_no, CAST(sum(sn) AS BIGINT) AS stored_lines, CAST(sum(fn) AS BIGINT) AS feed_lines,
       bool_or(sn <> fn) AS changed FROM j GROUP BY invoice_no"""
