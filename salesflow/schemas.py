"""Declared schemas of the feed, the stage datasets and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight columns that describe a sales line; equality on them defines a duplicate.
FEED_COLUMNS: tuple[str, ...] = (
    "invoice_no", "stock_code", "description", "quantity",
    "invoice_date", "unit_price", "customer_id", "country",
)
DELIVERY_COLUMNS: tuple[str, ...] = ("source_file", "ingest_ts")
DERIVED_COLUMNS: tuple[str, ...] = ("has_customer", "line_total", "invoice_month")

MONEY = T.DecimalType(18, 2)
PRICE = T.DecimalType(12, 4)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_FEED = _struct(
    ("invoice_no", T.StringType()),
    ("stock_code", T.StringType()),
    ("description", T.StringType()),
    ("quantity", T.LongType()),
    ("invoice_date", T.StringType()),
    ("unit_price", T.DoubleType()),
    ("customer_id", T.DoubleType()),
    ("country", T.StringType()),
    ("source_file", T.StringType()),
    ("ingest_ts", T.TimestampType()),
)

_TYPED_LINE = (
    ("invoice_no", T.StringType()),
    ("stock_code", T.StringType()),
    ("description", T.StringType()),
    ("quantity", T.LongType()),
    ("invoice_date", T.TimestampNTZType()),
    ("unit_price", PRICE),
    ("customer_id", T.LongType()),
    ("country", T.StringType()),
)

TYPED_FEED = _struct(*_TYPED_LINE, ("source_file", T.StringType()), ("ingest_ts", T.TimestampType()))

SALES_LINES = _struct(
    *_TYPED_LINE,
    ("has_customer", T.BooleanType()),
    ("line_total", MONEY),
    ("invoice_month", T.StringType()),
)

REJECTED_LINES = _struct(
    *_TYPED_LINE,
    ("has_customer", T.BooleanType()),
    ("reject_reason", T.StringType()),
)

CUSTOMERS = _struct(("customer_id", T.LongType()))
PRODUCTS = _struct(("stock_code", T.StringType()), ("description", T.StringType()),
                   ("is_product", T.IntegerType()))
INVOICES = _struct(("invoice_no", T.StringType()), ("invoice_date", T.TimestampNTZType()),
                   ("customer_id", T.LongType()), ("country", T.StringType()))
INVOICE_ITEMS = _struct(("invoice_no", T.StringType()), ("stock_code", T.StringType()),
                        ("quantity", T.LongType()), ("unit_price", PRICE), ("line_total", MONEY))
CANCELLATION_ITEMS = _struct(("invoice_no", T.StringType()), ("invoice_date", T.TimestampNTZType()),
                             ("customer_id", T.LongType()), ("stock_code", T.StringType()),
                             ("quantity", T.LongType()), ("unit_price", PRICE), ("line_total", MONEY))

# Stored warehouse tables as they are named in a data folder.
WAREHOUSE = {
    "wh_customers": CUSTOMERS,
    "wh_products": PRODUCTS,
    "wh_invoices": INVOICES,
    "wh_invoice_lines": INVOICE_ITEMS,
    "wh_cancel_lines": CANCELLATION_ITEMS,
}

TABLES = {"retail_lines": RAW_FEED, **WAREHOUSE}

QUALITY_REPORT = _struct(
    ("rule_name", T.StringType()), ("dimension", T.StringType()), ("severity", T.StringType()),
    ("rows_checked", T.LongType()), ("rows_failed", T.LongType()), ("pass_rate", T.DoubleType()),
    ("status", T.StringType()),
)
