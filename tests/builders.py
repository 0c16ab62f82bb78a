"""Small hand-built inputs for the tests.

All rows here are made up for the tests: invented invoices, codes, customers and files.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from salesflow.schemas import RAW_FEED, WAREHOUSE

LANDED = dt.datetime(2024, 7, 2, 2, 0, 0)

# The base line of most cases: one sale of two mugs.
BASE = {
    "invoice_no": "10000001", "stock_code": "10001", "description": "MUG", "quantity": 2,
    "invoice_date": "2024-01-10 09:00:00", "unit_price": 1.50, "customer_id": 12001.0,
    "country": "France", "source_file": "pos_export_1.csv", "ingest_ts": LANDED,
}


def line(**changes) -> tuple:
    row = {**BASE, **changes}
    return tuple(row[f.name] for f in RAW_FEED.fields)


def feed(spark: SparkSession, *rows: tuple) -> DataFrame:
    return spark.createDataFrame(list(rows), RAW_FEED)


def write_data_dir(spark: SparkSession, folder: str, retail_lines: list[tuple] | None = None,
                   **warehouse: list[tuple]) -> str:
    """Write the given tables as ``<folder>/<name>.parquet``; missing wh_ tables are empty."""
    os.makedirs(folder, exist_ok=True)
    feed(spark, *(retail_lines or [])).coalesce(1).write.mode("errorifexists").parquet(
        f"{folder}/retail_lines.parquet")
    for name, schema in WAREHOUSE.items():
        spark.createDataFrame(warehouse.get(name, []), schema).coalesce(1).write.mode(
            "errorifexists").parquet(f"{folder}/{name}.parquet")
    return folder
