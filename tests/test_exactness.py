"""Values at the edge of what is accepted, with fixed expected results. All lines are made up."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from salesflow.functions.dates import ISO_PATTERN, parse_local_datetime
from salesflow.functions.text import full_match
from salesflow.operators.profile import profile_numeric
from salesflow.sources.csv import read_csv, read_feed_csv, write_csv


@pytest.mark.parametrize("text", ["2024-01-01 10:00:5Z", "2024-01-01 10:00:0 ", "2024-01-01 1a:00:00", "2024-13-01 10:00:00"])
def test_malformed_dates_fail(spark, text):
    df = spark.createDataFrame([(text,)], "d string").select(parse_local_datetime(F.col("d"), [("", ISO_PATTERN)], "date"))
    with pytest.raises(Exception):
        df.collect()


def test_tiny_prices_keep_their_mean(spark):
    rows = spark.createDataFrame([(1, 0.00004), (2, 0.00004), (3, None)], "quantity long, unit_price double")
    found = {r["column_name"]: r for r in profile_numeric(rows).collect()}
    assert found["unit_price"]["mean"] == found["unit_price"]["max"] == 0.00004
    assert found["quantity"]["mean"] == 2


def test_a_final_line_break_is_part_of_the_value(spark):
    df = spark.createDataFrame([("10000001",), ("10000001\n",), (None,)], "v string")
    assert [r[0] for r in df.select(full_match(F.col("v"), "^[0-9]{8}$")).collect()] == [True, False, False]


def test_stage_csv_keeps_empty_text_breaks_and_quotes(spark):
    values = [None, "", " ", 'a "b", c', "two\nlines", "two\r\nlines", '"', ",", "é\t"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "n long, v string")
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(df, path)
    assert [r["v"] for r in read_csv(spark, path, df.schema).orderBy("n").collect()] == values


def test_exports_with_another_column_order_are_refused(spark):
    folder = tempfile.mkdtemp(prefix="exports-")
    for name, columns in (("a.csv", "InvoiceNo,StockCode"), ("b.csv", "StockCode,InvoiceNo")):
        with open(f"{folder}/{name}", "w") as out:
            out.write(columns + ",Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n10000001,X1,Invented,1,2024-01-01 10:00:00,1.5,7,France\n")
    with pytest.raises(Exception):
        read_feed_csv(spark, folder).collect()
