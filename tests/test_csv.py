"""CSV feed reading, stage CSV round trips and SQL report files."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from salesflow.operators import clean
from salesflow.plans import stages
from salesflow.schemas import SALES_LINES
from salesflow.sources.csv import read_csv, read_feed_csv
from salesflow.sources.snapshots import SnapshotStore, new_version
from salesflow.sources.tables import read_feed
from tests.builders import line, write_data_dir

# A made-up till export with a quoted field holding a doubled quote and a comma, an NA
# token, a whole customer number written as a float and the short date layout.
EXPORT = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
    '70000001,90001X,"7"" DISC, RED",4,3/9/2024 7:05,1.95,40012.0,Norway\n'
    "70000002,90002,NA,8,2024-03-09 07:30:00,2.05,,France\n"
)


def test_raw_csv_keeps_quotes_and_maps_tokens(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "export_1.csv"), "w", encoding="utf-8") as handle:
        handle.write(EXPORT)
    raw = read_feed_csv(spark, folder)
    rows = {r.invoice_no: r for r in raw.collect()}
    assert rows["70000001"].description == '7" DISC, RED'
    assert rows["70000002"].description is None
    assert rows["70000001"].customer_id == 40012.0 and rows["70000002"].customer_id is None
    assert rows["70000001"].source_file == "export_1.csv"
    typed = {r.invoice_no: r for r in clean.type_feed(raw).collect()}
    assert str(typed["70000001"].invoice_date) == "2024-03-09 07:05:00"
    assert typed["70000001"].customer_id == 40012
    assert typed["70000001"].unit_price == Decimal("1.9500")


def test_stage_csv_round_trip_is_lossless(spark):
    rows = [line(), line(description=' a "quoted", padded  ', customer_id=None),
            line(invoice_no="C10000002", quantity=-1, invoice_date=None), line(unit_price=0.125, quantity=1),
            line(invoice_no="10000009", description="", quantity=0), line(description="two\nlines")]
    folder = write_data_dir(spark, tempfile.mkdtemp(prefix="data-") + "/d", rows)
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="store-"))
    stages.run_clean(spark, read_feed(spark, folder), store, new_version(), "k")
    paths = stages.export_stage_csv(store, new_version(), "k")
    for name, schema in stages.STAGE_DATASETS.items():
        parquet = {tuple(r) for r in store.read(name, schema).collect()}
        again = {tuple(r) for r in read_csv(spark, paths[f"{name}_csv"], schema).collect()}
        assert again == parquet


def test_sql_report_files_run_in_name_order(spark):
    folder = write_data_dir(spark, tempfile.mkdtemp(prefix="data-") + "/d", [line()])
    sql_dir = tempfile.mkdtemp(prefix="sql-")
    with open(os.path.join(sql_dir, "02_b.sql"), "w") as handle:
        handle.write("SELECT invoice_no, sum(line_total) AS revenue FROM invoice_items GROUP BY invoice_no")
    with open(os.path.join(sql_dir, "01_a.sql"), "w") as handle:
        handle.write("SELECT count(*) AS n FROM products")
    from salesflow.sources.tables import read_table
    tables = {"invoice_items": read_table(spark, folder, "wh_invoice_lines"),
              "products": read_table(spark, folder, "wh_products")}
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="store-"))
    out = [tuple(r) for r in stages.run_sql_reports(spark, store, new_version(), "k", tables,
                                                    [os.path.join(sql_dir, f) for f in os.listdir(sql_dir)]).collect()]
    assert out == [("a", 1), ("b", 0)]


def test_shipped_report_sql_equals_the_dataframe_reports(spark, sf01):
    from salesflow.sources.tables import read_tables
    inv, items, canc, prod, cust = read_tables(spark, sf01, "wh_invoices", "wh_invoice_lines",
                                               "wh_cancel_lines", "wh_products", "wh_customers")
    views = {"invoices": inv, "invoice_items": items, "cancellation_items": canc, "products": prod,
             "customers": cust}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    built = stages.build_reports(inv, items, canc, prod)
    for path in stages.report_sql_files():
        stem = os.path.basename(path)[3:-4]  # without the ordering number
        with open(path) as handle:
            from_sql = spark.sql(handle.read())
        assert [tuple(r) for r in from_sql.collect()] == [tuple(r) for r in built[stem].collect()], stem


def test_local_time_in_a_daylight_saving_gap_survives_any_session_zone(spark):
    # 01:30 on 2024-03-31 does not exist in London (clocks jump from 01:00 to 02:00); the
    # date is local and must come back unchanged.
    rows = [line(invoice_date="2024-03-31 01:30:00")]
    folder = write_data_dir(spark, tempfile.mkdtemp(prefix="data-") + "/d", rows)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        store = SnapshotStore(spark, tempfile.mkdtemp(prefix="store-"))
        stages.run_clean(spark, read_feed(spark, folder), store, new_version(), "k")
        paths = stages.export_stage_csv(store, new_version(), "k")
        back = read_csv(spark, paths["sales_clean_csv"], SALES_LINES).collect()[0]
        assert str(back.invoice_date) == "2024-03-31 01:30:00"
        assert back.invoice_month == "2024-03"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
