"""Cancellations traced to the sales they reverse, and to later sales that make up for them.

A customer's sales of one product form a stack: each cancellation returns units to the latest sale
made by then that still has some, so that every refund can be counted against its invoice and month.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RETURNS = ("invoice_no string, customer_id long, stock_code string, sale_invoice_no string, sale_date timestamp_ntz, "
           "units long, amount double")


def cancelled_units(cancels: DataFrame) -> DataFrame:
    """One row per cancellation document, customer and stock code, NULL being a value of its own:
    earliest date, units as a positive number, and amount."""
    return cancels.groupBy("invoice_no", "customer_id", "stock_code").agg(
        F.min("invoice_date").alias("at"), F.coalesce(-F.sum("quantity"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("line_total"), F.lit(0)).cast("double").alias("amount"))


def sold_units(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """Units sold per invoice and stock code, with the customer and date of the invoice header.

    Of several headers of an invoice the earliest counts, then the smallest customer; NULL is last."""
    first = F.min(F.struct(F.col("invoice_date").isNull(), F.col("invoice_date").alias("at"), F.col("customer_id").isNull(),
                           F.col("customer_id").alias("customer_id")))
    headers = invoices.groupBy("invoice_no").agg(first.alias("first")).select("invoice_no", "first.at", "first.customer_id")
    sold = items.groupBy("invoice_no", "stock_code").agg(F.sum("quantity").alias("units"))
    return sold.join(headers, "invoice_no")


def _take_back(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk through sales and cancellations, ordered by customer, code and time, with a stack of the
    sales that still have units. Only that stack is kept, across frames, not a customer's whole history."""
    whose, stack = None, []
    for frame in frames:
        rows = []
        for customer, code, at, is_cancellation, invoice, units, amount in frame.itertuples(index=False, name=None):
            if (customer, code) != whose:
                whose, stack = (customer, code), []
            if not is_cancellation:
                stack.append([invoice, at, units])
                continue
            left = units
            while left and stack:
                sale = stack[-1]
                back = min(left, sale[2])
                rows.append((invoice, customer, code, sale[0], sale[1], back, amount * back / units))
                left -= back
                sale[2] -= back
                if not sale[2]:
                    stack.pop()
            if left:
                rows.append((invoice, customer, code, None, pd.NaT, left, amount * left / units))
        yield pd.DataFrame(rows, columns=["invoice_no", "customer_id", "stock_code", "sale_invoice_no", "sale_date", "units", "amount"]
                           ).astype({"sale_date": "datetime64[us]"})


def match_cancellations(invoices: DataFrame, items: DataFrame, cancels: DataFrame) -> DataFrame:
    """One row per cancellation and sale it returns units to, and one without a sale for units that
    no earlier sale explains.

    Cancellations are taken by date, then number. Each returns units to sales of the same customer and
    exact code made no later, latest first. Its amount is shared by units. Cancellations without
    customer, code, date or positive units match nothing and keep one row. Only sales of products that
    the customer also cancelled are sorted; each pair of customer and code is walked through in order.
    """
    key = ["customer_id", "stock_code"]
    returned = cancelled_units(cancels)
    traceable = F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & F.col("at").isNotNull() & (F.col("units") > 0)
    known = returned.where(traceable)
    sales = sold_units(invoices, items).where("units > 0 and at is not null").join(known.select(*key).distinct(), key, "left_semi")
    columns = [*key, "at", "is_cancellation", "invoice_no", "units", "amount"]
    events = known.withColumn("is_cancellation", F.lit(True)).select(*columns).union(
        sales.withColumn("is_cancellation", F.lit(False)).withColumn("amount", F.lit(0.0)).select(*columns))
    matched = events.repartition(*key).sortWithinPartitions(*columns[:5]).mapInPandas(_take_back, RETURNS)
    rest = returned.where(~traceable).select("invoice_no", *key, F.lit(None).cast("string").alias("sale_invoice_no"),
                                             F.lit(None).cast("timestamp_ntz").alias("sale_date"), "units", "amount")
    return matched.union(rest)


def rebooked_cancellations(invoices: DataFrame, items: DataFrame, cancels: DataFrame, days: int = 7) -> DataFrame:
    """Every cancellation with the sales of the same product to the same customer within ``days`` after it.

    No cancellation is paired with its sales. Sales and both ends of each cancellation's time span are
    put in one order per customer and code, and running totals at the ends are subtracted."""
    key = ["customer_id", "stock_code"]
    returned = cancelled_units(cancels)
    known = returned.where("customer_id is not null and stock_code is not null and at is not null")
    sales = sold_units(invoices, items).where("units > 0 and at is not null").join(known.select(*key).distinct(), key, "left_semi")
    last = F.col("at") + F.make_dt_interval(F.lit(days))
    nothing = F.lit(None)
    # Of events at one time, a span begins before a sale and ends after it, so that both limits count.
    events = known.select(*key, "invoice_no", "units", F.inline(F.array(
        F.struct(F.col("at").alias("time"), F.lit(0).alias("turn")), F.struct(last.alias("time"), F.lit(2).alias("turn")))),
        nothing.cast("long").alias("sold"), nothing.cast("timestamp_ntz").alias("sold_at")).union(
        sales.select(*key, nothing.cast("string"), nothing.cast("long"), "at", F.lit(1), "units", "at"))
    upward, downward = Window.partitionBy(*key).orderBy("time", "turn"), Window.partitionBy(*key).orderBy(F.desc("time"), F.desc("turn"))
    totals = events.select("*", F.count("sold").over(upward).alias("sales"), F.coalesce(F.sum("sold").over(upward), F.lit(0)).alias("total"),
                           F.min("sold_at").over(downward).alias("next_sale")).where("sold is null")
    later, rebooked = F.max("sales") - F.min("sales"), F.max("total") - F.min("total")
    counted = totals.groupBy("invoice_no", *key).agg(
        F.min("time").alias("cancelled_at"), F.max("units").alias("units"), later.alias("later_sales"),
        F.when(later > 0, F.min("next_sale")).alias("first_later_sale"), rebooked.alias("sold"))
    rest = returned.where("customer_id is null or stock_code is null or at is null").select(
        "invoice_no", *key, "at", "units", F.lit(0), nothing, F.lit(0))
    return counted.union(rest).withColumn("rebooked_units", F.greatest(F.least("units", "sold"), F.lit(0))).drop("sold")


# Reference SQL (DuckDB) over the stored tables, used by the tests.
REBOOKED_CANCELLATIONS_SQL = """
WITH c AS (SELECT invoice_no, customer_id, stock_code, min(invoice_date) AS t, CAST(coalesce(-sum(quantity), 0) AS BIGINT) AS units
           FROM wh_cancel_lines GROUP BY ALL),
h AS (SELECT invoice_no, invoice_date, customer_id FROM wh_invoices
      QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY invoice_date NULLS LAST, customer_id NULLS LAST) = 1),
s AS (SELECT invoice_no, stock_code, sum(quantity) AS units, any_value(invoice_date) AS t, any_value(customer_id) AS customer_id
      FROM wh_invoice_lines JOIN h USING (invoice_no) GROUP BY ALL HAVING sum(quantity) > 0)
SELECT c.invoice_no, c.customer_id, c.stock_code, c.t AS cancelled_at, c.units, count(s.t) AS later_sales,
       min(s.t) AS first_later_sale, CAST(greatest(least(c.units, coalesce(sum(s.units), 0)), 0) AS BIGINT) AS rebooked_units
FROM c LEFT JOIN s ON s.customer_id = c.customer_id AND s.stock_code = c.stock_code AND s.t BETWEEN c.t AND c.t + INTERVAL 7 DAY
GROUP BY c.invoice_no, c.customer_id, c.stock_code, c.t, c.units"""
