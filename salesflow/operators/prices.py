"""Price lists and price checks from what was sold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Quantile sketches err by at most one part in so many of a product's sales.
SKETCH_ACCURACY = 1_000


def price_history(invoices: DataFrame, items: DataFrame) -> DataFrame:
    """What each product cost from when to when.

    A day's price is the one that most sales of the day had, the higher one of a tie. Days in a row with
    one price form a period, which lasts until the next one starts. Sales are counted per price and day
    before anything is put in order, so a product has at most one row a day there."""
    days = invoices.groupBy("invoice_no").agg(F.min("invoice_date").cast("date").alias("day"))
    sold = items.where("stock_code is not null and quantity > 0 and unit_price > 0").groupBy("invoice_no", "stock_code", "unit_price").agg(
        F.count("*").alias("sales"))
    per_price = sold.join(days.where("day is not null"), "invoice_no").groupBy("stock_code", "day", "unit_price").agg(F.sum("sales").alias("sales"))
    daily = per_price.groupBy("stock_code", "day").agg(
        F.max(F.struct("sales", "unit_price")).alias("usual"), F.sum("sales").alias("sales")).select(
        "stock_code", "day", F.col("usual.unit_price").alias("price"), "sales", F.col("usual.sales").alias("at_price"))
    in_order = Window.partitionBy("stock_code").orderBy("day")
    earlier = F.lag("price").over(in_order)
    starts = daily.withColumn("earlier", earlier).withColumn("period", F.count_if(
        F.col("earlier").isNull() | (F.col("price") != F.col("earlier"))).over(in_order))
    periods = starts.groupBy("stock_code", "period").agg(
        F.min("day").alias("valid_from"), F.max("price").alias("price"), F.min_by("earlier", "day").alias("earlier"),
        F.sum("sales").alias("sales"), F.sum(F.col("sales") - F.col("at_price")).alias("other_price_sales"))
    change = (F.col("price") - F.col("earlier")).cast("double") / F.col("earlier").cast("double")
    following = F.lead("valid_from").over(Window.partitionBy("stock_code").orderBy("valid_from"))
    return periods.select("stock_code", "valid_from", F.date_sub(following, 1).alias("valid_to"), "price",
                          change.alias("price_change"), "sales", "other_price_sales")


def usual_prices(items: DataFrame) -> DataFrame:
    """Quartiles of each product's past prices, from mergeable sketches: each is a price that was paid."""
    quartiles = F.percentile_approx("unit_price", [0.25, 0.5, 0.75], SKETCH_ACCURACY)
    return items.where("stock_code is not null and quantity > 0 and unit_price > 0").groupBy("stock_code").agg(
        F.count("*").alias("history_lines"), quartiles.alias("q")).select(
        "stock_code", "history_lines", F.col("q")[0].alias("low_quartile"), F.col("q")[1].alias("median_price"),
        F.col("q")[2].alias("high_quartile"))


def is_unusual(price: str = "unit_price") -> Column:
    """Whether a price lies more than one and a half quartile distances outside the quartiles."""
    reach = F.lit(1.5).cast("decimal(2,1)") * (F.col("high_quartile") - F.col("low_quartile"))
    return (F.col(price) < F.col("low_quartile") - reach) | (F.col(price) > F.col("high_quartile") + reach)


def unusual_lines(sales: DataFrame, usual: DataFrame) -> DataFrame:
    """Delivered sales whose price is unusual for the product, with its usual range."""
    return sales.join(usual, "stock_code").where(is_unusual())


def check_delivered_prices(sales: DataFrame, usual: DataFrame) -> DataFrame:
    """Per delivered product: its usual prices, and how many delivered lines have an unusual one.

    Delivered lines are counted per price before the usual prices are joined."""
    delivered = sales.where("stock_code is not null").groupBy("stock_code", "unit_price").agg(F.count("unit_price").alias("n"))
    judged = delivered.join(usual, "stock_code", "left")
    ranges = ["low_quartile", "median_price", "high_quartile"]
    return judged.groupBy("stock_code", "history_lines", *ranges).agg(
        F.sum("n").alias("checked"), F.sum(F.when(is_unusual(), F.col("n")).otherwise(0)).alias("found")).select(
        "stock_code", F.coalesce("history_lines", F.lit(0)).alias("history_lines"), *ranges, "checked",
        F.when(F.col("low_quartile").isNotNull(), F.col("found")).alias("unusual"))


# Reference SQL (DuckDB) over the stored tables, used by the tests.
PRICE_HISTORY_SQL = """
WITH d AS (SELECT invoice_no, CAST(min(invoice_date) AS DATE) AS day FROM wh_invoices GROUP BY ALL),
s AS (SELECT stock_code, day, unit_price FROM wh_invoice_lines JOIN d USING (invoice_no)
      WHERE stock_code IS NOT NULL AND quantity > 0 AND unit_price > 0 AND day IS NOT NULL),
p AS (SELECT stock_code, day, unit_price AS price FROM s GROUP BY stock_code, day, unit_price
      QUALIFY row_number() OVER (PARTITION BY stock_code, day ORDER BY count(*) DESC, unit_price DESC) = 1),
b AS (SELECT *, lag(price) OVER (PARTITION BY stock_code ORDER BY day) AS earlier FROM p),
starts AS (SELECT *, lead(day) OVER (PARTITION BY stock_code ORDER BY day) AS next_start FROM b WHERE earlier IS DISTINCT FROM price)
SELECT t.stock_code, t.day AS valid_from, CAST(t.next_start - 1 AS DATE) AS valid_to, t.price,
       CAST(t.price - t.earlier AS DOUBLE) / CAST(t.earlier AS DOUBLE) AS price_change, count(*) AS sales,
       count_if(s.unit_price <> t.price) AS other_price_sales
FROM starts t JOIN s ON s.stock_code = t.stock_code AND s.day >= t.day AND (t.next_start IS NULL OR s.day < t.next_start)
GROUP BY t.stock_code, t.day, t.next_start, t.price, t.earlier"""
