"""Products that are often bought on the same invoice."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Share of all baskets that a pair needs.
LEAST_SUPPORT = Decimal("0.01")


def baskets(items: DataFrame, products: DataFrame) -> DataFrame:
    """``(invoice_no, stock_code)``: the different real products on each invoice."""
    real = products.where("is_product = 1").select("stock_code").distinct()
    return items.select("invoice_no", "stock_code").distinct().join(real, "stock_code").select("invoice_no", "stock_code")


def products_bought_together(items: DataFrame, products: DataFrame, least_support: Decimal = LEAST_SUPPORT) -> DataFrame:
    """Pairs of real products on at least ``least_support`` of all baskets, with how often one is bought
    given the other, and how much more often than by chance (``lift``).

    A pair can be no more frequent than either product, so rare products are dropped before pairs are
    formed. What is left is a short list: a product needs that share of all baskets, so there are at
    most as many as an average basket holds, divided by the share. That bounds the pairs of any basket.
    """
    bought = baskets(items, products)
    total = bought.agg(F.count_distinct("invoice_no").alias("total"))
    needed = F.lit(least_support) * F.col("total")
    frequent = bought.groupBy("stock_code").agg(F.count("*").alias("n")).join(F.broadcast(total), F.col("n") >= needed)
    held = bought.join(frequent.select("stock_code"), "stock_code").groupBy("invoice_no").agg(
        F.array_sort(F.collect_list("stock_code")).alias("codes"))
    later = F.transform("codes", lambda a, i: F.transform(F.slice("codes", i + 2, F.size("codes")), lambda b: F.struct(
        a.alias("product_a"), b.alias("product_b"))))
    pairs = held.select(F.inline(F.flatten(later))).groupBy("product_a", "product_b").agg(F.count("*").alias("baskets"))
    one = frequent.select(F.col("stock_code").alias("product_a"), F.col("n").alias("n_a"), "total")
    other = frequent.select(F.col("stock_code").alias("product_b"), F.col("n").alias("n_b"))

    def share(part: str | Column, whole: str | Column) -> Column:
        return F.col(part).cast("double") / F.col(whole)
    return pairs.join(one, "product_a").where(F.col("baskets") >= needed).join(other, "product_b").select(
        "product_a", "product_b", "baskets", share("baskets", "total").alias("support"),
        share("baskets", "n_a").alias("confidence_a_b"), share("baskets", "n_b").alias("confidence_b_a"),
        (share("baskets", "total") / (share("n_a", "total") * share("n_b", "total"))).alias("lift"))


# Reference SQL (DuckDB) over the stored tables, used by the tests.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT invoice_no, stock_code FROM wh_invoice_lines
                WHERE stock_code IN (SELECT stock_code FROM wh_products WHERE is_product = 1)),
totals AS (SELECT count(DISTINCT invoice_no) AS n FROM bought),
per_code AS (SELECT stock_code, count(*) AS n FROM bought GROUP BY stock_code),
pairs AS (SELECT a.stock_code AS a, b.stock_code AS b, count(*) AS n FROM bought a JOIN bought b
          ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code GROUP BY ALL)
SELECT p.a AS product_a, p.b AS product_b, p.n AS baskets, p.n / t.n AS support, p.n / x.n AS confidence_a_b,
       p.n / y.n AS confidence_b_a, (p.n / t.n) / ((x.n / t.n) * (y.n / t.n)) AS lift
FROM pairs p, totals t, per_code x, per_code y
WHERE x.stock_code = p.a AND y.stock_code = p.b AND 100 * p.n >= t.n"""
