"""Forecasts of how many units of each product will be sold in coming weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Weeks that are forecast, and as many past ones that the forecast is tried on.
AHEAD = 4
# Weeks of sales that give a product's share, and weeks to each side that smooth the season.
YEAR, SMOOTH = 52, 2
# Recent weeks that stand for coming ones while there is no full year to look back on.
RECENT = 8

FORECAST_SCHEMA = "stock_code string, week_start date, kind string, units bigint, forecast double"


def weekly_sales(invoices: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """``(stock_code, week, units, sales, last_day)`` of real products, by week of the invoice's earliest header.

    Lines are summed per invoice and product first, so that no invoice or product is gathered line by line."""
    sold = items.where("quantity > 0").groupBy("invoice_no", "stock_code").agg(F.sum("quantity").alias("units"), F.count("*").alias("sales"))
    days = invoices.groupBy("invoice_no").agg(F.min("invoice_date").cast("date").alias("day")).where("day is not null")
    real = products.where("is_product = 1").select("stock_code").distinct()
    dated = sold.join(days, "invoice_no").groupBy("stock_code", F.date_trunc("week", "day").cast("date").alias("week")).agg(
        F.sum("units").alias("units"), F.sum("sales").alias("sales"), F.max("day").alias("last_day"))
    return dated.join(real, "stock_code", "left_semi")


def expected_sales(sales: dict[dt.date, int], start: dt.date) -> list[float]:
    """Sales of the whole shop in each of the ``AHEAD`` weeks from ``start``, from earlier weeks alone.

    A week is expected to be like the weeks around the same one a year before, or like recent weeks where
    the shop has not been open that long."""
    def mean(first: dt.date, weeks: int) -> float:
        return sum(sales.get(first + dt.timedelta(weeks=k), 0) for k in range(weeks)) / weeks

    opened = min(sales)
    # The first week may have been a short one.
    if opened < start - dt.timedelta(weeks=YEAR + SMOOTH):
        return [mean(start + dt.timedelta(weeks=k - YEAR - SMOOTH), 2 * SMOOTH + 1) for k in range(AHEAD)]
    weeks = max(1, min(RECENT, (start - opened).days // 7))
    return [mean(start - dt.timedelta(weeks=weeks), weeks)] * AHEAD


def forecast_demand(weekly: DataFrame) -> DataFrame:
    """Units per product expected in the four weeks after the last full one, and in the last four full ones.

    ``weekly`` is the result of ``weekly_sales``. A product is expected to sell as many units per sale of
    the whole shop as in the year before, times the sales expected of the shop. Forecasts of past weeks
    (kind ``test``) know nothing of these weeks; their true ``units`` stand beside them. Only products sold
    before the tested weeks are listed. One row a week of shop totals comes to the driver."""
    calendar = weekly.groupBy("week").agg(F.sum("sales").alias("sales"), F.max("last_day").alias("last_day")).collect()
    if not calendar:
        return weekly.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    sales = {r["week"]: r["sales"] for r in calendar}
    last_monday = max(r["last_day"] for r in calendar) - dt.timedelta(days=6)
    after = last_monday - dt.timedelta(days=last_monday.weekday()) + dt.timedelta(weeks=1)
    tested = after - dt.timedelta(weeks=AHEAD)
    if min(sales) >= tested:
        return weekly.sparkSession.createDataFrame([], FORECAST_SCHEMA)

    def sold(first: dt.date, weeks: int) -> Column:
        inside = (F.col("week") >= F.lit(first)) & (F.col("week") < F.lit(first + dt.timedelta(weeks=weeks)))
        return F.coalesce(F.sum(F.when(inside, F.col("units"))), F.lit(0))

    year, known, rows = dt.timedelta(weeks=YEAR), [], []
    for kind, start in (("test", tested), ("future", after)):
        known.append(sold(start - year, YEAR).alias(kind))
        of_shop = max(1, sum(n for week, n in sales.items() if start - year <= week < start))
        for k, expected in enumerate(expected_sales({w: n for w, n in sales.items() if w < start}, start)):
            units = F.col(f"week_{k}") if kind == "test" else F.lit(None).cast("long")
            rows.append(F.struct(F.lit(start + dt.timedelta(weeks=k)).alias("week_start"), F.lit(kind).alias("kind"),
                                 units.alias("units"), (F.col(kind) * F.lit(expected / of_shop)).alias("forecast")))
    known += [sold(tested + dt.timedelta(weeks=k), 1).alias(f"week_{k}") for k in range(AHEAD)]
    products = weekly.groupBy("stock_code").agg(F.min("week").alias("first_week"), *known).where(F.col("first_week") < F.lit(tested))
    return products.select("stock_code", F.inline(F.array(*rows)))
