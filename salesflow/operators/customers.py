"""Customers scored by how recently, how often and for how much they bought."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.operators.reports import CUSTOMER_VALUE_SUMMARY_SQL
from salesflow.sources.positions import with_positions
from salesflow.sources.tables import written_once

GRADES = 5


def _graded(customers: DataFrame, count: int, value: str, worst_first: Column, better: Callable) -> Column:
    """Score of ``value``: 1, and one more for each fifth of all customers that have a worse one.

    Only the values at the four borders between fifths are needed. They are found by position in a sort
    over range partitions, and read into the plan; the customers are not joined with anything."""
    borders = [-(-k * count // GRADES) - 1 for k in range(1, GRADES)]
    placed = with_positions(customers.select(value), [worst_first], written_once)
    found = {r["position"]: r[value] for r in placed.where(F.col("position").isin(borders)).collect()}
    score = F.lit(1)
    for border in borders:
        worse = found[border]
        beyond = F.col(value).isNotNull() if worse is None else better(F.col(value), F.lit(worse))
        score = score + F.coalesce(beyond.cast("int"), F.lit(0))
    return score


def rfm_scores(summary: DataFrame, invoices: DataFrame) -> DataFrame:
    """Scores from 1 to 5, the best, of every customer with an order; equal values score equally.

    ``summary`` has one row per customer with orders, net_revenue and last_order."""
    latest = invoices.agg(F.max("invoice_date")).first()[0]
    buying = written_once(summary.where("orders > 0").select(
        "customer_id", F.timestamp_diff("DAY", "last_order", F.lit(latest).cast("timestamp_ntz")).alias("recency_days"), "orders",
        F.coalesce("net_revenue", F.lit(0.0)).alias("net_revenue")))
    count = buying.count()
    if not count:
        return buying.select("*", *(F.lit(None).cast("int").alias(c) for c in ("recency_score", "frequency_score", "monetary_score")))
    return buying.select(
        "*", _graded(buying, count, "recency_days", F.desc_nulls_first("recency_days"), operator.lt).alias("recency_score"),
        _graded(buying, count, "orders", F.asc("orders"), operator.gt).alias("frequency_score"),
        _graded(buying, count, "net_revenue", F.asc("net_revenue"), operator.gt).alias("monetary_score"))


# Reference SQL (DuckDB) over the stored tables, used by the tests.
RFM_SCORES_SQL = f"""
WITH summary AS ({CUSTOMER_VALUE_SUMMARY_SQL}),
b AS (SELECT customer_id, datediff('second', last_order, (SELECT max(invoice_date) FROM wh_invoices)) // 86400 AS recency_days,
             orders, coalesce(net_revenue, 0) AS net_revenue FROM summary WHERE orders > 0),
n AS (SELECT count(*) AS n FROM b)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC NULLS FIRST) - 1) // (SELECT n FROM n) AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // (SELECT n FROM n) AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY net_revenue) - 1) // (SELECT n FROM n) AS INTEGER) AS monetary_score
FROM b"""
