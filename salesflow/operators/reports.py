"""Reports over the stored warehouse tables.

Lines are summed per invoice before they meet the headers, so every header join moves one
row per invoice instead of one per line, and all amounts stay decimal until the last
projection. Top-k reports use ``orderBy().limit()``, which Spark runs as a per-partition
top-k (TakeOrderedAndProject) instead of a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.config import DEFAULT
from salesflow.functions import month_label, money, percent, round_half_up_div, to_cents
from salesflow.operators import reference_sql as _sql


def _month(col: str = "invoice_date") -> Column:
    return month_label(F.col(col)).alias("month")


def invoice_amounts(items: DataFrame) -> DataFrame:
    """Sum of line_total and number of lines per invoice_no."""
    return items.groupBy("invoice_no").agg(F.sum("line_total").alias("amount"),
                                           F.count(F.lit(1)).alias("lines"))


def header_sales(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Every stored header row joined to the summed lines of its invoice (inner join on the
    exact invoice number): a header stored twice counts its lines twice; lines without a
    header and headers without lines drop out."""
    return headers.join(invoice_amounts(items), "invoice_no", "inner")


def _avg_order_value(amount: Column, invoices: Column) -> Column:
    cents = round_half_up_div(to_cents(amount), invoices)
    return (cents.cast("decimal(38,0)") / 100).cast("decimal(38,2)").cast("double")


def revenue_by_month(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Gross revenue, distinct invoices and average order value per header month."""
    monthly = header_sales(headers, items).groupBy(_month()).agg(
        F.sum("amount").alias("amount"), F.count_distinct("invoice_no").alias("invoices"))
    return monthly.select(
        "month", money(F.col("amount")).alias("revenue"), F.col("invoices").cast("bigint"),
        _avg_order_value(F.col("amount"), F.col("invoices")).alias("avg_order_value"),
    ).orderBy(F.asc_nulls_first("month"))


def real_products(products: DataFrame) -> DataFrame:
    return products.filter(F.col("is_product") == 1).select("stock_code", "description")


def top_products(items: DataFrame, products: DataFrame, n: int = DEFAULT.top_n) -> DataFrame:
    """The ``n`` real products with the highest gross revenue."""
    per_code = items.groupBy("stock_code").agg(F.sum("line_total").alias("amount"),
                                               F.sum("quantity").alias("units"))
    joined = per_code.join(real_products(products), "stock_code")
    per_product = joined.groupBy("stock_code", "description").agg(
        F.sum("amount").alias("amount"), F.sum("units").alias("units"))
    ranked = per_product.select(
        "stock_code", "description", money(F.col("amount")).alias("revenue"),
        F.col("units").cast("bigint").alias("units_sold"), F.round("amount", 2).alias("_rank"))
    return (ranked.orderBy(F.desc_nulls_last("_rank"), "stock_code", F.asc_nulls_first("description"))
            .limit(n).drop("_rank"))


def top_customers(headers: DataFrame, items: DataFrame, n: int = DEFAULT.top_n) -> DataFrame:
    """The ``n`` known customers with the highest gross revenue, fees included."""
    known = headers.filter(F.col("customer_id").isNotNull())
    per_customer = header_sales(known, items).groupBy("customer_id").agg(
        F.sum("amount").alias("amount"), F.count_distinct("invoice_no").alias("orders"))
    ranked = per_customer.select(
        "customer_id", money(F.col("amount")).alias("revenue"), F.col("orders").cast("bigint"),
        F.round("amount", 2).alias("_rank"))
    return ranked.orderBy(F.desc_nulls_last("_rank"), "customer_id").limit(n).drop("_rank")


def revenue_by_country(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Revenue, distinct known customers and share of all item revenue per header country."""
    total = items.agg(F.sum("line_total").alias("t")).scalar()
    per_country = header_sales(headers, items).groupBy("country").agg(
        F.sum("amount").alias("amount"), F.count_distinct("customer_id").alias("customers"))
    return per_country.select(
        "country", money(F.col("amount")).alias("revenue"), F.col("customers").cast("bigint"),
        percent(to_cents(F.col("amount")), to_cents(total)).alias("pct_of_total"),
        F.round("amount", 2).alias("_rank"),
    ).orderBy(F.desc_nulls_last("_rank"), F.asc_nulls_first("country")).drop("_rank")


def _full_by_month(left: DataFrame, right: DataFrame) -> DataFrame:
    """Full outer join of two per-month tables; the NULL month matches the NULL month."""
    l, r = left.alias("l"), right.alias("r")
    joined = l.join(r, F.col("l.month").eqNullSafe(F.col("r.month")), "full")
    rest = [c for c in left.columns if c != "month"] + [c for c in right.columns if c != "month"]
    return joined.select(F.coalesce(F.col("l.month"), F.col("r.month")).alias("month"), *rest)


def cancellation_rate(headers: DataFrame, cancels: DataFrame) -> DataFrame:
    """Share of cancellation documents among all documents per month."""
    normal = headers.groupBy(_month()).agg(F.count(F.lit(1)).alias("normal"))
    cancelled = cancels.groupBy(_month()).agg(F.count_distinct("invoice_no").alias("cancelled"))
    both = _full_by_month(normal, cancelled)
    n = F.coalesce(F.col("normal"), F.lit(0)).cast("bigint")
    c = F.coalesce(F.col("cancelled"), F.lit(0)).cast("bigint")
    return both.select(
        "month", n.alias("normal_invoices"), c.alias("cancelled_invoices"),
        percent(c, n + c).alias("cancellation_rate_pct"),
    ).orderBy(F.asc_nulls_first("month"))


def _net_by_month(headers: DataFrame, items: DataFrame, cancels: DataFrame) -> DataFrame:
    gross = header_sales(headers, items).groupBy(_month()).agg(F.sum("amount").alias("gross"))
    cancelled = cancels.groupBy(_month()).agg(F.sum("line_total").alias("cancelled"))
    return _full_by_month(gross, cancelled).select(
        "month", F.coalesce("gross", F.lit(0)).alias("gross"),
        F.coalesce("cancelled", F.lit(0)).alias("cancelled"))


def net_revenue_by_month(headers: DataFrame, items: DataFrame, cancels: DataFrame) -> DataFrame:
    """Gross sales, (negative) cancellations and net revenue per month; a cancellation
    counts in the month of its own date."""
    net = _net_by_month(headers, items, cancels)
    return net.select(
        "month", money(F.col("gross")).alias("gross_revenue"),
        money(F.col("cancelled")).alias("cancellations"),
        money(F.col("gross") + F.col("cancelled")).alias("net_revenue"),
    ).orderBy(F.asc_nulls_first("month"))


def top_products_net(items: DataFrame, cancels: DataFrame, products: DataFrame,
                     n: int = DEFAULT.top_n) -> DataFrame:
    """The ``n`` real products with the highest sales plus signed cancellations. Codes that
    are not in the product table (such as discounts) drop out."""
    lines = items.select("stock_code", "line_total", "quantity").unionByName(
        cancels.select("stock_code", "line_total", "quantity"))
    per_code = lines.groupBy("stock_code").agg(F.sum("line_total").alias("amount"),
                                               F.sum("quantity").alias("units"))
    per_product = per_code.join(real_products(products), "stock_code").groupBy(
        "stock_code", "description").agg(F.sum("amount").alias("amount"), F.sum("units").alias("units"))
    ranked = per_product.select(
        "stock_code", "description", money(F.col("amount")).alias("net_revenue"),
        F.col("units").cast("bigint").alias("net_units"), F.round("amount", 2).alias("_rank"))
    return (ranked.orderBy(F.desc_nulls_last("_rank"), "stock_code", F.asc_nulls_first("description"))
            .limit(n).drop("_rank"))


def non_product_codes(products: DataFrame) -> DataFrame:
    """Stored codes classified as not a real product, in code order."""
    return (products.filter(F.col("is_product") == 0).select("stock_code", "description")
            .orderBy("stock_code"))


def monthly_kpis(headers: DataFrame, items: DataFrame, cancels: DataFrame) -> DataFrame:
    """One row per month joining net revenue, invoice counts and the cancellation rate."""
    sales = header_sales(headers, items)
    per_month_sales = sales.groupBy(_month()).agg(
        F.sum("amount").alias("gross"), F.count_distinct("invoice_no").alias("invoices"))
    per_month_headers = headers.groupBy(_month()).agg(F.count(F.lit(1)).alias("normal"))
    per_month_cancels = cancels.groupBy(_month()).agg(
        F.sum("line_total").alias("cancelled"), F.count_distinct("invoice_no").alias("cancel_docs"))
    both = _full_by_month(_full_by_month(per_month_sales, per_month_headers), per_month_cancels)
    gross = F.coalesce(F.col("gross"), F.lit(0))
    cancelled = F.coalesce(F.col("cancelled"), F.lit(0))
    invoices = F.coalesce(F.col("invoices"), F.lit(0)).cast("bigint")
    normal = F.coalesce(F.col("normal"), F.lit(0)).cast("bigint")
    docs = F.coalesce(F.col("cancel_docs"), F.lit(0)).cast("bigint")
    return both.select(
        "month",
        money(gross).alias("gross_revenue"),
        money(cancelled).alias("cancellations"),
        money(gross + cancelled).alias("net_revenue"),
        invoices.alias("invoices"),
        F.when(F.col("invoices").isNotNull(), _avg_order_value(F.col("gross"), F.col("invoices")))
        .alias("avg_order_value"),
        normal.alias("normal_invoices"),
        docs.alias("cancelled_invoices"),
        percent(docs, normal + docs).alias("cancellation_rate_pct"),
    ).orderBy(F.asc_nulls_first("month"))


def country_month_revenue(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Gross revenue, invoices and known customers per header country and month."""
    per = header_sales(headers, items).groupBy("country", _month()).agg(
        F.sum("amount").alias("amount"), F.count_distinct("invoice_no").alias("invoices"),
        F.count_distinct("customer_id").alias("customers"))
    return per.select("country", "month", money(F.col("amount")).alias("revenue"),
                      F.col("invoices").cast("bigint"), F.col("customers").cast("bigint"))


def customer_value_summary(headers: DataFrame, items: DataFrame, cancels: DataFrame) -> DataFrame:
    """Per known customer: gross, cancelled and net amounts, orders, cancellation documents
    and first and last order time. Built as one union and one aggregation per customer."""
    amounts = invoice_amounts(items)
    known_headers = headers.filter(F.col("customer_id").isNotNull())
    with_lines = known_headers.join(amounts, "invoice_no").select(
        "customer_id", F.col("amount").alias("gross"), F.col("invoice_no").alias("order_no"))
    dated = known_headers.select("customer_id", F.col("invoice_date").alias("order_date"))
    cancelled = cancels.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", F.col("line_total").alias("cancelled"), F.col("invoice_no").alias("cancel_no"))
    stacked = with_lines.unionByName(dated, allowMissingColumns=True).unionByName(
        cancelled, allowMissingColumns=True)
    per = stacked.groupBy("customer_id").agg(
        F.coalesce(F.sum("gross"), F.lit(0)).alias("gross"),
        F.coalesce(F.sum("cancelled"), F.lit(0)).alias("cancelled"),
        F.count_distinct("order_no").alias("orders"),
        F.count_distinct("cancel_no").alias("cancellation_invoices"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
    return per.select(
        "customer_id", money(F.col("gross")).alias("gross_revenue"),
        money(F.col("cancelled")).alias("cancelled"),
        money(F.col("gross") + F.col("cancelled")).alias("net_revenue"),
        F.col("orders").cast("bigint"), F.col("cancellation_invoices").cast("bigint"),
        "first_order", "last_order")


def unmatched_cancellation_codes(cancels: DataFrame, products: DataFrame) -> DataFrame:
    """Cancelled stock codes with no product row (exact match); NULL codes form one row."""
    per_code = cancels.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.sum("line_total").alias("amount"))
    missing = per_code.join(products.select("stock_code"), "stock_code", "left_anti")
    return missing.select("stock_code", F.col("lines").cast("bigint"), F.col("units").cast("bigint"),
                          money(F.col("amount")).alias("amount"))


def product_cancellation_rates(items: DataFrame, cancels: DataFrame, products: DataFrame) -> DataFrame:
    """Per real product: units sold, units cancelled and the cancelled share of units sold,
    with gross and cancelled amounts. Products with cancellations but no sales have a NULL
    share. Most cancelled first."""
    sold = items.groupBy("stock_code").agg(F.sum("quantity").alias("sold"), F.sum("line_total").alias("gross"))
    back = cancels.groupBy("stock_code").agg(F.sum("quantity").alias("back"),
                                             F.sum("line_total").alias("cancelled"))
    both = sold.join(back, "stock_code", "full").filter(F.col("stock_code").isNotNull())
    units_sold = F.coalesce(F.col("sold"), F.lit(0)).cast("bigint")
    units_back = (-F.coalesce(F.col("back"), F.lit(0))).cast("bigint")
    out = both.join(real_products(products), "stock_code").select(
        "stock_code", "description", units_sold.alias("units_sold"), units_back.alias("units_cancelled"),
        F.when(units_sold > 0, percent(units_back, units_sold)).alias("cancelled_unit_pct"),
        money(F.coalesce(F.col("gross"), F.lit(0))).alias("gross_revenue"),
        money(F.coalesce(F.col("cancelled"), F.lit(0))).alias("cancelled_amount"))
    return out.orderBy(F.desc_nulls_last("cancelled_unit_pct"), "stock_code", F.asc_nulls_first("description"))


def _months_between(start: Column, end: Column) -> Column:
    # Whole calendar months from one 'yyyy-MM' label to another.
    def index(label: Column) -> Column:
        return F.substring(label, 1, 4).cast("int") * 12 + F.substring(label, 6, 2).cast("int")
    return index(end) - index(start)


def customer_cohorts(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Known customers grouped by the month of their first dated invoice (cohort), with
    the customers active, orders and revenue in each later month of activity."""
    known = headers.filter(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
    first = known.groupBy("customer_id").agg(F.min("invoice_date").alias("first_date")).select(
        "customer_id", month_label(F.col("first_date")).alias("cohort"))
    activity = header_sales(known, items).select("customer_id", "invoice_no", "amount", _month())
    per = activity.join(first, "customer_id").groupBy("cohort", "month").agg(
        F.count_distinct("customer_id").alias("customers"), F.count_distinct("invoice_no").alias("orders"),
        F.sum("amount").alias("amount"))
    return per.select(
        "cohort", "month", _months_between(F.col("cohort"), F.col("month")).alias("months_since_first"),
        F.col("customers").cast("bigint"), F.col("orders").cast("bigint"),
        money(F.col("amount")).alias("revenue")).orderBy("cohort", "month")


# ----------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the stored tables, used by the tests. Written line by line
# (no pre-aggregation), as an independent statement of each report.

_JOINED = """joined AS (
  SELECT h.invoice_no, h.invoice_date, h.customer_id, h.country, strftime(h.invoice_date, '%Y-%m') AS month,
         l.stock_code, l.quantity, l.line_total
  FROM wh_invoices h JOIN wh_invoice_lines l ON l.invoice_no = h.invoice_no)"""


def _avg_sql(amount: str, n: str) -> str:
    c = _sql.cents(amount)
    return (f"CASE WHEN {n} = 0 THEN NULL ELSE (CASE WHEN {c} < 0 THEN -1 ELSE 1 END) * "
            f"((2 * abs({c}) + {n}) // (2 * {n})) / 100.0 END")


REVENUE_BY_MONTH_SQL = f"""WITH {_JOINED}
SELECT month, {_sql.money('sum(line_total)')} AS revenue, count(DISTINCT invoice_no) AS invoices,
       {_avg_sql('sum(line_total)', 'count(DISTINCT invoice_no)')} AS avg_order_value
FROM joined GROUP BY month ORDER BY month NULLS FIRST"""

TOP_PRODUCTS_SQL = f"""
SELECT l.stock_code, p.description, {_sql.money('sum(l.line_total)')} AS revenue,
       CAST(sum(l.quantity) AS BIGINT) AS units_sold
FROM wh_invoice_lines l JOIN wh_products p ON p.stock_code = l.stock_code AND p.is_product = 1
GROUP BY l.stock_code, p.description
ORDER BY round(sum(l.line_total), 2) DESC NULLS LAST, l.stock_code, p.description NULLS FIRST LIMIT 10"""

TOP_CUSTOMERS_SQL = f"""WITH {_JOINED}
SELECT customer_id, {_sql.money('sum(line_total)')} AS revenue, count(DISTINCT invoice_no) AS orders
FROM joined WHERE customer_id IS NOT NULL GROUP BY customer_id
ORDER BY round(sum(line_total), 2) DESC NULLS LAST, customer_id LIMIT 10"""

REVENUE_BY_COUNTRY_SQL = f"""WITH {_JOINED}, total AS (SELECT sum(line_total) AS t FROM wh_invoice_lines)
SELECT country, {_sql.money('sum(line_total)')} AS revenue, count(DISTINCT customer_id) AS customers,
       {_sql.pct(_sql.cents('sum(line_total)'), _sql.cents('any_value(total.t)'))} AS pct_of_total
FROM joined, total GROUP BY country
ORDER BY round(sum(line_total), 2) DESC NULLS LAST, country NULLS FIRST"""

# Every document once, with its month and whether it is a cancellation.
CANCELLATION_RATE_SQL = f"""WITH documents AS (
  SELECT strftime(invoice_date, '%Y-%m') AS month, invoice_no, false AS cancelled FROM wh_invoices
  UNION ALL
  SELECT DISTINCT strftime(invoice_date, '%Y-%m'), invoice_no, true FROM wh_cancel_lines),
counted AS (
  SELECT month, count_if(NOT cancelled) AS sold, count_if(cancelled AND invoice_no IS NOT NULL) AS back
  FROM documents GROUP BY month)
SELECT month, sold AS normal_invoices, back AS cancelled_invoices, {_sql.pct('back', 'sold + back')} AS cancellation_rate_pct
FROM counted ORDER BY month NULLS FIRST"""

NET_REVENUE_BY_MONTH_SQL = f"""WITH {_JOINED},
tagged AS (
  SELECT month, line_total AS gross, CAST(0 AS DECIMAL(18,2)) AS cancelled FROM joined
  UNION ALL
  SELECT strftime(invoice_date, '%Y-%m'), 0, line_total FROM wh_cancel_lines)
SELECT month, {_sql.money('coalesce(sum(gross), 0)')} AS gross_revenue,
       {_sql.money('coalesce(sum(cancelled), 0)')} AS cancellations,
       {_sql.money('coalesce(sum(gross), 0) + coalesce(sum(cancelled), 0)')} AS net_revenue
FROM tagged GROUP BY month ORDER BY month NULLS FIRST"""

# Asks for each product what its code brought in, on both sides.
TOP_PRODUCTS_NET_SQL = f"""WITH per_row AS (
  SELECT stock_code, description,
         (SELECT sum(line_total) FROM wh_invoice_lines s WHERE s.stock_code = p.stock_code) AS sold,
         (SELECT sum(line_total) FROM wh_cancel_lines c WHERE c.stock_code = p.stock_code) AS back,
         (SELECT sum(quantity) FROM wh_invoice_lines s WHERE s.stock_code = p.stock_code) AS units_sold,
         (SELECT sum(quantity) FROM wh_cancel_lines c WHERE c.stock_code = p.stock_code) AS units_back
  FROM wh_products p WHERE is_product = 1),
per_product AS (
  SELECT stock_code, description, sum(coalesce(sold + back, sold, back)) AS net,
         sum(coalesce(units_sold + units_back, units_sold, units_back)) AS units
  FROM per_row WHERE units_sold IS NOT NULL OR units_back IS NOT NULL OR sold IS NOT NULL OR back IS NOT NULL
  GROUP BY stock_code, description)
SELECT stock_code, description, {_sql.money('net')} AS net_revenue, CAST(units AS BIGINT) AS net_units
FROM per_product ORDER BY round(net, 2) DESC NULLS LAST, stock_code, description NULLS FIRST LIMIT 10"""

NON_PRODUCT_CODES_SQL = """SELECT stock_code, description FROM wh_products WHERE is_product = 0
ORDER BY stock_code COLLATE "binary" """

# One list of events (sold lines, headers, cancelled lines), added up by kind in each month.
MONTHLY_KPIS_SQL = f"""WITH {_JOINED},
events AS (
  SELECT month, 'line' AS kind, invoice_no, line_total FROM joined
  UNION ALL SELECT strftime(invoice_date, '%Y-%m'), 'header', invoice_no, NULL FROM wh_invoices
  UNION ALL SELECT strftime(invoice_date, '%Y-%m'), 'back', invoice_no, line_total FROM wh_cancel_lines),
sums AS (
  SELECT month, coalesce(sum(line_total) FILTER (kind = 'line'), 0) AS gross,
         coalesce(sum(line_total) FILTER (kind = 'back'), 0) AS back,
         count(DISTINCT invoice_no) FILTER (kind = 'line') AS invoices, count_if(kind = 'header') AS headers,
         count(DISTINCT invoice_no) FILTER (kind = 'back') AS documents
  FROM events GROUP BY month)
SELECT month, {_sql.money('gross')} AS gross_revenue, {_sql.money('back')} AS cancellations,
       {_sql.money('gross + back')} AS net_revenue, invoices, {_avg_sql('gross', 'invoices')} AS avg_order_value,
       headers AS normal_invoices, documents AS cancelled_invoices,
       {_sql.pct('documents', 'headers + documents')} AS cancellation_rate_pct
FROM sums ORDER BY month NULLS FIRST"""

COUNTRY_MONTH_REVENUE_SQL = f"""WITH {_JOINED}
SELECT country, month, {_sql.money('sum(line_total)')} AS revenue, count(DISTINCT invoice_no) AS invoices,
       count(DISTINCT customer_id) AS customers
FROM joined GROUP BY country, month"""

CUSTOMER_VALUE_SUMMARY_SQL = f"""WITH {_JOINED},
ids AS (SELECT customer_id FROM wh_invoices WHERE customer_id IS NOT NULL
        UNION SELECT customer_id FROM wh_cancel_lines WHERE customer_id IS NOT NULL),
g AS (SELECT customer_id, sum(line_total) AS gross, count(DISTINCT invoice_no) AS orders FROM joined GROUP BY 1),
h AS (SELECT customer_id, min(invoice_date) AS first_order, max(invoice_date) AS last_order FROM wh_invoices GROUP BY 1),
c AS (SELECT customer_id, sum(line_total) AS cancelled, count(DISTINCT invoice_no) AS docs FROM wh_cancel_lines GROUP BY 1)
SELECT i.customer_id, {_sql.money('coalesce(g.gross, 0)')} AS gross_revenue,
       {_sql.money('coalesce(c.cancelled, 0)')} AS cancelled,
       {_sql.money('coalesce(g.gross, 0) + coalesce(c.cancelled, 0)')} AS net_revenue,
       coalesce(g.orders, 0) AS orders, coalesce(c.docs, 0) AS cancellation_invoices,
       h.first_order, h.last_order
FROM ids i LEFT JOIN g ON g.customer_id = i.customer_id LEFT JOIN h ON h.customer_id = i.customer_id
LEFT JOIN c ON c.customer_id = i.customer_id"""

UNMATCHED_CANCELLATION_CODES_SQL = f"""
SELECT stock_code, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       {_sql.money('sum(line_total)')} AS amount
FROM wh_cancel_lines c
WHERE NOT EXISTS (SELECT 1 FROM wh_products p WHERE p.stock_code = c.stock_code)
GROUP BY stock_code"""

PRODUCT_CANCELLATION_RATES_SQL = f"""WITH
sold AS (SELECT stock_code, sum(quantity) AS sold, sum(line_total) AS gross FROM wh_invoice_lines GROUP BY 1),
back AS (SELECT stock_code, sum(quantity) AS back, sum(line_total) AS cancelled FROM wh_cancel_lines GROUP BY 1),
both_sides AS (SELECT coalesce(s.stock_code, b.stock_code) AS stock_code, s.sold, s.gross, b.back, b.cancelled
               FROM sold s FULL JOIN back b ON s.stock_code = b.stock_code)
SELECT x.stock_code, p.description, CAST(coalesce(x.sold, 0) AS BIGINT) AS units_sold,
       CAST(-coalesce(x.back, 0) AS BIGINT) AS units_cancelled,
       CASE WHEN coalesce(x.sold, 0) > 0 THEN {_sql.pct('-coalesce(x.back, 0)', 'coalesce(x.sold, 0)')} END
         AS cancelled_unit_pct,
       {_sql.money('coalesce(x.gross, 0)')} AS gross_revenue,
       {_sql.money('coalesce(x.cancelled, 0)')} AS cancelled_amount
FROM both_sides x JOIN wh_products p ON p.stock_code = x.stock_code AND p.is_product = 1
WHERE x.stock_code IS NOT NULL"""

CUSTOMER_COHORTS_SQL = f"""WITH known AS (
  SELECT * FROM wh_invoices WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
first AS (SELECT customer_id, strftime(min(invoice_date), '%Y-%m') AS cohort FROM known GROUP BY 1),
activity AS (
  SELECT h.customer_id, h.invoice_no, strftime(h.invoice_date, '%Y-%m') AS month, l.line_total
  FROM known h JOIN wh_invoice_lines l ON l.invoice_no = h.invoice_no)
SELECT f.cohort, a.month,
       (CAST(substr(a.month, 1, 4) AS INTEGER) * 12 + CAST(substr(a.month, 6, 2) AS INTEGER))
         - (CAST(substr(f.cohort, 1, 4) AS INTEGER) * 12 + CAST(substr(f.cohort, 6, 2) AS INTEGER))
         AS months_since_first,
       count(DISTINCT a.customer_id) AS customers, count(DISTINCT a.invoice_no) AS orders,
       {_sql.money('sum(a.line_total)')} AS revenue
FROM activity a JOIN first f ON f.customer_id = a.customer_id
GROUP BY f.cohort, a.month"""

# Data rows of each saved report, in report order (for the report stage).
_REPORT_SQL = (
    ("revenue_by_month", REVENUE_BY_MONTH_SQL), ("top_products", TOP_PRODUCTS_SQL),
    ("top_customers", TOP_CUSTOMERS_SQL), ("revenue_by_country", REVENUE_BY_COUNTRY_SQL),
    ("cancellation_rate", CANCELLATION_RATE_SQL), ("net_revenue_by_month", NET_REVENUE_BY_MONTH_SQL),
    ("top_products_net", TOP_PRODUCTS_NET_SQL), ("non_product_codes", NON_PRODUCT_CODES_SQL),
)
REPORT_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, (SELECT count(*) FROM ({sql}) AS r) AS rows" for name, sql in _REPORT_SQL)
