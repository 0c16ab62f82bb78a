"""Building blocks of the reference SQL (DuckDB dialect) that tests use to check the Spark
operators independently. Tables are referred to by their stored names."""

from __future__ import annotations

from salesflow.config import NA_TOKENS

# Unicode White_Space characters, as an RE2 character class.
WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip(col: str) -> str:
    return f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"


def na(col: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
    return f"CASE WHEN {col} IN ({tokens}) THEN NULL ELSE {col} END"


def pct(num: str, den: str) -> str:
    """100 × num / den rounded half away from zero to 2 places, as a double, exact."""
    n, d = f"CAST({num} AS HUGEINT)", f"CAST({den} AS HUGEINT)"
    return (f"CASE WHEN {d} = 0 THEN NULL ELSE "
            f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END) * "
            f"((2 * abs({n}) * 10000 + abs({d})) // (2 * abs({d}))) / 100.0 END")


def cents(amount: str) -> str:
    return f"CAST({amount} * 100 AS HUGEINT)"


def money(amount: str) -> str:
    return f"CAST(round({amount}, 2) AS DOUBLE)"


RAW_CTE = f"""raw AS (
  SELECT {na('invoice_no')} AS invoice_no, {na('stock_code')} AS stock_code,
         {na('description')} AS description, quantity, {na('invoice_date')} AS invoice_date,
         unit_price, customer_id, {na('country')} AS country, source_file, ingest_ts
  FROM retail_lines
)"""

TYPED_CTE = f"""typed AS (
  SELECT {strip('invoice_no')} AS invoice_no, {strip('stock_code')} AS stock_code,
         {strip('description')} AS description, quantity,
         CASE WHEN regexp_full_match(invoice_date, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
                THEN strptime(invoice_date, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(invoice_date, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} \\d{{1,2}}:\\d{{2}}')
                THEN strptime(invoice_date, '%m/%d/%Y %H:%M') END AS invoice_date,
         CAST(unit_price AS DECIMAL(12,4)) AS unit_price, CAST(customer_id AS BIGINT) AS customer_id,
         country, source_file, ingest_ts
  FROM raw
)"""

DERIVED = """customer_id IS NOT NULL AS has_customer,
         CAST(round_even(quantity * unit_price, 2) AS DECIMAL(18,2)) AS line_total,
         strftime(invoice_date, '%Y-%m') AS invoice_month"""

LINES = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country"

ROUTED_CTE = f"""distinct_lines AS (
  SELECT {LINES}, count(*) AS copies FROM typed GROUP BY ALL
), reasons AS (
  SELECT *,
    CASE WHEN coalesce(starts_with(invoice_no, 'C'), false) THEN NULL
         WHEN description IS NULL OR description = '' THEN 'missing_description'
         WHEN NOT coalesce(regexp_full_match(invoice_no, '[0-9]{{8}}'), false) THEN 'invalid_invoice_format'
         WHEN unit_price <= 0 THEN 'price_zero_or_negative'
         WHEN quantity < 0 THEN 'negative_quantity_not_cancellation' END AS reject_reason
  FROM distinct_lines
), routed AS (
  SELECT *,
    CASE WHEN coalesce(starts_with(invoice_no, 'C'), false) THEN 'cancellation'
         WHEN reject_reason IS NOT NULL THEN 'rejected' ELSE 'clean' END AS route,
    {DERIVED}
  FROM reasons
)"""

FEED_CTES = f"WITH {RAW_CTE}, {TYPED_CTE}, {ROUTED_CTE}"

SALES_COLUMNS = f"{LINES}, has_customer, line_total, invoice_month"
CLEAN_CTE = f"clean AS (SELECT {SALES_COLUMNS} FROM routed WHERE route = 'clean')"
CANCEL_CTE = f"cancels AS (SELECT {SALES_COLUMNS} FROM routed WHERE route = 'cancellation')"
WITH_CLEAN = f"{FEED_CTES}, {CLEAN_CTE}, {CANCEL_CTE}"
