-- Revenue, known customers and share of all item revenue per header country.
-- The share uses integer division on cents so it is rounded exactly once.
WITH amounts AS (
  SELECT invoice_no, sum(line_total) AS amount FROM invoice_items GROUP BY invoice_no
), total AS (
  SELECT CAST(sum(line_total) * 100 AS DECIMAL(38,0)) AS t FROM invoice_items
), per_country AS (
  SELECT h.country, sum(a.amount) AS amount, count(DISTINCT h.customer_id) AS customers
  FROM invoices h JOIN amounts a ON a.invoice_no = h.invoice_no
  GROUP BY h.country
), shares AS (
  SELECT p.country, p.amount, p.customers, CAST(p.amount * 100 AS DECIMAL(38,0)) AS c, total.t
  FROM per_country p CROSS JOIN total
)
SELECT country,
       CAST(round(amount, 2) AS DOUBLE) AS revenue,
       customers,
       CAST(CASE WHEN t = 0 THEN NULL
                 ELSE CAST((CASE WHEN (c < 0) <> (t < 0) THEN -1 ELSE 1 END)
                           * ((2 * abs(c) * 10000 + abs(t)) div (2 * abs(t))) AS DECIMAL(38,0)) / 100
            END AS DOUBLE) AS pct_of_total
FROM shares
ORDER BY round(amount, 2) DESC NULLS LAST, country NULLS FIRST
