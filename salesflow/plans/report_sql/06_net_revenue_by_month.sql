-- Gross sales, cancellations and net revenue per month; a cancellation counts in its own month.
WITH amounts AS (
  SELECT invoice_no, sum(line_total) AS amount FROM invoice_items GROUP BY invoice_no
), tagged AS (
  SELECT date_format(h.invoice_date, 'yyyy-MM') AS month, a.amount AS gross, CAST(0 AS DECIMAL(18,2)) AS cancelled
  FROM invoices h JOIN amounts a ON a.invoice_no = h.invoice_no
  UNION ALL
  SELECT date_format(invoice_date, 'yyyy-MM'), 0, line_total FROM cancellation_items
)
SELECT month,
       CAST(round(coalesce(sum(gross), 0), 2) AS DOUBLE) AS gross_revenue,
       CAST(round(coalesce(sum(cancelled), 0), 2) AS DOUBLE) AS cancellations,
       CAST(round(coalesce(sum(gross), 0) + coalesce(sum(cancelled), 0), 2) AS DOUBLE) AS net_revenue
FROM tagged
GROUP BY month
ORDER BY month NULLS FIRST
