-- Gross revenue, invoices and average order value per month of the invoice header.
-- The average uses integer division on cents so it is rounded exactly once.
WITH amounts AS (
  SELECT invoice_no, sum(line_total) AS amount FROM invoice_items GROUP BY invoice_no
), monthly AS (
  SELECT date_format(h.invoice_date, 'yyyy-MM') AS month, sum(a.amount) AS amount,
         count(DISTINCT h.invoice_no) AS invoices
  FROM invoices h JOIN amounts a ON a.invoice_no = h.invoice_no
  GROUP BY 1
), cents AS (
  SELECT month, amount, invoices, CAST(amount * 100 AS DECIMAL(38,0)) AS c FROM monthly
)
SELECT month,
       CAST(round(amount, 2) AS DOUBLE) AS revenue,
       invoices,
       CAST(CAST((CASE WHEN c < 0 THEN -1 ELSE 1 END)
                 * ((2 * abs(c) + invoices) div (2 * invoices)) AS DECIMAL(38,0)) / 100 AS DOUBLE)
         AS avg_order_value
FROM cents
ORDER BY month NULLS FIRST
