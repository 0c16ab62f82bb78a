-- The ten known customers with the highest gross revenue, fees included.
WITH amounts AS (
  SELECT invoice_no, sum(line_total) AS amount FROM invoice_items GROUP BY invoice_no
)
SELECT h.customer_id,
       CAST(round(sum(a.amount), 2) AS DOUBLE) AS revenue,
       count(DISTINCT h.invoice_no) AS orders
FROM invoices h JOIN amounts a ON a.invoice_no = h.invoice_no
WHERE h.customer_id IS NOT NULL
GROUP BY h.customer_id
ORDER BY round(sum(a.amount), 2) DESC NULLS LAST, h.customer_id
LIMIT 10
