-- Share of cancellations among all documents of a month.
-- Every stored header is a document; a cancellation is one however many lines it has.
WITH documents AS (
  SELECT invoice_date, true AS is_sale, invoice_no FROM invoices
  UNION ALL
  SELECT invoice_date, false, invoice_no FROM cancellation_items
), per_month AS (
  SELECT date_format(invoice_date, 'yyyy-MM') AS month,
         count_if(is_sale) AS sales,
         count(DISTINCT CASE WHEN NOT is_sale THEN invoice_no END) AS returns
  FROM documents
  GROUP BY ALL
)
-- Hundredths of a percent in whole numbers, half a unit added before dividing, so one rounding is all.
SELECT month, sales AS normal_invoices, returns AS cancelled_invoices,
       (20000 * returns + sales + returns) div nullif(2 * (sales + returns), 0) / 100D AS cancellation_rate_pct
FROM per_month
ORDER BY month NULLS FIRST
