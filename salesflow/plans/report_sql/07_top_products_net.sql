-- The ten real products that brought in most after cancellations.
-- Movements are added up per code before the product table is looked up.
WITH moved AS (
  SELECT stock_code, sum(amount) AS amount, sum(units) AS units
  FROM (
    SELECT stock_code, sum(line_total) AS amount, sum(quantity) AS units FROM invoice_items GROUP BY stock_code
    UNION ALL
    SELECT stock_code, sum(line_total), sum(quantity) FROM cancellation_items GROUP BY stock_code
  )
  GROUP BY stock_code
), named AS (
  SELECT stock_code, description, sum(amount) AS amount, sum(units) AS units
  FROM moved JOIN products USING (stock_code)
  WHERE is_product = 1
  GROUP BY stock_code, description
)
SELECT stock_code, description, CAST(round(amount, 2) AS DOUBLE) AS net_revenue, units AS net_units
FROM named
ORDER BY round(amount, 2) DESC NULLS LAST, stock_code, description NULLS FIRST
LIMIT 10
