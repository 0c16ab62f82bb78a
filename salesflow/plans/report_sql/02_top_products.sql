-- The ten real products with the highest gross revenue.
SELECT i.stock_code, p.description,
       CAST(round(sum(i.line_total), 2) AS DOUBLE) AS revenue,
       sum(i.quantity) AS units_sold
FROM invoice_items i JOIN products p ON p.stock_code = i.stock_code AND p.is_product = 1
GROUP BY i.stock_code, p.description
ORDER BY round(sum(i.line_total), 2) DESC NULLS LAST, i.stock_code, p.description NULLS FIRST
LIMIT 10
