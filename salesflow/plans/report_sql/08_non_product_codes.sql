-- Stored codes classified as not a real product, in code order.
SELECT stock_code, description FROM products WHERE is_product = 0 ORDER BY stock_code
