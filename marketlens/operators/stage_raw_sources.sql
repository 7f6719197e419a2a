SELECT 'shop_orders' AS table_name, (SELECT CAST(COUNT(*) AS BIGINT) FROM shop_orders) AS rows_read, (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM shop_orders)) AS rows_staged
UNION ALL
SELECT 'customers' AS table_name, (SELECT CAST(COUNT(*) AS BIGINT) FROM customers) AS rows_read, (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM customers)) AS rows_staged
UNION ALL
SELECT 'order_items' AS table_name, (SELECT CAST(COUNT(*) AS BIGINT) FROM order_items) AS rows_read, (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM order_items)) AS rows_staged
UNION ALL
SELECT 'order_payments' AS table_name, (SELECT CAST(COUNT(*) AS BIGINT) FROM order_payments) AS rows_read, (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM order_payments)) AS rows_staged
UNION ALL
SELECT 'order_reviews' AS table_name, (SELECT CAST(COUNT(*) AS BIGINT) FROM order_reviews) AS rows_read, (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM order_reviews)) AS rows_staged
UNION ALL
SELECT 'products' AS table_name, (SELECT CAST(COUNT(*) AS BIGINT) FROM products) AS rows_read, (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM products)) AS rows_staged
UNION ALL
SELECT 'category_names' AS table_name, (SELECT CAST(COUNT(*) AS BIGINT) FROM category_names) AS rows_read, (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM category_names)) AS rows_staged
UNION ALL
SELECT 'sellers' AS table_name, (SELECT CAST(COUNT(*) AS BIGINT) FROM sellers) AS rows_read, (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM sellers)) AS rows_staged
UNION ALL
SELECT 'geolocation' AS table_name, (SELECT CAST(COUNT(*) AS BIGINT) FROM geolocation) AS rows_read, (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM geolocation)) AS rows_staged
