WITH orders AS (SELECT DISTINCT * FROM shop_orders), items AS (SELECT DISTINCT * FROM order_items),
reviews AS (SELECT DISTINCT * FROM order_reviews), goods AS (SELECT DISTINCT * FROM products),
times AS (
    SELECT 'shop_orders' AS t, 'order_purchase_timestamp' AS c, order_purchase_timestamp AS v FROM orders
    UNION ALL SELECT 'shop_orders', 'order_approved_at', order_approved_at FROM orders
    UNION ALL SELECT 'shop_orders', 'order_delivered_carrier_date', order_delivered_carrier_date FROM orders
    UNION ALL SELECT 'shop_orders', 'order_delivered_customer_date', order_delivered_customer_date FROM orders
    UNION ALL SELECT 'shop_orders', 'order_estimated_delivery_date', order_estimated_delivery_date FROM orders
    UNION ALL SELECT 'order_items', 'shipping_limit_date', shipping_limit_date FROM items
    UNION ALL SELECT 'order_reviews', 'review_creation_date', review_creation_date FROM reviews
    UNION ALL SELECT 'order_reviews', 'review_answer_timestamp', review_answer_timestamp FROM reviews
), checked AS (
    SELECT t, c, v, NOT regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') OR TRY_CAST(v AS TIMESTAMP) IS NULL AS faulty FROM times
    UNION ALL SELECT 'shop_orders', 'customer_id', customer_id, customer_id NOT IN (SELECT customer_id FROM customers) FROM orders
    UNION ALL SELECT 'order_items', 'order_id', order_id, order_id NOT IN (SELECT order_id FROM shop_orders) FROM items
    UNION ALL SELECT 'order_payments', 'order_id', order_id, order_id NOT IN (SELECT order_id FROM shop_orders) FROM (SELECT DISTINCT * FROM order_payments)
    UNION ALL SELECT 'order_reviews', 'order_id', order_id, order_id NOT IN (SELECT order_id FROM shop_orders) FROM reviews
    UNION ALL SELECT 'order_items', 'product_id', product_id, product_id NOT IN (SELECT product_id FROM products) FROM items
    UNION ALL SELECT 'order_items', 'seller_id', seller_id, seller_id NOT IN (SELECT seller_id FROM sellers) FROM items
    UNION ALL SELECT 'products', 'product_category_name', product_category_name,
        product_category_name NOT IN (SELECT product_category_name FROM category_names WHERE product_category_name IS NOT NULL) FROM goods
    UNION ALL SELECT 'products', 'product_id', product_id, COUNT(*) OVER (PARTITION BY product_id) > 1 FROM goods
)
SELECT t AS table_name, c AS column_name, COUNT(v) AS checked_rows, COUNT(v) FILTER (faulty) AS faulty_rows FROM checked GROUP BY 1, 2
