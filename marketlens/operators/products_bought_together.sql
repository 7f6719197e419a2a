WITH sold AS (SELECT product_id, COUNT(DISTINCT order_id) AS orders FROM stg_items GROUP BY 1),
pair AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(DISTINCT order_id) AS orders_together
    FROM stg_items a JOIN stg_items b USING (order_id) WHERE a.product_id < b.product_id GROUP BY 1, 2
)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together * (SELECT COUNT(DISTINCT order_id) FROM stg_items) / (a.orders * b.orders) AS lift
FROM pair JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b
