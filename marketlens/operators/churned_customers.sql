WITH r AS (SELECT * FROM fact_c WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
anchor AS (SELECT MAX(CAST(order_purchase_timestamp AS DATE)) AS a FROM r),
p AS (SELECT customer_unique_id, MAX(CAST(order_purchase_timestamp AS DATE)) AS last, COUNT(DISTINCT order_id) AS n FROM r GROUP BY 1)
SELECT customer_unique_id, last AS last_purchase_date,
       CAST(date_diff('day', last, a) AS BIGINT) AS days_since_last_order, CAST(n AS BIGINT) AS lifetime_orders
FROM p, anchor WHERE date_diff('day', last, a) >= 90
