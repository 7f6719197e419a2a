SELECT customer_state, customer_city, category,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(SUM(gmv_cents) AS DOUBLE) / 100 AS gmv_brl
FROM fact_c WHERE customer_state IS NOT NULL
GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT order_id) >= 10
