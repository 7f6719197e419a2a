SELECT order_id, customer_unique_id, CAST(order_purchase_timestamp AS DATE) AS purchase_date, CAST(date_trunc('month', CAST(order_purchase_timestamp AS DATE)) AS DATE) AS purchase_month,
       CAST(SUM(gmv_cents) AS DOUBLE) / 100 AS order_gmv_brl
FROM fact_c WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY 1, 2, 3, 4
