SELECT CAST(date_trunc('week', CAST(order_purchase_timestamp AS DATE)) AS DATE) AS week_start, category,
       CAST(SUM(gmv_cents) AS DOUBLE) / 100 AS weekly_gmv_brl
FROM fact_c WHERE order_purchase_timestamp IS NOT NULL AND order_status IS NOT NULL AND order_status <> 'canceled' GROUP BY 1, 2
