SELECT customer_unique_id, MIN(CAST(date_trunc('month', CAST(order_purchase_timestamp AS DATE)) AS DATE)) AS cohort_month FROM fact_c WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY 1
