SELECT category, CAST(SUM(gmv_cents) AS DOUBLE) / 100 AS total_gmv_brl,
       CAST(SUM(usd_cents) AS DOUBLE) / 100 AS total_gmv_usd,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count
FROM fact_c GROUP BY category
