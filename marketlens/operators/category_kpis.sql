WITH t AS (SELECT category, CAST(SUM(gmv_cents) AS DOUBLE) / 100 AS total_gmv_brl,
       CAST(SUM(usd_cents) AS DOUBLE) / 100 AS total_gmv_usd,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count
FROM fact_c GROUP BY category)
SELECT CAST(COUNT(DISTINCT category) AS BIGINT) AS categories,
       CAST(SUM(CAST(round(total_gmv_brl * 100) AS BIGINT)) AS DOUBLE) / 100 AS total_gmv_brl,
       CAST(SUM(order_count) AS BIGINT) AS orders
FROM t
