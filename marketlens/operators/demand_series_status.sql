WITH f AS (WITH w AS (SELECT CAST(date_trunc('week', CAST(order_purchase_timestamp AS DATE)) AS DATE) AS week_start, category,
       CAST(SUM(gmv_cents) AS DOUBLE) / 100 AS weekly_gmv_brl
FROM fact_c WHERE order_purchase_timestamp IS NOT NULL AND order_status IS NOT NULL AND order_status <> 'canceled' GROUP BY 1, 2),
s AS (SELECT category, MIN(week_start) AS lo, MAX(week_start) AS hi FROM w GROUP BY 1),
d AS (SELECT category, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS week_start FROM s)
SELECT d.category, d.week_start, COALESCE(w.weekly_gmv_brl, 0.0) AS weekly_gmv_brl
FROM d LEFT JOIN w USING (category, week_start))
SELECT category, MIN(week_start) AS first_week, MAX(week_start) AS last_week, CAST(COUNT(*) AS BIGINT) AS weeks,
       CAST(COUNT(*) FILTER (WHERE weekly_gmv_brl = 0) AS BIGINT) AS zero_weeks,
       CASE WHEN COUNT(*) <= 22 THEN 'short' ELSE 'ok' END AS status
FROM f GROUP BY category
