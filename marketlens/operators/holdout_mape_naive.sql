WITH s AS (WITH f AS (WITH w AS (SELECT CAST(date_trunc('week', CAST(order_purchase_timestamp AS DATE)) AS DATE) AS week_start, category,
       CAST(SUM(gmv_cents) AS DOUBLE) / 100 AS weekly_gmv_brl
FROM fact_c WHERE order_purchase_timestamp IS NOT NULL AND order_status IS NOT NULL AND order_status <> 'canceled' GROUP BY 1, 2),
s AS (SELECT category, MIN(week_start) AS lo, MAX(week_start) AS hi FROM w GROUP BY 1),
d AS (SELECT category, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS week_start FROM s)
SELECT d.category, d.week_start, COALESCE(w.weekly_gmv_brl, 0.0) AS weekly_gmv_brl
FROM d LEFT JOIN w USING (category, week_start)),
n AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY category ORDER BY week_start DESC) AS back,
             COUNT(*) OVER (PARTITION BY category) AS cnt FROM f)
SELECT category, week_start, weekly_gmv_brl,
       CASE WHEN cnt <= 22 THEN 'short' WHEN back <= 12 THEN 'test' ELSE 'train' END AS split
FROM n),
p AS (SELECT category, arg_max(weekly_gmv_brl, week_start) AS pred FROM s WHERE split = 'train' GROUP BY 1)
SELECT s.category, CAST(COUNT(*) AS BIGINT) AS test_weeks,
       AVG(abs((weekly_gmv_brl - pred) / CASE WHEN abs(weekly_gmv_brl) < 1e-6 THEN 1e-6 ELSE weekly_gmv_brl END)) * 100 AS mape_pct
FROM s JOIN p USING (category) WHERE split = 'test' GROUP BY s.category
