WITH m AS (
    SELECT strftime(CAST(order_purchase_timestamp AS DATE), '%Y-%m') AS order_month, category,
           SUM(gmv_cents) AS b, SUM(usd_cents) AS u
    FROM fact_c WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2
), g AS (SELECT *, LAG(b) OVER (PARTITION BY category ORDER BY order_month) AS p FROM m)
SELECT order_month, category, CAST(b AS DOUBLE) / 100 AS gmv_brl, CAST(u AS DOUBLE) / 100 AS gmv_usd,
       CASE WHEN (b - p) IS NULL OR (p) IS NULL OR (p) = 0 THEN NULL ELSE CAST(sign(CAST((b - p) AS HUGEINT)) * sign(CAST((p) AS HUGEINT)) * ((20000 * abs(CAST((b - p) AS HUGEINT)) + abs(CAST((p) AS HUGEINT))) // (2 * abs(CAST((p) AS HUGEINT)))) AS DOUBLE) / 100 END AS mom_growth_pct
FROM g
