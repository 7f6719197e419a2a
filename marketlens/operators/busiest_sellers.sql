WITH d AS (SELECT seller_id,
       CASE WHEN (SUM(secs)) IS NULL OR (COUNT(secs) * 86400) IS NULL OR (COUNT(secs) * 86400) = 0 THEN NULL ELSE CAST(sign(CAST((SUM(secs)) AS HUGEINT)) * sign(CAST((COUNT(secs) * 86400) AS HUGEINT)) * ((200 * abs(CAST((SUM(secs)) AS HUGEINT)) + abs(CAST((COUNT(secs) * 86400) AS HUGEINT))) // (2 * abs(CAST((COUNT(secs) * 86400) AS HUGEINT)))) AS DOUBLE) / 100 END AS avg_delivery_days,
       CAST(round(CAST(AVG(avg_review_score) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_review_score,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count
FROM (SELECT *, CAST(round(delivery_days * 86400) AS BIGINT) AS secs FROM fact_c)
WHERE seller_id IS NOT NULL AND delivery_days IS NOT NULL AND avg_review_score IS NOT NULL
GROUP BY seller_id HAVING COUNT(DISTINCT order_id) >= 20)
SELECT * FROM d ORDER BY order_count DESC, seller_id LIMIT 30
