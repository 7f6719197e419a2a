WITH a AS (
    SELECT DISTINCT customer_unique_id AS p, CAST(date_trunc('month', CAST(order_purchase_timestamp AS DATE)) AS DATE) AS m FROM fact_c WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), c AS (SELECT p, MIN(m) AS cm FROM a GROUP BY p),
x AS (SELECT c.cm, (year(a.m) - year(c.cm)) * 12 + (month(a.m) - month(c.cm)) AS idx FROM a JOIN c USING (p)),
k AS (SELECT cm, idx, COUNT(*) AS n FROM x GROUP BY 1, 2),
s AS (SELECT cm, n AS size FROM k WHERE idx = 0)
SELECT k.cm AS cohort_month, CAST(k.idx AS BIGINT) AS cohort_index, CAST(s.size AS BIGINT) AS cohort_size,
       CAST(k.n AS BIGINT) AS retained_customers, CASE WHEN (k.n) IS NULL OR (s.size) IS NULL OR (s.size) = 0 THEN NULL ELSE CAST(sign(CAST((k.n) AS HUGEINT)) * sign(CAST((s.size) AS HUGEINT)) * ((20000 * abs(CAST((k.n) AS HUGEINT)) + abs(CAST((s.size) AS HUGEINT))) // (2 * abs(CAST((s.size) AS HUGEINT)))) AS DOUBLE) / 100 END AS retention_rate_pct
FROM k JOIN s USING (cm)
