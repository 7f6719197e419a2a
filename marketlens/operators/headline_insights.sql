WITH totals AS (SELECT category, SUM(gmv_cents) AS gmv FROM fact_c GROUP BY 1),
share AS (
    SELECT round(100 * SUM(gmv) FILTER (place <= 3) / SUM(gmv), 2) AS top3_gmv_share_pct
    FROM (SELECT gmv, row_number() OVER (ORDER BY gmv DESC NULLS LAST, category) AS place FROM totals)
), buyers AS (
    SELECT round(100 * COUNT(*) FILTER (orders = 1) / COUNT(*), 2) AS never_reordered_pct
    FROM (
        SELECT COUNT(DISTINCT order_id) AS orders FROM fact_c
        WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY customer_unique_id
    )
), segments AS (
WITH m AS (WITH b AS (WITH r AS (SELECT * FROM fact_c WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
anchor AS (SELECT MAX(CAST(order_purchase_timestamp AS DATE)) AS a FROM r),
t AS (SELECT DISTINCT customer_unique_id, order_id, CAST(order_purchase_timestamp AS DATE) AS d, gmv_cents FROM r),
p AS (SELECT customer_unique_id, MAX(d) AS last, COUNT(DISTINCT order_id) AS f, SUM(gmv_cents) AS m FROM t GROUP BY 1)
SELECT customer_unique_id, CAST(date_diff('day', last, a) AS BIGINT) AS recency, CAST(f AS BIGINT) AS frequency,
       CAST(m AS DOUBLE) / 100 AS monetary
FROM p, anchor),
s AS (
    SELECT *,
        6 - NTILE(5) OVER (ORDER BY recency ASC, customer_unique_id) AS r,
        NTILE(5) OVER (ORDER BY frequency ASC, customer_unique_id) AS f,
        NTILE(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_unique_id) AS m
    FROM b
)
SELECT customer_unique_id, recency, frequency, monetary,
       CAST(r AS BIGINT) AS r_score, CAST(f AS BIGINT) AS f_score, CAST(m AS BIGINT) AS m_score,
       CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
            WHEN r >= 3 AND f >= 3 AND m >= 3 THEN 'Loyal'
            WHEN r <= 2 AND f >= 3 THEN 'At-Risk'
            WHEN r <= 2 AND f <= 2 THEN 'Lost'
            ELSE 'Potential' END AS segment
FROM s),
g AS (SELECT segment, COUNT(*) AS customers FROM m GROUP BY segment),
t AS (SELECT COUNT(*) AS total FROM m)
SELECT segment, CAST(customers AS BIGINT) AS customers, CASE WHEN (customers) IS NULL OR (total) IS NULL OR (total) = 0 THEN NULL ELSE CAST(sign(CAST((customers) AS HUGEINT)) * sign(CAST((total) AS HUGEINT)) * ((20000 * abs(CAST((customers) AS HUGEINT)) + abs(CAST((total) AS HUGEINT))) // (2 * abs(CAST((total) AS HUGEINT)))) AS DOUBLE) / 100 END AS pct_of_customers
FROM g, t
), states AS (
WITH g AS (SELECT customer_state, customer_city, category,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(SUM(gmv_cents) AS DOUBLE) / 100 AS gmv_brl
FROM fact_c WHERE customer_state IS NOT NULL
GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT order_id) >= 10)
SELECT customer_state, CAST(SUM(CAST(round(gmv_brl * 100) AS BIGINT)) AS DOUBLE) / 100 AS gmv_brl
FROM g GROUP BY customer_state ORDER BY gmv_brl DESC NULLS LAST, customer_state LIMIT 12
), months AS (
WITH m AS (
    SELECT strftime(CAST(order_purchase_timestamp AS DATE), '%Y-%m') AS order_month, category,
           SUM(gmv_cents) AS b, SUM(usd_cents) AS u
    FROM fact_c WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2
), g AS (SELECT *, LAG(b) OVER (PARTITION BY category ORDER BY order_month) AS p FROM m)
SELECT order_month, category, CAST(b AS DOUBLE) / 100 AS gmv_brl, CAST(u AS DOUBLE) / 100 AS gmv_usd,
       CASE WHEN (b - p) IS NULL OR (p) IS NULL OR (p) = 0 THEN NULL ELSE CAST(sign(CAST((b - p) AS HUGEINT)) * sign(CAST((p) AS HUGEINT)) * ((20000 * abs(CAST((b - p) AS HUGEINT)) + abs(CAST((p) AS HUGEINT))) // (2 * abs(CAST((p) AS HUGEINT)))) AS DOUBLE) / 100 END AS mom_growth_pct
FROM g
)
SELECT top3_gmv_share_pct, never_reordered_pct,
       (SELECT MAX(CASE segment WHEN 'At-Risk' THEN pct_of_customers ELSE 0 END) FROM segments) AS at_risk_pct,
       (SELECT customer_state FROM states ORDER BY gmv_brl DESC NULLS LAST, customer_state LIMIT 1) AS top_state,
       (SELECT category FROM months WHERE mom_growth_pct IS NOT NULL ORDER BY mom_growth_pct DESC, category LIMIT 1) AS fastest_growing_category
FROM share, buyers
