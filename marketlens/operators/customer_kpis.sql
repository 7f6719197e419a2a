WITH c AS (WITH r AS (SELECT * FROM fact_c WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
anchor AS (SELECT MAX(CAST(order_purchase_timestamp AS DATE)) AS a FROM r),
p AS (SELECT customer_unique_id, MAX(CAST(order_purchase_timestamp AS DATE)) AS last, COUNT(DISTINCT order_id) AS n FROM r GROUP BY 1)
SELECT customer_unique_id, last AS last_purchase_date,
       CAST(date_diff('day', last, a) AS BIGINT) AS days_since_last_order, CAST(n AS BIGINT) AS lifetime_orders
FROM p, anchor WHERE date_diff('day', last, a) >= 90), s AS (WITH m AS (WITH b AS (WITH r AS (SELECT * FROM fact_c WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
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
FROM g, t)
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM c) AS churned_customers,
       (SELECT CAST(COUNT(DISTINCT segment) AS BIGINT) FROM s) AS segments,
       COALESCE((SELECT segment FROM s ORDER BY customers DESC, segment LIMIT 1), 'N/A') AS largest_segment
