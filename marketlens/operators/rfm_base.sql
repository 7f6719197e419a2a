WITH r AS (SELECT * FROM fact_c WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
anchor AS (SELECT MAX(CAST(order_purchase_timestamp AS DATE)) AS a FROM r),
t AS (SELECT DISTINCT customer_unique_id, order_id, CAST(order_purchase_timestamp AS DATE) AS d, gmv_cents FROM r),
p AS (SELECT customer_unique_id, MAX(d) AS last, COUNT(DISTINCT order_id) AS f, SUM(gmv_cents) AS m FROM t GROUP BY 1)
SELECT customer_unique_id, CAST(date_diff('day', last, a) AS BIGINT) AS recency, CAST(f AS BIGINT) AS frequency,
       CAST(m AS DOUBLE) / 100 AS monetary
FROM p, anchor
