WITH r AS (
    SELECT *, CAST(order_purchase_timestamp AS DATE) AS d FROM fact_c
    WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), earlier AS (SELECT * FROM r WHERE d <= (SELECT MAX(d) FROM r) - 90),
was_base AS (
    SELECT customer_unique_id, (SELECT MAX(d) FROM earlier) - MAX(d) AS recency, COUNT(DISTINCT order_id) AS frequency, SUM(gmv_cents) AS cents
    FROM (SELECT DISTINCT customer_unique_id, order_id, d, gmv_cents FROM earlier) GROUP BY 1
), was_tiles AS (
    SELECT *, 6 - NTILE(5) OVER (ORDER BY recency, customer_unique_id) AS r,
           NTILE(5) OVER (ORDER BY frequency, customer_unique_id) AS f,
           NTILE(5) OVER (ORDER BY cents NULLS FIRST, customer_unique_id) AS m
    FROM was_base
), was AS (
    SELECT *, CASE WHEN least(r, f, m) >= 4 THEN 'Champions' WHEN least(r, f, m) >= 3 THEN 'Loyal'
                   WHEN r <= 2 AND f >= 3 THEN 'At-Risk' WHEN r <= 2 THEN 'Lost' ELSE 'Potential' END AS segment
    FROM was_tiles
), is_now_base AS (
    SELECT customer_unique_id, (SELECT MAX(d) FROM r) - MAX(d) AS recency, COUNT(DISTINCT order_id) AS frequency, SUM(gmv_cents) AS cents
    FROM (SELECT DISTINCT customer_unique_id, order_id, d, gmv_cents FROM r) GROUP BY 1
), is_now_tiles AS (
    SELECT *, 6 - NTILE(5) OVER (ORDER BY recency, customer_unique_id) AS r,
           NTILE(5) OVER (ORDER BY frequency, customer_unique_id) AS f,
           NTILE(5) OVER (ORDER BY cents NULLS FIRST, customer_unique_id) AS m
    FROM is_now_base
), is_now AS (
    SELECT *, CASE WHEN least(r, f, m) >= 4 THEN 'Champions' WHEN least(r, f, m) >= 3 THEN 'Loyal'
                   WHEN r <= 2 AND f >= 3 THEN 'At-Risk' WHEN r <= 2 THEN 'Lost' ELSE 'Potential' END AS segment
    FROM is_now_tiles
), pairs AS (
    SELECT was.segment AS from_segment, is_now.segment AS to_segment, COUNT(*) AS customers
    FROM is_now LEFT JOIN was USING (customer_unique_id) GROUP BY 1, 2
), shares AS (SELECT *, CAST(SUM(customers) OVER (PARTITION BY from_segment) AS BIGINT) AS everyone FROM pairs)
SELECT from_segment, to_segment, customers,
       CAST((20000 * customers + everyone) // (2 * everyone) AS DOUBLE) / 100 AS pct_of_from
FROM shares
