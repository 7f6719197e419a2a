WITH r AS (
    SELECT *, CAST(order_purchase_timestamp AS DATE) AS d FROM fact_c
    WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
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
), favourite AS (
    SELECT customer_unique_id, category,
           ROW_NUMBER() OVER (PARTITION BY customer_unique_id ORDER BY SUM(gmv_cents) DESC NULLS LAST, category) AS place
    FROM r GROUP BY customer_unique_id, category
)
SELECT customer_unique_id, recency, frequency, CAST(cents AS DOUBLE) / 100 AS monetary, category AS favourite_category
FROM is_now JOIN favourite USING (customer_unique_id)
WHERE segment = 'At-Risk' AND place = 1
