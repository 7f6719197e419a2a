WITH m AS (
    SELECT customer_unique_id AS p, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS m, SUM(gmv_cents) AS cents
    FROM fact_c WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL GROUP BY 1, 2
), c AS (SELECT *, MIN(m) OVER (PARTITION BY p) AS cohort_month FROM m),
k AS (
    SELECT cohort_month, date_diff('month', cohort_month, m) AS cohort_index, COUNT(*) AS n, COALESCE(SUM(cents), 0) AS cents
    FROM c GROUP BY 1, 2
), t AS (
    SELECT *, FIRST_VALUE(n) OVER w AS size, SUM(cents) OVER w AS total
    FROM k WINDOW w AS (PARTITION BY cohort_month ORDER BY cohort_index)
)
SELECT cohort_month, cohort_index, size AS cohort_size, CAST(cents AS DOUBLE) / 100 AS gmv_brl,
       CAST(total AS DOUBLE) / 100 AS cumulative_gmv_brl,
       CAST((2 * total + size) // (2 * size) AS DOUBLE) / 100 AS value_per_customer_brl
FROM t
