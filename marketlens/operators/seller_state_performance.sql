WITH s AS (
    SELECT f.*, s.seller_state, CAST(round(delivery_days * 86400) AS BIGINT) AS secs
    FROM fact_c f LEFT JOIN (SELECT DISTINCT * FROM sellers) s USING (seller_id)
    WHERE f.seller_id IS NOT NULL
)
SELECT seller_state, COUNT(DISTINCT seller_id) AS sellers, CAST(SUM(gmv_cents) AS DOUBLE) / 100 AS gmv_brl,
       COUNT(DISTINCT order_id) AS orders,
       CAST(round(CAST(SUM(secs) AS DECIMAL(38, 12)) / (COUNT(secs) * 86400), 2) AS DOUBLE) AS avg_delivery_days,
       CAST(round(CAST(AVG(avg_review_score) AS DECIMAL(38, 10)), 2) AS DOUBLE) AS avg_review_score
FROM s GROUP BY seller_state
