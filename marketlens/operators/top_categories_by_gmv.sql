WITH t AS (SELECT category, CAST(SUM(gmv_cents) AS DOUBLE) / 100 AS total_gmv_brl FROM fact_c WHERE order_purchase_timestamp IS NOT NULL AND order_status IS NOT NULL AND order_status <> 'canceled' GROUP BY 1)
SELECT category, total_gmv_brl,
       CAST(ROW_NUMBER() OVER (ORDER BY total_gmv_brl DESC NULLS LAST, category) AS BIGINT) AS rank
FROM t
