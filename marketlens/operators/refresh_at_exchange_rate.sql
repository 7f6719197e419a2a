WITH o AS (
    SELECT order_id, strftime(order_purchase_timestamp, '%Y-%m') AS order_month,
           SUM(gmv_cents) AS brl, SUM(CAST(round(gmv_cents * 0.25) AS BIGINT)) AS usd,
           MAX(CAST(round(payment_value_brl * 100) AS BIGINT)) AS paid
    FROM fact_c GROUP BY 1, 2
)
SELECT order_month,
       CAST(SUM(brl) AS DOUBLE) / 100 AS item_gmv_brl, CAST(SUM(usd) AS DOUBLE) / 100 AS item_gmv_usd,
       CAST(SUM(paid) AS DOUBLE) / 100 AS payment_value_brl,
       CAST(SUM(CAST(round(paid * 0.25) AS BIGINT)) AS DOUBLE) / 100 AS payment_value_usd
FROM o GROUP BY order_month
