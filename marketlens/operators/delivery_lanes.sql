WITH centre AS (
    SELECT geolocation_zip_code_prefix AS prefix, radians(AVG(geolocation_lat)) AS lat, radians(AVG(geolocation_lng)) AS lng
    FROM (SELECT DISTINCT * FROM geolocation) GROUP BY 1
), item AS (
    SELECT s.seller_state, c.customer_state, o.order_id, CAST(round(i.freight_value * 100) AS BIGINT) AS freight,
           CAST(order_delivered_customer_date AS DATE) AS delivered, CAST(order_estimated_delivery_date AS DATE) AS promised,
           12742 * asin(sqrt(least(1, sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lng - b.lng) / 2) ** 2))) AS km,
           a.lat IS NULL OR b.lat IS NULL AS unlocated
    FROM stg_items i
    JOIN stg_orders o USING (order_id)
    JOIN stg_customers c USING (customer_id)
    JOIN (SELECT DISTINCT * FROM sellers) s USING (seller_id)
    LEFT JOIN centre a ON a.prefix = s.seller_zip_code_prefix
    LEFT JOIN centre b ON b.prefix = c.customer_zip_code_prefix
    WHERE s.seller_state IS NOT NULL AND c.customer_state IS NOT NULL
), lane AS (
    SELECT seller_state, customer_state, COUNT(DISTINCT order_id) AS orders, SUM(freight) AS freight, COUNT(freight) AS n,
           COUNT(DISTINCT order_id) FILTER (delivered IS NOT NULL AND promised IS NOT NULL) AS dated_orders,
           COUNT(DISTINCT order_id) FILTER (delivered > promised) AS late_orders,
           AVG(km) FILTER (NOT unlocated) AS avg_distance_km
    FROM item GROUP BY 1, 2
)
SELECT seller_state, customer_state, orders,
       CASE WHEN n > 0 THEN CAST((2 * freight + n) // (2 * n) AS DOUBLE) / 100 END AS avg_freight_brl,
       dated_orders, late_orders,
       CASE WHEN dated_orders > 0 THEN CAST((20000 * late_orders + dated_orders) // (2 * dated_orders) AS DOUBLE) / 100 END AS late_rate_pct,
       avg_distance_km
FROM lane
