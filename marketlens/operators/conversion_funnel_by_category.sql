WITH t AS (
    SELECT DISTINCT order_id, category, order_status,
           order_approved_at IS NOT NULL AS approved,
           COALESCE(order_status = 'canceled', false) AS canceled
    FROM fact_c
), c AS (
    SELECT category, COUNT(*) AS orders, COUNT(*) FILTER (WHERE approved) AS approved_orders,
           COUNT(*) FILTER (WHERE canceled) AS canceled_orders
    FROM t GROUP BY category
)
SELECT category, CAST(orders AS BIGINT) AS orders, CAST(approved_orders AS BIGINT) AS approved_orders,
       CAST(canceled_orders AS BIGINT) AS canceled_orders,
       CASE WHEN (approved_orders) IS NULL OR (orders) IS NULL OR (orders) = 0 THEN NULL ELSE CAST(sign(CAST((approved_orders) AS HUGEINT)) * sign(CAST((orders) AS HUGEINT)) * ((20000 * abs(CAST((approved_orders) AS HUGEINT)) + abs(CAST((orders) AS HUGEINT))) // (2 * abs(CAST((orders) AS HUGEINT)))) AS DOUBLE) / 100 END AS approval_rate_pct,
       CASE WHEN (canceled_orders) IS NULL OR (orders) IS NULL OR (orders) = 0 THEN NULL ELSE CAST(sign(CAST((canceled_orders) AS HUGEINT)) * sign(CAST((orders) AS HUGEINT)) * ((20000 * abs(CAST((canceled_orders) AS HUGEINT)) + abs(CAST((orders) AS HUGEINT))) // (2 * abs(CAST((orders) AS HUGEINT)))) AS DOUBLE) / 100 END AS cancellation_rate_pct
FROM c WHERE orders >= 50
