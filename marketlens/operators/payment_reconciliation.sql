WITH due AS (
    SELECT order_id, SUM(round(price * 100) + round(freight_value * 100)) AS cents, bool_or(price IS NULL OR freight_value IS NULL) AS unknown
    FROM stg_items GROUP BY order_id
), paid AS (
    SELECT order_id, SUM(round(payment_value * 100)) AS cents, bool_or(payment_value IS NULL) AS unknown FROM stg_payments GROUP BY order_id
), amounts AS (
    SELECT order_id, order_status,
           CASE WHEN due.unknown THEN NULL ELSE COALESCE(due.cents, 0) END AS due,
           CASE WHEN paid.unknown THEN NULL ELSE COALESCE(paid.cents, 0) END AS paid
    FROM stg_orders FULL JOIN due USING (order_id) FULL JOIN paid USING (order_id)
)
SELECT order_id, order_status, due / 100 AS due_brl, paid / 100 AS paid_brl, (paid - due) / 100 AS difference_brl FROM amounts
