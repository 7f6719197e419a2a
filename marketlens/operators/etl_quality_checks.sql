SELECT
    unnest(['stg_orders_row_count', 'fact_orders_row_count', 'distinct_orders_in_fact',
            'null_order_id_in_fact', 'unknown_category_rows', 'cancelled_order_rows']) AS check_name,
    unnest([(SELECT count(*) FROM stg_orders), count(*), count(DISTINCT order_id), count(*) - count(order_id),
            count(*) FILTER (product_category_name_english = 'unknown'),
            count(*) FILTER (order_status = 'canceled')])::VARCHAR AS check_value
FROM fact
