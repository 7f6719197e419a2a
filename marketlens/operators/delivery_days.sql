SELECT order_id, CAST(epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp) AS DOUBLE) / 86400000000 AS delivery_days FROM stg_orders
