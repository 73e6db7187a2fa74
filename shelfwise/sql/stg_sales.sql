SELECT customer_id, product_id, quantity, unit_price, total_amount, payment_method,
       product_category, store_location, discount_percent, transaction_timestamp, _ingested_at
FROM stg
