SELECT r.customer_sk, r.product_sk, r.store_sk, r.transaction_timestamp, r.quantity, r.total_amount, p.purchased_at,
       CAST(date_diff('day', CAST(p.purchased_at AS DATE), CAST(r.transaction_timestamp AS DATE)) AS INTEGER) AS days_to_return
FROM (SELECT * FROM fact WHERE quantity < 0) r
ASOF LEFT JOIN (
    SELECT DISTINCT customer_sk, product_sk, transaction_timestamp AS purchased_at
    FROM fact
    WHERE quantity > 0 AND customer_sk IS NOT NULL AND product_sk IS NOT NULL AND transaction_timestamp IS NOT NULL
) p ON r.customer_sk = p.customer_sk AND r.product_sk = p.product_sk AND r.transaction_timestamp >= p.purchased_at
