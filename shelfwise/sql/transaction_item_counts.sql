SELECT customer_sk, transaction_timestamp,
       count(DISTINCT product_sk) AS product_count,
       count(*) AS lines
FROM fact
GROUP BY customer_sk, transaction_timestamp
