SELECT customer_sk,
       max(sale_date) AS last_purchase_date,
       CAST(DATE '2024-12-01' - max(sale_date) AS INTEGER) AS recency_days,
       count(DISTINCT transaction_timestamp) AS frequency,
       CAST(sum(total_amount) AS DECIMAL(28, 2)) AS monetary,
       count(*) AS lines
FROM fact
WHERE customer_sk IS NOT NULL
GROUP BY customer_sk
