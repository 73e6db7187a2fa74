SELECT CAST(isodow(transaction_timestamp) AS INTEGER) AS day_of_week,
       CAST(hour(transaction_timestamp) AS INTEGER) AS hour,
       count(*) AS lines,
       CAST(sum(total_amount) AS DECIMAL(28, 2)) AS revenue,
       count(DISTINCT customer_sk) AS customers
FROM fact
WHERE transaction_timestamp IS NOT NULL
GROUP BY day_of_week, hour
