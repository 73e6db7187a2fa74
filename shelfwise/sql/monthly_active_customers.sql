SELECT sale_year, sale_month, count(DISTINCT customer_sk) AS active_customers, count(*) AS lines
FROM fact
WHERE sale_year IS NOT NULL AND customer_sk IS NOT NULL
GROUP BY sale_year, sale_month
