SELECT customer_sk, sale_date, count(*) AS lines, count(DISTINCT product_sk) AS distinct_products
FROM fact
WHERE customer_sk IS NOT NULL AND product_sk IS NOT NULL AND sale_date IS NOT NULL
GROUP BY customer_sk, sale_date
