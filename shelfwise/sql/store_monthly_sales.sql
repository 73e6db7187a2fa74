SELECT store_sk, sale_year, sale_month,
       count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(total_amount) AS DECIMAL(28, 2)) AS revenue,
       count(DISTINCT customer_sk) AS customers
FROM fact
WHERE store_sk IS NOT NULL
GROUP BY store_sk, sale_year, sale_month
