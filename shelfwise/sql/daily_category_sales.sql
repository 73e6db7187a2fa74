SELECT sale_date, sale_year, sale_month, sale_week,
       CASE WHEN product_sk IS NOT NULL THEN product_category END AS category,
       count(DISTINCT sales_sk) AS transactions,
       CAST(sum(total_amount) AS DECIMAL(28, 2)) AS revenue,
       CAST(sum(discount_percent) AS DECIMAL(28, 2)) AS discount_sum,
       CAST(sum(quantity) AS BIGINT) AS units,
       avg(CAST(unit_price AS DOUBLE)) AS avg_unit_price
FROM fact
GROUP BY sale_date, sale_year, sale_month, sale_week, category
