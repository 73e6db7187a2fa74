SELECT sale_year, sale_month,
       CASE WHEN product_sk IS NOT NULL THEN product_category END AS category,
       CAST(sum(total_amount) AS DECIMAL(28, 2)) AS category_revenue,
       CAST(rank() OVER (PARTITION BY sale_year, sale_month
                         ORDER BY sum(total_amount) DESC NULLS FIRST) AS INTEGER) AS category_rank
FROM fact
GROUP BY sale_year, sale_month, category
