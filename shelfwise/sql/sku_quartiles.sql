, agg AS (
    SELECT product_sk,
           CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
           CAST(sum(total_amount) AS DECIMAL(28, 2)) AS total_revenue
    FROM fact
    GROUP BY product_sk
)
SELECT product_sk, total_quantity_sold, total_revenue,
       CAST(ntile(4) OVER (ORDER BY total_quantity_sold ASC NULLS LAST, product_sk ASC NULLS LAST) AS INTEGER)
           AS quantity_quartile,
       CAST(ntile(4) OVER (ORDER BY total_revenue ASC NULLS LAST, product_sk ASC NULLS LAST) AS INTEGER)
           AS revenue_quartile
FROM agg
