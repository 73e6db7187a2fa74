, sizes AS (
    SELECT customer_sk, sale_date, count(*) AS lines
    FROM fact
    WHERE customer_sk IS NOT NULL AND product_sk IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY customer_sk, sale_date
),
per AS (
    SELECT customer_sk, count(*) AS baskets, sum(lines) AS lines, max(lines) AS max_basket_lines
    FROM sizes
    GROUP BY customer_sk
)
SELECT customer_sk,
       CAST(baskets AS BIGINT) AS baskets,
       CAST(lines AS BIGINT) AS lines,
       CAST(CAST((2 * 100 * lines + baskets) // (2 * baskets) AS DECIMAL(38, 0))
            * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(18, 2)) AS avg_lines_per_basket,
       CAST(max_basket_lines AS BIGINT) AS max_basket_lines
FROM per
