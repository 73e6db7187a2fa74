, spend AS (
    SELECT customer_sk, product_category, sum(total_amount) AS spend, count(*) AS lines
    FROM fact
    WHERE customer_sk IS NOT NULL AND product_category IS NOT NULL
    GROUP BY customer_sk, product_category
),
cents AS (
    SELECT *, CAST(spend * 100 AS HUGEINT) AS s_c,
           CAST(sum(spend) OVER (PARTITION BY customer_sk) * 100 AS HUGEINT) AS t_c
    FROM spend
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY customer_sk
                                 ORDER BY spend DESC NULLS FIRST, product_category ASC) AS rn
    FROM cents
)
SELECT customer_sk,
       product_category AS top_category,
       CAST(spend AS DECIMAL(28, 2)) AS top_category_spend,
       CAST(CAST(CASE WHEN t_c IS NULL OR t_c = 0 OR s_c IS NULL THEN NULL
                      ELSE sign(s_c) * sign(t_c) * ((2 * abs(10000 * s_c) + abs(t_c)) // (2 * abs(t_c))) END
                 AS DECIMAL(38, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(18, 2)) AS share_of_wallet,
       lines
FROM ranked
WHERE rn = 1
