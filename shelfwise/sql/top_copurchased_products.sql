, items AS (
    SELECT customer_sk, sale_date, product_sk, count(*) AS n
    FROM fact
    WHERE customer_sk IS NOT NULL AND product_sk IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY customer_sk, sale_date, product_sk
),
baskets AS (
    SELECT count(*) AS b FROM (SELECT DISTINCT customer_sk, sale_date FROM items)
),
pairs AS (
    SELECT x.product_sk AS product_a, y.product_sk AS product_b, sum(x.n * y.n) AS cnt
    FROM items x
    JOIN items y
      ON x.customer_sk = y.customer_sk AND x.sale_date = y.sale_date AND x.product_sk <> y.product_sk
    GROUP BY x.product_sk, y.product_sk
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY product_a ORDER BY cnt DESC, product_b ASC) AS rn
    FROM pairs
)
SELECT product_a, CAST(rn AS INTEGER) AS rank, product_b,
       CAST(cnt AS BIGINT) AS cooccurrence_count,
       CAST(CAST((2 * 10000 * cnt + b) // (2 * b) AS DECIMAL(38, 0))
            * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(18, 2)) AS support
FROM ranked CROSS JOIN baskets
WHERE rn <= 5
