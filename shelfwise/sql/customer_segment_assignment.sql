, customers AS (
    SELECT customer_id, md5(CAST(customer_id AS VARCHAR)) AS customer_sk,
           COALESCE(max(parsed_ts) > TIMESTAMP '2024-12-01 00:00:00' - INTERVAL 90 DAY, false) AS is_active
    FROM clean
    GROUP BY customer_id
),
spend AS (
    SELECT customer_sk, product_category, sum(total_amount) AS spend, count(*) AS lines
    FROM fact
    WHERE customer_sk IS NOT NULL AND product_category IS NOT NULL
    GROUP BY customer_sk, product_category
),
totals AS (
    SELECT *, CAST(spend * 100 AS HUGEINT) AS s_c,
           CAST(sum(spend) OVER (PARTITION BY customer_sk) * 100 AS HUGEINT) AS t_c
    FROM spend
),
shares AS (
    SELECT *,
           CASE WHEN t_c IS NULL OR t_c = 0 OR s_c IS NULL THEN NULL
                ELSE sign(s_c) * sign(t_c) * ((2 * abs(10000 * s_c) + abs(t_c)) // (2 * abs(t_c))) END AS pct_c,
           row_number() OVER (PARTITION BY customer_sk
                              ORDER BY spend DESC NULLS FIRST, product_category ASC) AS rn
    FROM totals
),
top AS (
    SELECT * FROM shares WHERE rn = 1
),
seg AS (
    SELECT product_category AS segment_label, sum(spend) AS total_revenue
    FROM top
    GROUP BY product_category
),
tiers AS (
    SELECT segment_label,
           CASE WHEN total_revenue * (count(total_revenue) OVER ()) > sum(total_revenue) OVER ()
                THEN ' High-Value Category' ELSE ' Regular Category' END AS category_tier
    FROM seg
)
SELECT c.customer_sk, c.customer_id,
       t.product_category AS customer_segment,
       g.category_tier,
       c.is_active
FROM customers c
LEFT JOIN top t ON t.customer_sk = c.customer_sk
LEFT JOIN tiers g ON g.segment_label = t.product_category
WHERE c.customer_sk IS NOT NULL
