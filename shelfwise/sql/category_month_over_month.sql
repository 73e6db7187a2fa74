, per AS (
    SELECT product_category, sale_year, sale_month, sale_year * 12 + sale_month - 1 AS idx,
           sum(total_amount) AS revenue
    FROM fact
    WHERE product_category IS NOT NULL AND sale_year IS NOT NULL
    GROUP BY product_category, sale_year, sale_month
),
prev AS (
    SELECT a.*, b.revenue AS prev_revenue
    FROM per a
    LEFT JOIN per b ON a.product_category = b.product_category AND b.idx = a.idx - 1
),
cents AS (
    SELECT *, CAST((revenue - prev_revenue) * 100 AS HUGEINT) AS d_c,
           CAST(prev_revenue * 100 AS HUGEINT) AS p_c
    FROM prev
)
SELECT product_category, sale_year, sale_month,
       CAST(revenue AS DECIMAL(28, 2)) AS revenue,
       CAST(prev_revenue AS DECIMAL(28, 2)) AS prev_revenue,
       CAST(CAST(CASE WHEN p_c IS NULL OR p_c = 0 OR d_c IS NULL THEN NULL
                      ELSE sign(d_c) * sign(p_c) * ((2 * abs(10000 * d_c) + abs(p_c)) // (2 * abs(p_c))) END
                 AS DECIMAL(38, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(18, 2)) AS change_pct
FROM cents
