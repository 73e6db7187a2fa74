, per AS (
    SELECT sale_year, sale_month, payment_method, count(*) AS lines, sum(total_amount) AS revenue
    FROM fact
    GROUP BY sale_year, sale_month, payment_method
),
cents AS (
    SELECT *, CAST(revenue * 100 AS HUGEINT) AS r_c,
           CAST(sum(revenue) OVER (PARTITION BY sale_year, sale_month) * 100 AS HUGEINT) AS m_c
    FROM per
)
SELECT sale_year, sale_month, payment_method, lines,
       CAST(revenue AS DECIMAL(28, 2)) AS revenue,
       CAST(CAST(CASE WHEN m_c IS NULL OR m_c = 0 OR r_c IS NULL THEN NULL
                      ELSE sign(r_c) * sign(m_c) * ((2 * abs(10000 * r_c) + abs(m_c)) // (2 * abs(m_c))) END
                 AS DECIMAL(38, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(18, 2)) AS revenue_share
FROM cents
