, active AS (
    SELECT DISTINCT customer_sk, sale_year, sale_month, sale_year * 12 + sale_month - 1 AS idx
    FROM fact
    WHERE customer_sk IS NOT NULL AND sale_date IS NOT NULL
),
firsts AS (
    SELECT *, min(idx) OVER (PARTITION BY customer_sk) AS first_idx FROM active
)
SELECT sale_year, sale_month,
       count(*) FILTER (WHERE idx = first_idx) AS new_customers,
       count(*) FILTER (WHERE idx > first_idx) AS returning_customers
FROM firsts
GROUP BY sale_year, sale_month
