, active AS (
    SELECT DISTINCT customer_sk, sale_year * 12 + sale_month - 1 AS idx
    FROM fact
    WHERE customer_sk IS NOT NULL AND sale_date IS NOT NULL
),
firsts AS (
    SELECT *, min(idx) OVER (PARTITION BY customer_sk) AS first_idx FROM active
),
per AS (
    SELECT first_idx, idx - first_idx AS months_since, count(*) AS active_customers
    FROM firsts
    GROUP BY first_idx, months_since
),
sized AS (
    SELECT *, max(CASE WHEN months_since = 0 THEN active_customers END)
                  OVER (PARTITION BY first_idx) AS cohort_size
    FROM per
)
SELECT CAST(first_idx // 12 AS INTEGER) AS cohort_year,
       CAST(first_idx % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(months_since AS INTEGER) AS months_since,
       active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM sized
