, base AS (
    SELECT sale_date, sale_year, sale_month, sale_week,
           CASE WHEN product_sk IS NOT NULL THEN product_category END AS category,
           count(DISTINCT sales_sk) AS tx, sum(total_amount) AS rev,
           sum(discount_percent) AS disc, sum(quantity) AS units
    FROM fact
    GROUP BY sale_date, sale_year, sale_month, sale_week, category
),
months AS (
    SELECT sale_year, sale_month, count(DISTINCT sale_date) AS active_days,
           sum(tx) AS total_transactions, sum(rev) AS total_revenue,
           CAST(sum(rev) * 100 AS HUGEINT) AS rev_cents, CAST(sum(disc) * 100 AS HUGEINT) AS disc_cents,
           sum(units) AS units
    FROM base
    GROUP BY sale_year, sale_month
),
ranked AS (
    SELECT sale_year, sale_month, category, sum(rev) AS cat_rev,
           rank() OVER (PARTITION BY sale_year, sale_month ORDER BY sum(rev) DESC NULLS FIRST) AS rk
    FROM base
    GROUP BY sale_year, sale_month, category
)
SELECT m.sale_year, m.sale_month,
       CAST(m.active_days AS BIGINT) AS active_days,
       CAST(m.total_transactions AS BIGINT) AS total_transactions,
       CAST(m.total_revenue AS DECIMAL(28, 2)) AS total_revenue,
       CAST(CAST(CASE WHEN m.total_transactions = 0 OR m.rev_cents IS NULL THEN NULL
                      WHEN m.rev_cents >= 0 THEN (2 * m.rev_cents + m.total_transactions) // (2 * m.total_transactions)
                      ELSE -((2 * (-m.rev_cents) + m.total_transactions) // (2 * m.total_transactions)) END
                 AS DECIMAL(38, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(18, 2)) AS avg_order_value,
       CAST(CAST(CASE WHEN m.total_transactions = 0 OR m.disc_cents IS NULL THEN NULL
                      WHEN m.disc_cents >= 0 THEN (2 * m.disc_cents + m.total_transactions) // (2 * m.total_transactions)
                      ELSE -((2 * (-m.disc_cents) + m.total_transactions) // (2 * m.total_transactions)) END
                 AS DECIMAL(38, 0)) * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(18, 2)) AS avg_discount_percent,
       CAST(m.units AS BIGINT) AS total_units_sold,
       r.category AS top_category,
       CAST(r.cat_rev AS DECIMAL(28, 2)) AS top_category_revenue,
       TIMESTAMP '2024-12-01 00:00:00' AS _mart_created_at
FROM months m
LEFT JOIN ranked r
  ON m.sale_year = r.sale_year AND m.sale_month = r.sale_month AND r.rk = 1
