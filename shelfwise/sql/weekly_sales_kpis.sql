SELECT CAST(isoyear(sale_date) AS INTEGER) AS iso_year,
       CAST(weekofyear(sale_date) AS INTEGER) AS iso_week,
       count(DISTINCT sale_date) AS active_days,
       count(*) AS lines,
       count(DISTINCT sales_sk) AS transactions,
       CAST(sum(total_amount) AS DECIMAL(28, 2)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units
FROM fact
WHERE sale_date IS NOT NULL
GROUP BY iso_year, iso_week
