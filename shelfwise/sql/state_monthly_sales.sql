SELECT upper(NULLIF(regexp_extract(store_location, '\s([A-Za-z]{2})\s[0-9]{5}$', 1), '')) AS state_code,
       sale_year, sale_month,
       count(*) AS lines,
       CAST(sum(total_amount) AS DECIMAL(28, 2)) AS revenue
FROM clean
GROUP BY state_code, sale_year, sale_month
