SELECT c.product_id,
       count(*) AS lines,
       count(DISTINCT c.unit_price) AS prices,
       min(c.unit_price) AS min_price,
       max(c.unit_price) AS max_price,
       count(DISTINCT upper(c.product_category)) AS categories,
       count(DISTINCT md5(upper(c.product_category) || '|' || CAST(c.unit_price AS VARCHAR))) AS products
FROM clean c
WHERE c.product_id IS NOT NULL
GROUP BY c.product_id
