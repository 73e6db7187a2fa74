, vocab AS (
    SELECT 'payment_method' AS field, paymentmethod AS raw_value, count(*) AS lines
    FROM transactions_raw WHERE paymentmethod IS NOT NULL GROUP BY paymentmethod
    UNION ALL
    SELECT 'product_category', productcategory, count(*)
    FROM transactions_raw WHERE productcategory IS NOT NULL GROUP BY productcategory
),
titled AS (
    SELECT field, raw_value, lines,
           array_to_string(list_transform(
               regexp_extract_all(raw_value, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
               lambda w: upper(w[1]) || lower(w[2:])), '') AS title_value
    FROM vocab
)
SELECT field, raw_value, title_value, upper(title_value) AS upper_value, lines FROM titled
