-- Staging, cleaning and the sales fact over the view transactions_raw, as a
-- chain of common table expressions that each job statement extends. The
-- run's as_of is 2024-12-01 00:00:00 UTC.
texts AS (
    SELECT *,
           CAST(price AS VARCHAR) AS p_t,
           CAST(totalamount AS VARCHAR) AS a_t,
           CAST(discountapplied AS VARCHAR) AS d_t
    FROM transactions_raw
),
repairs AS (
    SELECT *,
           regexp_replace(p_t, '([0-9])-([0-9]+)$', '\1e-\2') AS p_e,
           regexp_replace(p_t, '[^0-9eE.+-]', '', 'g') AS p_j,
           regexp_replace(a_t, '([0-9])-([0-9]+)$', '\1e-\2') AS a_e,
           regexp_replace(a_t, '[^0-9eE.+-]', '', 'g') AS a_j,
           regexp_replace(d_t, '([0-9])-([0-9]+)%?$', '\1e-\2') AS d_e,
           regexp_replace(d_t, '[^0-9eE.+-]', '', 'g') AS d_j
    FROM texts
),
repaired AS (
    SELECT *,
           TRY_CAST(CASE
               WHEN regexp_matches(p_t, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN p_t
               WHEN regexp_matches(p_e, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN p_e
               WHEN regexp_matches(p_j, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN p_j
           END AS DOUBLE) AS p_n,
           TRY_CAST(CASE
               WHEN regexp_matches(a_t, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN a_t
               WHEN regexp_matches(a_e, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN a_e
               WHEN regexp_matches(a_j, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN a_j
           END AS DOUBLE) AS a_n,
           TRY_CAST(CASE
               WHEN regexp_matches(d_t, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN d_t
               WHEN regexp_matches(d_e, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN d_e
               WHEN regexp_matches(d_j, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN d_j
           END AS DOUBLE) AS d_n
    FROM repairs
),
stg AS (
    SELECT customerid AS customer_id,
           productid AS product_id,
           CAST(round_even(quantity, 0) AS INTEGER) AS quantity,
           CASE WHEN isinf(p_n) THEN NULL ELSE p_n END AS unit_price,
           CASE WHEN isinf(a_n) THEN NULL ELSE a_n END AS total_amount,
           paymentmethod AS payment_method,
           productcategory AS product_category,
           storelocation AS store_location,
           CASE WHEN isinf(d_n) THEN NULL ELSE d_n END AS discount_percent,
           CAST(transactiondate AS VARCHAR) AS transaction_timestamp,
           TIMESTAMP '2024-12-01 00:00:00' AS _ingested_at
    FROM repaired
),
time_parts AS (
    SELECT *,
           regexp_extract(transaction_timestamp,
               '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?)?$',
               ['m', 'd', 'y', 'h', 'mi', 's']) AS tp
    FROM stg
),
time_fields AS (
    SELECT *,
           TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(tp.y AS INTEGER), TRY_CAST(tp.m AS INTEGER),
                           TRY_CAST(tp.d AS INTEGER)) AS DATE) AS p_date,
           COALESCE(TRY_CAST(NULLIF(tp.h, '') AS INTEGER), 0) AS p_hour,
           COALESCE(TRY_CAST(NULLIF(tp.mi, '') AS INTEGER), 0) AS p_minute
    FROM time_parts
),
clean_keyed AS (
    SELECT customer_id, product_id, quantity,
           p_date + p_hour * INTERVAL 1 HOUR + p_minute * INTERVAL 1 MINUTE AS parsed_ts,
           p_date AS sale_date,
           CASE WHEN p_date IS NOT NULL THEN printf('%02d:%02d:00', p_hour, p_minute) END AS sale_time,
           CAST(year(p_date) AS INTEGER) AS sale_year,
           CAST(month(p_date) AS INTEGER) AS sale_month,
           CAST(weekofyear(p_date) AS INTEGER) AS sale_week,
           CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(18, 2)) AS unit_price,
           CAST(CAST(total_amount AS VARCHAR) AS DECIMAL(18, 2)) AS total_amount,
           CAST(CAST(discount_percent AS VARCHAR) AS DECIMAL(18, 2)) AS discount_percent,
           array_to_string(list_transform(
               regexp_extract_all(payment_method, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
               lambda w: upper(w[1]) || lower(w[2:])), '') AS payment_method,
           array_to_string(list_transform(
               regexp_extract_all(product_category, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
               lambda w: upper(w[1]) || lower(w[2:])), '') AS product_category,
           store_location,
           _ingested_at
    FROM time_fields
),
clean AS (
    SELECT customer_id, product_id, quantity, parsed_ts, sale_date, sale_time, sale_year,
           sale_month, sale_week, unit_price, total_amount, discount_percent, payment_method,
           product_category, store_location, _ingested_at, parsed_ts AS transaction_timestamp
    FROM clean_keyed
),
fact AS (
    SELECT md5(concat_ws('|', COALESCE(CAST(customer_id AS VARCHAR), ''),
                         COALESCE(product_category, ''),
                         COALESCE(strftime(parsed_ts, '%Y-%m-%d %H:%M:%S') || '+00', ''))) AS sales_sk,
           md5(CAST(customer_id AS VARCHAR)) AS customer_sk,
           md5(upper(product_category) || '|' || CAST(unit_price AS VARCHAR)) AS product_sk,
           md5(trim(store_location, ' ')) AS store_sk,
           quantity, unit_price, total_amount, discount_percent, sale_date, sale_time,
           sale_year, sale_month, sale_week,
           upper(payment_method) AS payment_method,
           upper(product_category) AS product_category,
           transaction_timestamp,
           TIMESTAMP '2024-12-01 00:00:00' AS _fact_ingested_at,
           TIMESTAMP '2024-12-01 00:00:00' AS _fact_created_at
    FROM clean
)
