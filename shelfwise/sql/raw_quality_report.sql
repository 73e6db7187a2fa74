, raw_time AS (
    SELECT *,
           regexp_extract(CAST(transactiondate AS VARCHAR),
               '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?)?$',
               ['m', 'd', 'y', 'h', 'mi', 's']) AS rtp
    FROM repaired
),
flags AS (
    SELECT *,
           CAST(price IS NOT NULL AND (p_n IS NULL OR isinf(p_n)) AS INTEGER) AS bad_price,
           CAST(totalamount IS NOT NULL AND (a_n IS NULL OR isinf(a_n)) AS INTEGER) AS bad_total,
           CAST(discountapplied IS NOT NULL AND (d_n IS NULL OR isinf(d_n)) AS INTEGER) AS bad_discount,
           CAST(transactiondate IS NOT NULL AND NOT COALESCE(
               regexp_matches(CAST(transactiondate AS VARCHAR),
                   '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?)?$')
               AND TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(rtp.y AS INTEGER), TRY_CAST(rtp.m AS INTEGER),
                                   TRY_CAST(rtp.d AS INTEGER)) AS DATE) IS NOT NULL
               AND COALESCE(TRY_CAST(NULLIF(rtp.h, '') AS INTEGER), 0) < 24
               AND COALESCE(TRY_CAST(NULLIF(rtp.mi, '') AS INTEGER), 0) < 60
               AND COALESCE(TRY_CAST(NULLIF(rtp.s, '') AS INTEGER), 0) < 60, false) AS INTEGER) AS bad_time,
           CAST(quantity IS NOT NULL AND quantity <> floor(quantity) AS INTEGER) AS bad_quantity
    FROM raw_time
),
profile AS (
    SELECT 'customerid' AS column_name, count(*) AS rows, count(*) - count(customerid) AS null_rows,
           0 AS unusable_rows, count(DISTINCT customerid) AS distinct_values FROM flags
    UNION ALL SELECT 'productid', count(*), count(*) - count(productid), 0, count(DISTINCT productid) FROM flags
    UNION ALL SELECT 'quantity', count(*), count(*) - count(quantity), sum(bad_quantity), count(DISTINCT quantity) FROM flags
    UNION ALL SELECT 'price', count(*), count(*) - count(price), sum(bad_price), count(DISTINCT price) FROM flags
    UNION ALL SELECT 'transactiondate', count(*), count(*) - count(transactiondate), sum(bad_time),
                     count(DISTINCT transactiondate) FROM flags
    UNION ALL SELECT 'paymentmethod', count(*), count(*) - count(paymentmethod), 0, count(DISTINCT paymentmethod) FROM flags
    UNION ALL SELECT 'storelocation', count(*), count(*) - count(storelocation), 0, count(DISTINCT storelocation) FROM flags
    UNION ALL SELECT 'productcategory', count(*), count(*) - count(productcategory), 0,
                     count(DISTINCT productcategory) FROM flags
    UNION ALL SELECT 'discountapplied', count(*), count(*) - count(discountapplied), sum(bad_discount),
                     count(DISTINCT discountapplied) FROM flags
    UNION ALL SELECT 'totalamount', count(*), count(*) - count(totalamount), sum(bad_total),
                     count(DISTINCT totalamount) FROM flags
)
SELECT column_name, CAST(rows AS BIGINT) AS rows, CAST(null_rows AS BIGINT) AS null_rows,
       CAST(unusable_rows AS BIGINT) AS unusable_rows, CAST(distinct_values AS BIGINT) AS distinct_values
FROM profile
