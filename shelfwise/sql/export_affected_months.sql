, export_text AS (
    -- The export's values with the usual CSV NA spellings read as NULL.
    SELECT CASE WHEN CAST(customerid AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CAST(customerid AS VARCHAR) END AS customerid,
           CASE WHEN CAST(productid AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CAST(productid AS VARCHAR) END AS productid,
           CASE WHEN CAST(quantity AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CAST(quantity AS VARCHAR) END AS quantity,
           CASE WHEN CAST(price AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CAST(price AS VARCHAR) END AS price,
           CASE WHEN CAST(transactiondate AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CAST(transactiondate AS VARCHAR) END AS transactiondate,
           CASE WHEN CAST(paymentmethod AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CAST(paymentmethod AS VARCHAR) END AS paymentmethod,
           CASE WHEN CAST(storelocation AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CAST(storelocation AS VARCHAR) END AS storelocation,
           CASE WHEN CAST(productcategory AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CAST(productcategory AS VARCHAR) END AS productcategory,
           CASE WHEN CAST(discountapplied AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CAST(discountapplied AS VARCHAR) END AS discountapplied,
           CASE WHEN CAST(totalamount AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CAST(totalamount AS VARCHAR) END AS totalamount,
           CASE WHEN CAST(register_no AS VARCHAR) IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE CAST(register_no AS VARCHAR) END AS register_no
    FROM pos_export
),
export_parts AS (
    SELECT *,
           regexp_extract(transactiondate,
               '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?)?$',
               ['m', 'd', 'y', 'h', 'mi', 's']) AS tp
    FROM export_text
),
export_checked AS (
    SELECT *,
           transactiondate IS NOT NULL AND NOT COALESCE(
               regexp_matches(transactiondate,
                   '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?)?$')
               AND TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(tp.y AS INTEGER), TRY_CAST(tp.m AS INTEGER),
                                   TRY_CAST(tp.d AS INTEGER)) AS DATE) IS NOT NULL
               AND COALESCE(TRY_CAST(NULLIF(tp.h, '') AS INTEGER), 0) < 24
               AND COALESCE(TRY_CAST(NULLIF(tp.mi, '') AS INTEGER), 0) < 60
               AND COALESCE(TRY_CAST(NULLIF(tp.s, '') AS INTEGER), 0) < 60, false) AS bad_time,
           quantity IS NOT NULL AND NOT regexp_matches(quantity, '^[+-]?[0-9]+$') AS bad_qty
    FROM export_parts
)
, accepted AS (
    SELECT CAST(customerid AS BIGINT) AS customerid, productid, CAST(quantity AS DOUBLE) AS quantity,
           price, transactiondate, paymentmethod, storelocation, productcategory, discountapplied, totalamount
    FROM export_checked
    WHERE NOT bad_time AND NOT bad_qty
),
inserted AS (
    SELECT a.*
    FROM accepted a
    WHERE NOT EXISTS (
        SELECT 1 FROM transactions_raw r
        WHERE r.customerid IS NOT DISTINCT FROM a.customerid AND r.productid IS NOT DISTINCT FROM a.productid AND r.quantity IS NOT DISTINCT FROM a.quantity AND r.price IS NOT DISTINCT FROM a.price AND r.transactiondate IS NOT DISTINCT FROM a.transactiondate AND r.paymentmethod IS NOT DISTINCT FROM a.paymentmethod AND r.storelocation IS NOT DISTINCT FROM a.storelocation AND r.productcategory IS NOT DISTINCT FROM a.productcategory AND r.discountapplied IS NOT DISTINCT FROM a.discountapplied AND r.totalamount IS NOT DISTINCT FROM a.totalamount
    )
)
, inserted_parts AS (
    SELECT regexp_extract(transactiondate,
               '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?)?$',
               ['m', 'd', 'y', 'h', 'mi', 's']) AS ip
    FROM inserted
),
inserted_months AS (
    SELECT TRY_CAST(NULLIF(ip.y, '') AS INTEGER) AS sale_year, TRY_CAST(NULLIF(ip.m, '') AS INTEGER) AS sale_month
    FROM inserted_parts
)
SELECT sale_year, sale_month, count(*) AS rows,
       CASE WHEN sale_year IS NULL THEN NULL ELSE sale_year * 12 + sale_month < 2025 * 12 + 1 END AS late
FROM inserted_months
GROUP BY sale_year, sale_month
