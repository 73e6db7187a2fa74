, flagged AS (
    SELECT customerid, productid, quantity, price, transactiondate, paymentmethod, storelocation,
           productcategory, discountapplied, totalamount,
           concat_ws(',',
               CASE WHEN price IS NOT NULL AND (p_n IS NULL OR isinf(p_n)) THEN 'price' END,
               CASE WHEN discountapplied IS NOT NULL AND (d_n IS NULL OR isinf(d_n)) THEN 'discountapplied' END,
               CASE WHEN totalamount IS NOT NULL AND (a_n IS NULL OR isinf(a_n)) THEN 'totalamount' END
           ) AS bad_columns
    FROM repaired
)
SELECT * FROM flagged WHERE bad_columns <> ''
