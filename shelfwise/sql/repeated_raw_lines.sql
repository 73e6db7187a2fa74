SELECT customerid, productid, quantity, price, transactiondate, paymentmethod, storelocation,
       productcategory, discountapplied, totalamount, count(*) AS copies
FROM transactions_raw
GROUP BY ALL
HAVING count(*) > 1
