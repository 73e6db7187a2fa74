SELECT event_id, till_id, received_at, customerid, productid, quantity, price, transactiondate,
       paymentmethod, storelocation, productcategory, discountapplied, totalamount
FROM pos_feed
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
