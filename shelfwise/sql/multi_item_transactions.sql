, txns AS (
    SELECT customer_sk, transaction_timestamp, count(DISTINCT product_sk) AS product_count
    FROM fact
    GROUP BY customer_sk, transaction_timestamp
),
per AS (
    SELECT customer_sk, count(*) AS total_txns,
           count(*) FILTER (WHERE product_count > 1) AS multi_item_txns
    FROM txns
    GROUP BY customer_sk
)
SELECT customer_sk,
       CAST(total_txns AS BIGINT) AS total_txns,
       CAST(multi_item_txns AS BIGINT) AS multi_item_txns,
       CAST(CAST((2 * 1000 * multi_item_txns + total_txns) // (2 * total_txns) AS DECIMAL(38, 0))
            * CAST(0.001 AS DECIMAL(4, 3)) AS DECIMAL(4, 3)) AS pct_multi_item_txns
FROM per
ORDER BY total_txns DESC, customer_sk ASC NULLS LAST
