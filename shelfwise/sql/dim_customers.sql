SELECT customer_id,
       md5(CAST(customer_id AS VARCHAR)) AS customer_sk,
       min(parsed_ts) AS first_seen_at,
       max(parsed_ts) AS last_seen_at,
       TIMESTAMP '2024-12-01 00:00:00' AS ingested_at,
       'TBD' AS customer_segment,
       COALESCE(max(parsed_ts) > TIMESTAMP '2024-12-01 00:00:00' - INTERVAL 90 DAY, false) AS is_active,
       TIMESTAMP '2024-12-01 00:00:00' AS record_created_at
FROM clean
GROUP BY customer_id
