, feed_firsts AS (
    SELECT * FROM pos_feed
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
),
feed_parts AS (
    SELECT event_id, received_at, storelocation, customerid,
           regexp_extract(transactiondate,
               '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?)?$',
               ['m', 'd', 'y', 'h', 'mi', 's']) AS fp
    FROM feed_firsts
),
feed_timed AS (
    SELECT event_id, received_at, customerid,
           md5(trim(storelocation, ' ')) AS store_sk,
           TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(fp.y AS INTEGER), TRY_CAST(fp.m AS INTEGER),
                           TRY_CAST(fp.d AS INTEGER)) AS DATE)
               + COALESCE(TRY_CAST(NULLIF(fp.h, '') AS INTEGER), 0) * INTERVAL 1 HOUR
               + COALESCE(TRY_CAST(NULLIF(fp.mi, '') AS INTEGER), 0) * INTERVAL 1 MINUTE AS ts
    FROM feed_parts
)
SELECT customerid AS customer_id,
       md5(CAST(customerid AS VARCHAR)) AS customer_sk,
       min(ts) AS first_seen_at,
       max(ts) AS last_seen_at,
       TIMESTAMP '2025-01-01 00:00:00' AS ingested_at,
       'TBD' AS customer_segment,
       COALESCE(max(ts) > TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 90 DAY, false) AS is_active,
       TIMESTAMP '2025-01-01 00:00:00' AS record_created_at
FROM feed_timed
GROUP BY customerid
