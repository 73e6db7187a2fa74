, feed_firsts AS (
    SELECT * FROM pos_feed
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
),
feed_parts AS (
    SELECT event_id, received_at, storelocation,
           regexp_extract(transactiondate,
               '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?)?$',
               ['m', 'd', 'y', 'h', 'mi', 's']) AS fp
    FROM feed_firsts
),
feed_timed AS (
    SELECT event_id, received_at,
           md5(trim(storelocation, ' ')) AS store_sk,
           TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(fp.y AS INTEGER), TRY_CAST(fp.m AS INTEGER),
                           TRY_CAST(fp.d AS INTEGER)) AS DATE)
               + COALESCE(TRY_CAST(NULLIF(fp.h, '') AS INTEGER), 0) * INTERVAL 1 HOUR
               + COALESCE(TRY_CAST(NULLIF(fp.mi, '') AS INTEGER), 0) * INTERVAL 1 MINUTE AS ts
    FROM feed_parts
),
feed_hours AS (
    SELECT *, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end
    FROM feed_timed
    WHERE ts IS NOT NULL AND store_sk IS NOT NULL
)
SELECT event_id, store_sk, ts AS transaction_timestamp, received_at,
       CAST(epoch_us(CAST(received_at AS TIMESTAMP)) - epoch_us(window_end) AS DOUBLE) / 1e6 AS lateness_seconds
FROM feed_hours
WHERE CAST(received_at AS TIMESTAMP) > window_end + INTERVAL 2 HOUR
