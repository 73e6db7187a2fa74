, feed_firsts AS (
    SELECT * FROM pos_feed
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
),
feed_parts AS (
    SELECT event_id, received_at, storelocation, quantity, CAST(totalamount AS VARCHAR) AS t,
           regexp_extract(transactiondate,
               '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: ([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?)?$',
               ['m', 'd', 'y', 'h', 'mi', 's']) AS fp
    FROM feed_firsts
),
feed_timed AS (
    SELECT event_id, received_at, quantity, t,
           md5(trim(storelocation, ' ')) AS store_sk,
           TRY_CAST(printf('%04d-%02d-%02d', TRY_CAST(fp.y AS INTEGER), TRY_CAST(fp.m AS INTEGER),
                           TRY_CAST(fp.d AS INTEGER)) AS DATE)
               + COALESCE(TRY_CAST(NULLIF(fp.h, '') AS INTEGER), 0) * INTERVAL 1 HOUR
               + COALESCE(TRY_CAST(NULLIF(fp.mi, '') AS INTEGER), 0) * INTERVAL 1 MINUTE AS ts
    FROM feed_parts
),
feed_money AS (
    SELECT *,
           CASE WHEN regexp_matches(t, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN t
                WHEN regexp_matches(regexp_replace(t, '([0-9])-([0-9]+)$', '\1e-\2'),
                                    '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                    THEN regexp_replace(t, '([0-9])-([0-9]+)$', '\1e-\2')
                WHEN regexp_matches(regexp_replace(t, '[^0-9eE.+-]', '', 'g'),
                                    '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                    THEN regexp_replace(t, '[^0-9eE.+-]', '', 'g') END AS t_n
    FROM feed_timed
),
feed_hours AS (
    SELECT store_sk, date_trunc('hour', ts) AS window_start,
           date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
           CAST(round_even(quantity, 0) AS INTEGER) AS quantity,
           CAST(CAST(CASE WHEN isinf(TRY_CAST(t_n AS DOUBLE)) THEN NULL ELSE TRY_CAST(t_n AS DOUBLE) END
                     AS VARCHAR) AS DECIMAL(18, 2)) AS total_amount,
           received_at
    FROM feed_money
    WHERE ts IS NOT NULL AND store_sk IS NOT NULL
)
SELECT store_sk, window_start, window_end, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(total_amount) AS DECIMAL(28, 2)) AS revenue
FROM feed_hours
WHERE CAST(received_at AS TIMESTAMP) <= window_end + INTERVAL 2 HOUR
GROUP BY store_sk, window_start, window_end
