SELECT storelocation AS raw_store_location,
       md5(trim(storelocation, ' ')) AS store_id,
       NULLIF(trim(regexp_replace(storelocation, ',?\s[A-Za-z]{2}\s[0-9]{5}$', ''), ' ,.'), '') AS address,
       NULLIF(regexp_extract(storelocation, '\s([A-Za-z]{2})\s[0-9]{5}$', 1), '') AS state_code,
       NULLIF(regexp_extract(storelocation, '([0-9]{5})$', 1), '') AS zipcode,
       count(*) AS lines
FROM transactions_raw
WHERE storelocation IS NOT NULL
GROUP BY storelocation
