-- Hours with at least 100 MB sent and ten times the mean of the user's active hours in the prior week.
WITH RECURSIVE ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), h AS (
    SELECT nullif(nfc_normalize(lower(trim(user_name))), '') AS user_key,
           CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) AS hr, CAST(coalesce(sum(bytes_out), 0) AS BIGINT) AS out
    FROM ev WHERE data_source IN ('box', 'aws')
    GROUP BY 1, 2
), b AS (
    SELECT h.user_key, h.hr, h.out, avg(p.out) AS baseline, count(p.out) AS n_hours
    FROM h LEFT JOIN h p ON p.user_key = h.user_key AND p.hr >= h.hr - 168 AND p.hr < h.hr
    WHERE h.user_key IS NOT NULL
    GROUP BY h.user_key, h.hr, h.out
)
SELECT user_key, make_timestamp(hr * 3600000000) AS window_start, out, baseline, n_hours
FROM b WHERE n_hours >= 3 AND out >= 100000000 AND out >= 10 * baseline
