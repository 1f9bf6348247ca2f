-- Successful sign-ins of one user from two different countries within an hour.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), s AS (
    SELECT *, nullif(nfc_normalize(lower(trim(user_name))), '') AS user_key FROM ev
    WHERE data_source = 'graph' AND event_type = 'UserLoggedIn' AND dst_country IS NOT NULL AND dst_country <> ''
)
SELECT a.user_key, a.ingest_offset AS first_offset, b.ingest_offset AS second_offset,
       a.dst_country AS country_1, b.dst_country AS country_2,
       CAST((epoch_us(b.ts) - epoch_us(a.ts)) // 1000000 AS BIGINT) AS gap_s
FROM s a JOIN s b ON b.user_key = a.user_key
  AND (b.ts > a.ts OR (b.ts = a.ts AND b.ingest_offset > a.ingest_offset))
  AND b.ts - a.ts <= INTERVAL 3600 SECOND AND a.dst_country <> b.dst_country
