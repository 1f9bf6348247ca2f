-- The first event of each (user, source address).
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), u AS (SELECT *, nullif(nfc_normalize(lower(trim(user_name))), '') AS user_key FROM ev)
SELECT user_key, src_ip4, ingest_offset, ts FROM u
WHERE user_key IS NOT NULL AND src_ip4 IS NOT NULL AND src_ip4 <> ''
QUALIFY row_number() OVER (PARTITION BY user_key, src_ip4 ORDER BY ts, ingest_offset) = 1
