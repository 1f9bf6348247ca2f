-- A failed box login and the user's earliest later box login, kept when at most 600 s apart.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), b AS (
    SELECT *, nullif(nfc_normalize(lower(trim(user_name))), '') AS user_key FROM ev WHERE data_source = 'box'
), m AS (
    SELECT f.user_key, f.ingest_offset AS fail_offset, s.ingest_offset AS success_offset, f.ts AS fail_ts, s.ts AS success_ts
    FROM b f JOIN b s
      ON s.user_key = f.user_key AND (s.ts > f.ts OR (s.ts = f.ts AND s.ingest_offset > f.ingest_offset))
    WHERE f.event_type = 'FAILED_LOGIN' AND s.event_type = 'LOGIN'
    QUALIFY row_number() OVER (PARTITION BY f.ingest_offset ORDER BY s.ts, s.ingest_offset) = 1
)
SELECT * FROM m WHERE success_ts - fail_ts <= INTERVAL 600 SECOND
