-- Password resets with no sign-in of the user within the next hour, decided by the latest event time.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), g AS (
    SELECT *, nullif(nfc_normalize(lower(trim(user_name))), '') AS user_key FROM ev WHERE data_source = 'graph'
), resets AS (SELECT * FROM g WHERE event_type = 'Reset password' AND user_key IS NOT NULL),
nxt AS (
    SELECT a.ingest_offset AS reset_offset, b.ts AS b_ts
    FROM resets a JOIN g b ON b.user_key = a.user_key AND b.event_type = 'UserLoggedIn'
      AND (b.ts > a.ts OR (b.ts = a.ts AND b.ingest_offset > a.ingest_offset))
    QUALIFY row_number() OVER (PARTITION BY a.ingest_offset ORDER BY b.ts, b.ingest_offset) = 1
)
SELECT r.user_key, r.ingest_offset AS reset_offset, r.ts AS reset_ts, r.ts + INTERVAL 3600 SECOND AS deadline
FROM resets r LEFT JOIN nxt ON nxt.reset_offset = r.ingest_offset
WHERE (nxt.b_ts IS NULL OR nxt.b_ts - r.ts > INTERVAL 3600 SECOND)
  AND r.ts + INTERVAL 3600 SECOND <= (SELECT max(ts) FROM ev)
