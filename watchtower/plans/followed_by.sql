-- Each failed graph sign-in paired with the earliest later success from the same address.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), g AS (
    SELECT * FROM ev WHERE data_source = 'graph' AND src_ip4 IS NOT NULL AND src_ip4 <> ''
)
SELECT a.src_ip4, a.ingest_offset AS a_offset, b.ingest_offset AS b_offset, a.ts AS a_ts, b.ts AS b_ts
FROM g a JOIN g b
  ON b.src_ip4 = a.src_ip4 AND (b.ts > a.ts OR (b.ts = a.ts AND b.ingest_offset > a.ingest_offset))
WHERE a.event_type = 'UserLoginFailed' AND b.event_type = 'UserLoggedIn'
QUALIFY row_number() OVER (PARTITION BY a.ingest_offset ORDER BY b.ts, b.ingest_offset) = 1
