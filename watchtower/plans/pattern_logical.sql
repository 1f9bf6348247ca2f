-- A role grant followed by both a user update and a password reset of the user within an hour.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), g AS (
    SELECT *, nullif(nfc_normalize(lower(trim(user_name))), '') AS user_key FROM ev WHERE data_source = 'graph'
), grants AS (SELECT * FROM g WHERE event_type = 'Add member to role' AND user_key IS NOT NULL),
u AS (
    SELECT a.ingest_offset AS grant_offset, b.ingest_offset AS update_offset, b.ts AS u_ts
    FROM grants a JOIN g b ON b.user_key = a.user_key AND b.event_type = 'Update user'
      AND (b.ts > a.ts OR (b.ts = a.ts AND b.ingest_offset > a.ingest_offset))
    QUALIFY row_number() OVER (PARTITION BY a.ingest_offset ORDER BY b.ts, b.ingest_offset) = 1
), r AS (
    SELECT a.ingest_offset AS grant_offset, b.ingest_offset AS reset_offset, b.ts AS r_ts
    FROM grants a JOIN g b ON b.user_key = a.user_key AND b.event_type = 'Reset password'
      AND (b.ts > a.ts OR (b.ts = a.ts AND b.ingest_offset > a.ingest_offset))
    QUALIFY row_number() OVER (PARTITION BY a.ingest_offset ORDER BY b.ts, b.ingest_offset) = 1
)
SELECT grants.user_key, grants.ingest_offset AS grant_offset, u.update_offset, r.reset_offset,
       greatest(u.u_ts, r.r_ts) AS ts
FROM grants JOIN u ON u.grant_offset = grants.ingest_offset JOIN r ON r.grant_offset = grants.ingest_offset
WHERE greatest(u.u_ts, r.r_ts) - grants.ts <= INTERVAL 3600 SECOND
