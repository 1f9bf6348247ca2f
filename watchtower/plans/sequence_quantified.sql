-- Adjacent failures of a user, an optional success, then a role grant.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), g AS (
    SELECT user_key, ingest_offset, event_type,
           row_number() OVER (PARTITION BY user_key ORDER BY ts, ingest_offset) AS pos
    FROM (SELECT *, nullif(nfc_normalize(lower(trim(user_name))), '') AS user_key FROM ev WHERE data_source = 'graph')
    WHERE user_key IS NOT NULL
), runs AS (
    SELECT f.user_key, f.ingest_offset AS first_offset, f.pos AS p,
           (SELECT min(x.pos) FROM g x WHERE x.user_key = f.user_key AND x.pos > f.pos
              AND x.event_type <> 'UserLoginFailed') AS q
    FROM g f WHERE f.event_type = 'UserLoginFailed'
)
SELECT r.user_key, r.first_offset, r.q - r.p AS n_fail,
       CASE WHEN e1.event_type = 'UserLoggedIn' THEN e1.ingest_offset END AS success_offset,
       CASE WHEN e1.event_type = 'Add member to role' THEN e1.ingest_offset ELSE e2.ingest_offset END AS grant_offset
FROM runs r
JOIN g e1 ON e1.user_key = r.user_key AND e1.pos = r.q
LEFT JOIN g e2 ON e2.user_key = r.user_key AND e2.pos = r.q + 1
WHERE e1.event_type = 'Add member to role'
   OR (e1.event_type = 'UserLoggedIn' AND e2.event_type = 'Add member to role')
