-- A failed sign-in whose very next graph event of the user is a success.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), g AS (
    SELECT *, nullif(nfc_normalize(lower(trim(user_name))), '') AS user_key FROM ev WHERE data_source = 'graph'
), s AS (
    SELECT user_key, ingest_offset AS a_offset, ts AS a_ts, event_type,
           lead(ingest_offset) OVER w AS b_offset, lead(ts) OVER w AS b_ts, lead(event_type) OVER w AS next_type
    FROM g WHERE user_key IS NOT NULL
    WINDOW w AS (PARTITION BY user_key ORDER BY ts, ingest_offset)
)
SELECT user_key, a_offset, b_offset, a_ts, b_ts FROM s
WHERE event_type = 'UserLoginFailed' AND next_type = 'UserLoggedIn'
