-- Bursts of a user's activity separated by at least 30 minutes of silence.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), u AS (
    SELECT *, nullif(nfc_normalize(lower(trim(user_name))), '') AS user_key FROM ev
), g AS (
    SELECT user_key, ts, data_source,
           CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS start
    FROM u WHERE user_key IS NOT NULL
    WINDOW w AS (PARTITION BY user_key ORDER BY ts, ingest_offset)
), s AS (
    SELECT *, sum(start) OVER (PARTITION BY user_key ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g
)
SELECT user_key, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS n,
       count(DISTINCT data_source) AS n_sources
FROM s GROUP BY user_key, sid
