-- Gaps of an hour or more between consecutive events of a source.
WITH RECURSIVE ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), g AS (
    SELECT data_source, lag(ts) OVER (PARTITION BY data_source ORDER BY ts, ingest_offset) AS last_seen, ts AS resumed
    FROM ev WHERE data_source IN ('aws', 'qualys', 'trendmicro', 'graph', 'box')
)
SELECT data_source, last_seen, resumed, CAST((epoch_us(resumed) - epoch_us(last_seen)) // 1000000 AS BIGINT) AS gap_s
FROM g WHERE last_seen IS NOT NULL AND resumed - last_seen >= INTERVAL 3600 SECOND
