-- Last hundred events of each source stream: rows and suspicious events in the window.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
)
SELECT ingest_offset, data_source AS stream, CAST(count(*) OVER w AS INTEGER) AS window_rows,
       count(*) FILTER (WHERE is_suspicious) OVER w AS n_susp
FROM ev WHERE data_source IN ('aws', 'qualys', 'trendmicro', 'graph', 'box')
WINDOW w AS (PARTITION BY data_source ORDER BY ts, ingest_offset ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)
