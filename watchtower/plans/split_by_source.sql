-- Accepted events of the five sources with their stream names.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
)
SELECT ingest_offset, event_id,
       CASE data_source WHEN 'aws' THEN 'awsStream' WHEN 'qualys' THEN 'qualysStream'
            WHEN 'trendmicro' THEN 'trendmicroStream' WHEN 'graph' THEN 'graphStream'
            WHEN 'box' THEN 'boxStream' END AS stream
FROM ev WHERE data_source IN ('aws', 'qualys', 'trendmicro', 'graph', 'box')
