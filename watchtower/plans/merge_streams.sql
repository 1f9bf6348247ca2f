-- aws and graph events tagged with their stream names.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
)
SELECT CASE data_source WHEN 'aws' THEN 'awsStream' ELSE 'graphStream' END AS stream,
       ingest_offset, event_id, user_name, ts
FROM ev WHERE data_source IN ('aws', 'graph')
