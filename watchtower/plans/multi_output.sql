-- Denied and failed events tagged with their output name.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
)
SELECT 'denied' AS output, ingest_offset, event_id, ts, dst_port AS reason FROM ev WHERE action = 'deny'
UNION ALL
SELECT 'failed', ingest_offset, event_id, ts, CAST(NULL AS INTEGER) FROM ev WHERE action = 'failure'
