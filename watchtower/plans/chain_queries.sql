-- Box events whose 64-bit byte total is at least 10 MB.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), first_rule AS (
    SELECT ingest_offset, user_name, event_type, ts, CAST(bytes_in AS BIGINT) + CAST(bytes_out AS BIGINT) AS bytes_total
    FROM ev WHERE data_source = 'box'
)
SELECT * FROM first_rule WHERE bytes_total >= 10000000
