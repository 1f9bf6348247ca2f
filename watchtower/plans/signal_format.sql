-- aws events rendered as sorted name=value text.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
)
SELECT ingest_offset,
       '{bytes_out=' || coalesce(CAST(bytes_out AS VARCHAR), 'null')
       || ', dst_ip4=' || coalesce(dst_ip4, 'null')
       || ', event_id=' || CAST(event_id AS VARCHAR)
       || ', src_ip4=' || coalesce(src_ip4, 'null')
       || ', user_name=' || coalesce(user_name, 'null') || '}' AS signal
FROM ev WHERE data_source = 'aws'
