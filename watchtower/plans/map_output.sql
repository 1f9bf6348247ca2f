-- trendmicro events as name-to-text maps.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
)
SELECT ingest_offset,
       MAP {'event_id': CAST(event_id AS VARCHAR), 'dst_ip4': dst_ip4, 'src_ip4': src_ip4,
            'user_name': user_name, 'dst_port': CAST(dst_port AS VARCHAR), 'file_hash_sha256': file_hash_sha256} AS fields
FROM ev WHERE data_source = 'trendmicro'
