-- Events matching a compound predicate under SQL three-valued logic.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
)
SELECT ingest_offset, event_id, ts FROM ev
WHERE coalesce(dst_port IN (22, 3389) AND action = 'deny', false)
   OR coalesce(is_suspicious AND user_name IS NOT NULL AND user_name <> '', false)
   OR coalesce(bytes_out >= 100000000, false)
