-- A select list with renamed and repeated columns.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
)
SELECT dst_ip4 AS target, event_id, user_name AS actor, dst_ip4 AS target_again, ingest_offset FROM ev
