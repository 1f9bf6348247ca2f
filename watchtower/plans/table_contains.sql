-- Events whose source address is on the watch list after its last change.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), last AS (
    SELECT trim(indicator) AS address, lower(op) AS op FROM indicators WHERE ind_type = 'ip4'
    QUALIFY row_number() OVER (PARTITION BY trim(indicator) ORDER BY change_ts DESC, change_id DESC) = 1
)
SELECT ingest_offset, event_id, src_ip4, ts FROM ev
WHERE src_ip4 IN (SELECT address FROM last WHERE op IN ('add', 'update'))
