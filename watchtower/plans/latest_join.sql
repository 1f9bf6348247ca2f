-- Each event with the latest ip4 watch-list change of its source address at or before it.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), c AS (SELECT *, trim(indicator) AS address FROM indicators WHERE ind_type = 'ip4')
SELECT ev.ingest_offset, ev.src_ip4, c.change_id, lower(c.op) AS op, c.severity, c.feed
FROM ev LEFT JOIN c ON c.address = ev.src_ip4 AND ev.src_ip4 <> '' AND c.change_ts <= ev.ts
QUALIFY row_number() OVER (PARTITION BY ev.ingest_offset ORDER BY c.change_ts DESC NULLS LAST, c.change_id DESC NULLS LAST) = 1
