-- Traffic from hosts listed as infected at or before the event.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), listed AS (
    SELECT dst_ip4 AS host, min(ts) AS first_listed FROM ev
    WHERE data_source = 'trendmicro' AND event_type = 'malware_detected' AND severity_id >= 7
      AND dst_ip4 IS NOT NULL AND dst_ip4 <> ''
    GROUP BY dst_ip4
)
SELECT ev.ingest_offset, ev.src_ip4, ev.ts, listed.first_listed
FROM ev JOIN listed ON listed.host = ev.src_ip4 AND ev.ts >= listed.first_listed
