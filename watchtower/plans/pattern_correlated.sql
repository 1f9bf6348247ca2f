-- A cvss>=9 finding on a host and the earliest later port-445 connection from it, within a day.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), v AS (
    SELECT * FROM ev WHERE data_source = 'qualys' AND vuln_cvss >= 9 AND dst_ip4 IS NOT NULL AND dst_ip4 <> ''
), l AS (
    SELECT * FROM ev WHERE data_source = 'trendmicro' AND dst_port = 445
), m AS (
    SELECT v.dst_ip4 AS host, v.ingest_offset AS vuln_offset, l.ingest_offset AS lateral_offset,
           v.ts AS vuln_ts, l.ts AS lateral_ts
    FROM v JOIN l ON l.src_ip4 = v.dst_ip4 AND (l.ts > v.ts OR (l.ts = v.ts AND l.ingest_offset > v.ingest_offset))
    QUALIFY row_number() OVER (PARTITION BY v.ingest_offset ORDER BY l.ts, l.ingest_offset) = 1
)
SELECT * FROM m WHERE lateral_ts - vuln_ts <= INTERVAL 86400 SECOND
