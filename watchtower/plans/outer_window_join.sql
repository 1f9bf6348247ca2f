-- Critical findings with the endpoint events on their host within a day; unmatched findings kept.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), q AS (SELECT * FROM ev WHERE data_source = 'qualys' AND vuln_cvss >= 9),
m AS (SELECT * FROM ev WHERE data_source = 'trendmicro')
SELECT q.ingest_offset AS qualys_offset, m.ingest_offset AS trend_offset, q.dst_ip4, q.ts AS qualys_ts, m.ts AS trend_ts
FROM q LEFT JOIN m ON m.dst_ip4 = q.dst_ip4 AND q.dst_ip4 <> ''
  AND m.ts >= q.ts AND m.ts <= q.ts + INTERVAL 86400 SECOND
