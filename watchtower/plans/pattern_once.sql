-- Per host, its first malware detection and the first quarantine after it.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), t AS (
    SELECT * FROM ev WHERE data_source = 'trendmicro' AND dst_ip4 IS NOT NULL AND dst_ip4 <> ''
), firsta AS (
    SELECT * FROM t WHERE event_type = 'malware_detected'
    QUALIFY row_number() OVER (PARTITION BY dst_ip4 ORDER BY ts, ingest_offset) = 1
)
SELECT a.dst_ip4, a.ingest_offset AS a_offset, b.ingest_offset AS b_offset, a.ts AS a_ts, b.ts AS b_ts
FROM firsta a JOIN t b
  ON b.dst_ip4 = a.dst_ip4 AND b.event_type = 'file_quarantined'
  AND (b.ts > a.ts OR (b.ts = a.ts AND b.ingest_offset > a.ingest_offset))
QUALIFY row_number() OVER (PARTITION BY a.dst_ip4 ORDER BY b.ts, b.ingest_offset) = 1
