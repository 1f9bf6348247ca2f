-- Qualys/trendmicro pairs on a host: a 5-finding count window against a one-hour time window.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), qm AS (
    SELECT dst_ip4, ts, ingest_offset, data_source = 'qualys' AS is_q FROM ev
    WHERE data_source IN ('qualys', 'trendmicro') AND dst_ip4 IS NOT NULL AND dst_ip4 <> ''
), ranked AS (
    SELECT *, sum(CASE WHEN is_q THEN 1 ELSE 0 END) OVER (PARTITION BY dst_ip4 ORDER BY ts, ingest_offset
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS nq
    FROM qm
), q AS (SELECT * FROM ranked WHERE is_q), m AS (SELECT * FROM ranked WHERE NOT is_q)
SELECT q.ingest_offset AS qualys_offset, m.ingest_offset AS trend_offset, q.dst_ip4, m.ts
FROM q JOIN m ON m.dst_ip4 = q.dst_ip4 AND (m.ts > q.ts OR (m.ts = q.ts AND m.ingest_offset > q.ingest_offset))
WHERE m.nq - q.nq < 5
UNION ALL
SELECT q.ingest_offset, m.ingest_offset, q.dst_ip4, q.ts
FROM q JOIN m ON m.dst_ip4 = q.dst_ip4 AND (q.ts > m.ts OR (q.ts = m.ts AND q.ingest_offset > m.ingest_offset))
WHERE m.ts > q.ts - INTERVAL 3600 SECOND
