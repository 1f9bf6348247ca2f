-- 25 or more distinct ports on one host within 60 s, at most one alert per source per hour.
WITH RECURSIVE ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), s AS (
    SELECT * FROM ev WHERE src_ip4 IS NOT NULL AND src_ip4 <> '' AND dst_ip4 IS NOT NULL AND dst_ip4 <> ''
), c AS (
    SELECT e.src_ip4, e.dst_ip4, e.ingest_offset, e.ts, count(DISTINCT f.dst_port) AS n_ports
    FROM s e JOIN s f ON f.src_ip4 = e.src_ip4 AND f.dst_ip4 = e.dst_ip4 AND f.ts > e.ts - INTERVAL 60 SECOND
      AND (f.ts < e.ts OR (f.ts = e.ts AND f.ingest_offset <= e.ingest_offset))
    GROUP BY e.src_ip4, e.dst_ip4, e.ingest_offset, e.ts HAVING count(DISTINCT f.dst_port) >= 25
), r AS (
    SELECT *, row_number() OVER (PARTITION BY src_ip4 ORDER BY ts, ingest_offset) AS rn FROM c
), nxt AS (
    SELECT a.ingest_offset, b.ingest_offset AS next_offset
    FROM r a JOIN r b ON b.src_ip4 = a.src_ip4 AND b.ts >= a.ts + INTERVAL 3600 SECOND
    QUALIFY row_number() OVER (PARTITION BY a.ingest_offset ORDER BY b.rn) = 1
), kept AS (
    SELECT ingest_offset FROM r WHERE rn = 1
    UNION ALL
    SELECT nxt.next_offset FROM kept JOIN nxt ON nxt.ingest_offset = kept.ingest_offset
)
SELECT r.src_ip4, r.dst_ip4, r.ingest_offset, r.ts, r.n_ports FROM kept JOIN r USING (ingest_offset)
