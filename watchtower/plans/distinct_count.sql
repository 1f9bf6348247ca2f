-- Distinct destination ports of the source address over the last 60 s, per event.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), s AS (SELECT * FROM ev WHERE src_ip4 IS NOT NULL AND src_ip4 <> '')
SELECT e.ingest_offset, e.src_ip4, count(DISTINCT f.dst_port) AS n_ports
FROM s e JOIN s f ON f.src_ip4 = e.src_ip4 AND f.ts > e.ts - INTERVAL 60 SECOND
  AND (f.ts < e.ts OR (f.ts = e.ts AND f.ingest_offset <= e.ingest_offset))
GROUP BY e.ingest_offset, e.src_ip4
