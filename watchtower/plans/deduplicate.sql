-- Events kept when an hour has passed since the last kept event of the same host and type.
WITH RECURSIVE ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), s AS (
    SELECT ingest_offset, dst_ip4, event_type, ts,
           row_number() OVER (PARTITION BY dst_ip4, event_type ORDER BY ts, ingest_offset) AS rn
    FROM ev
), nxt AS (
    SELECT a.ingest_offset, b.ingest_offset AS next_offset
    FROM s a JOIN s b ON b.dst_ip4 IS NOT DISTINCT FROM a.dst_ip4 AND b.event_type IS NOT DISTINCT FROM a.event_type
      AND b.ts >= a.ts + INTERVAL 3600 SECOND
    QUALIFY row_number() OVER (PARTITION BY a.ingest_offset ORDER BY b.ts, b.ingest_offset) = 1
), kept AS (
    SELECT ingest_offset FROM s WHERE rn = 1
    UNION ALL
    SELECT nxt.next_offset FROM kept JOIN nxt ON nxt.ingest_offset = kept.ingest_offset
)
SELECT s.ingest_offset, s.dst_ip4, s.event_type, s.ts FROM kept JOIN s USING (ingest_offset)
