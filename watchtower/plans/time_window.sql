-- Per event, the destination's events and bytes received over the last hour, ties by arrival.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), d AS (SELECT * FROM ev WHERE dst_ip4 IS NOT NULL AND dst_ip4 <> '')
SELECT e.ingest_offset, e.dst_ip4, count(*) AS n_1h, CAST(sum(f.bytes_in) AS BIGINT) AS in_1h
FROM d e JOIN d f ON f.dst_ip4 = e.dst_ip4 AND f.ts > e.ts - INTERVAL 3600 SECOND
  AND (f.ts < e.ts OR (f.ts = e.ts AND f.ingest_offset <= e.ingest_offset))
GROUP BY e.ingest_offset, e.dst_ip4
