-- Events per severity band over the last hour, an event counting in each band it meets.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), banded AS (
    SELECT 'elevated' AS band, ingest_offset, ts FROM ev WHERE severity_id >= 4
    UNION ALL SELECT 'high', ingest_offset, ts FROM ev WHERE severity_id >= 7
    UNION ALL SELECT 'low', ingest_offset, ts FROM ev WHERE severity_id <= 3
)
SELECT e.band, e.ingest_offset, count(*) AS n_1h
FROM banded e JOIN banded f ON f.band = e.band AND f.ts > e.ts - INTERVAL 3600 SECOND
  AND (f.ts < e.ts OR (f.ts = e.ts AND f.ingest_offset <= e.ingest_offset))
GROUP BY e.band, e.ingest_offset
