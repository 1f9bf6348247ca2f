-- Bursts of 20 failed sign-ins in ten minutes followed by a success within 30 minutes, once per address per hour.
WITH RECURSIVE ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), s AS (
    SELECT ingest_offset, ts, src_ip4,
           (data_source = 'graph' AND event_type = 'UserLoginFailed') OR (data_source = 'box' AND event_type = 'FAILED_LOGIN') AS is_fail
    FROM ev
    WHERE src_ip4 IS NOT NULL AND src_ip4 <> ''
      AND ((data_source = 'graph' AND event_type IN ('UserLoginFailed', 'UserLoggedIn'))
        OR (data_source = 'box' AND event_type IN ('FAILED_LOGIN', 'LOGIN')))
), trips AS (
    SELECT f.ingest_offset, f.ts, f.src_ip4, count(*) AS n_fail
    FROM s f JOIN s g ON g.is_fail AND g.src_ip4 = f.src_ip4 AND g.ts > f.ts - INTERVAL 600 SECOND
      AND (g.ts < f.ts OR (g.ts = f.ts AND g.ingest_offset <= f.ingest_offset))
    WHERE f.is_fail
    GROUP BY f.ingest_offset, f.ts, f.src_ip4 HAVING count(*) >= 20
), pairs AS (
    SELECT t.src_ip4, t.ingest_offset AS trip_offset, t.ts AS trip_ts, t.n_fail, x.ingest_offset AS success_offset, x.ts AS success_ts
    FROM trips t JOIN s x ON NOT x.is_fail AND x.src_ip4 = t.src_ip4
      AND (x.ts > t.ts OR (x.ts = t.ts AND x.ingest_offset > t.ingest_offset))
    QUALIFY row_number() OVER (PARTITION BY t.ingest_offset ORDER BY x.ts, x.ingest_offset) = 1
), ok AS (
    SELECT *, row_number() OVER (PARTITION BY src_ip4 ORDER BY success_ts, success_offset, trip_ts, trip_offset) AS rn
    FROM pairs WHERE success_ts - trip_ts <= INTERVAL 1800 SECOND
), nxt AS (
    SELECT a.trip_offset, b.trip_offset AS next_trip
    FROM ok a JOIN ok b ON b.src_ip4 = a.src_ip4 AND b.success_ts >= a.success_ts + INTERVAL 3600 SECOND
    QUALIFY row_number() OVER (PARTITION BY a.trip_offset ORDER BY b.rn) = 1
), kept AS (
    SELECT trip_offset FROM ok WHERE rn = 1
    UNION ALL
    SELECT nxt.next_trip FROM kept JOIN nxt ON nxt.trip_offset = kept.trip_offset
)
SELECT ok.src_ip4, ok.trip_offset, ok.n_fail, ok.success_offset, ok.success_ts FROM kept JOIN ok USING (trip_offset)
