-- Five or more failures from an address up to its next success, all within an hour of the first.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), g AS (
    SELECT * FROM ev WHERE data_source = 'graph' AND src_ip4 IS NOT NULL AND src_ip4 <> ''
), m AS (
    SELECT a.src_ip4, a.ingest_offset AS first_fail_offset, b.ingest_offset AS success_offset,
           a.ts AS first_ts, b.ts AS success_ts
    FROM g a JOIN g b
      ON b.src_ip4 = a.src_ip4 AND (b.ts > a.ts OR (b.ts = a.ts AND b.ingest_offset > a.ingest_offset))
    WHERE a.event_type = 'UserLoginFailed' AND b.event_type = 'UserLoggedIn'
    QUALIFY row_number() OVER (PARTITION BY a.ingest_offset ORDER BY b.ts, b.ingest_offset) = 1
), n AS (
    SELECT m.first_fail_offset, count(*) AS n_fail
    FROM m JOIN g f ON f.src_ip4 = m.src_ip4 AND f.event_type = 'UserLoginFailed'
      AND (f.ts > m.first_ts OR (f.ts = m.first_ts AND f.ingest_offset >= m.first_fail_offset))
      AND (f.ts < m.success_ts OR (f.ts = m.success_ts AND f.ingest_offset < m.success_offset))
    GROUP BY m.first_fail_offset
)
SELECT m.src_ip4, m.first_fail_offset, n.n_fail, m.success_offset, m.first_ts, m.success_ts
FROM m JOIN n USING (first_fail_offset)
WHERE n.n_fail >= 5 AND m.success_ts - m.first_ts <= INTERVAL 3600 SECOND
