-- Full blocks of 50 consecutive events per source address.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), p AS (
    SELECT src_ip4, ts, bytes_out, (row_number() OVER (PARTITION BY src_ip4 ORDER BY ts, ingest_offset) - 1) // 50 + 1 AS block
    FROM ev WHERE src_ip4 IS NOT NULL AND src_ip4 <> ''
)
SELECT src_ip4, block, min(ts) AS first_ts, max(ts) AS last_ts, CAST(sum(bytes_out) AS BIGINT) AS out
FROM p GROUP BY src_ip4, block HAVING count(*) = 50
