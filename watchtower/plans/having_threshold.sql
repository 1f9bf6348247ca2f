-- Five-minute tumbling windows with at least 20 denied or failed events from one source address.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), b AS (
    SELECT src_ip4, CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) AS k FROM ev
    WHERE action IN ('deny', 'failure') AND src_ip4 IS NOT NULL AND src_ip4 <> ''
)
SELECT src_ip4, make_timestamp(k * 300000000) AS window_start, make_timestamp((k + 1) * 300000000) AS window_end,
       count(*) AS n
FROM b GROUP BY src_ip4, k HAVING count(*) >= 20
