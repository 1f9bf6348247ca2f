-- Running count, sum, mean, minimum and maximum of bytes sent per source address.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
)
SELECT ingest_offset, src_ip4, count(*) OVER w AS n, CAST(sum(bytes_out) OVER w AS BIGINT) AS sum_out,
       avg(bytes_out) OVER w AS avg_out, min(bytes_out) OVER w AS min_out, max(bytes_out) OVER w AS max_out
FROM ev
WINDOW w AS (PARTITION BY src_ip4 ORDER BY ts, ingest_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
