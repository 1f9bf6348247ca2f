-- Hourly windows starting every 15 minutes per source: count, bytes sent, top severity.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), w AS (
    SELECT data_source, bytes_out, severity_id,
           CAST(floor(epoch_us(ts) / 900000000) AS BIGINT) - k AS q
    FROM ev, (SELECT unnest(range(4)) AS k)
    WHERE data_source IN ('aws', 'qualys', 'trendmicro', 'graph', 'box')
)
SELECT data_source, make_timestamp(q * 900000000) AS window_start, make_timestamp(q * 900000000 + 3600000000) AS window_end,
       count(*) AS n, CAST(sum(bytes_out) AS BIGINT) AS out, max(severity_id) AS max_sev
FROM w GROUP BY data_source, q
