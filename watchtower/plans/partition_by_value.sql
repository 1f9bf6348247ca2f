-- Last ten events per destination: rows in the window and bytes sent.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
)
SELECT ingest_offset, dst_ip4, CAST(count(*) OVER w AS INTEGER) AS window_rows, CAST(sum(bytes_out) OVER w AS BIGINT) AS out_10
FROM ev
WINDOW w AS (PARTITION BY dst_ip4 ORDER BY ts, ingest_offset ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
