-- Events whose time is below the greatest time of earlier arrivals in the same topic partition.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), m AS (
    SELECT ingest_offset, data_source, ts,
           max(ts) OVER (PARTITION BY ingest_offset // 1000000000000 ORDER BY ingest_ts, ingest_offset
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
    FROM ev
)
SELECT ingest_offset, data_source, ts, max_before,
       CAST((epoch_us(max_before) - epoch_us(ts)) // 1000 AS BIGINT) AS lateness_ms
FROM m WHERE ts < max_before
