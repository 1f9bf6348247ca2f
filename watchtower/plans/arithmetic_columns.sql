-- Byte totals, ratio, KiB rounded toward zero and the remainder.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), k AS (
    SELECT ingest_offset, bytes_in, bytes_out, CAST(trunc(bytes_out / 1024.0) AS BIGINT) AS kib FROM ev
)
SELECT ingest_offset,
       CAST(bytes_in AS BIGINT) + CAST(bytes_out AS BIGINT) AS total,
       CASE WHEN bytes_in <> 0 THEN CAST(bytes_out AS DOUBLE) / bytes_in END AS ratio,
       kib,
       CAST(bytes_out - 1024 * kib AS INTEGER) AS rem
FROM k
