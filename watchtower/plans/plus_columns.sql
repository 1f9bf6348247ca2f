-- Integer and fractional sums of the sample user function.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
)
SELECT ingest_offset,
       CAST(bytes_in AS BIGINT) + CAST(bytes_out AS BIGINT) + CAST(dst_port AS BIGINT) AS plus_long,
       CAST(cpu_pct AS DOUBLE) + CAST(severity_id AS DOUBLE) AS plus_double
FROM ev
