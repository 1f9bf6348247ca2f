-- Severity band, actor with default, larger byte count and whole cpu percent.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
)
SELECT ingest_offset,
       CASE WHEN severity_id >= 7 THEN 'high' WHEN severity_id >= 4 THEN 'medium'
            WHEN severity_id IS NOT NULL THEN 'low' ELSE 'unknown' END AS band,
       CASE WHEN user_name IS NOT NULL AND user_name <> '' THEN user_name ELSE 'unknown' END AS actor,
       CASE WHEN bytes_in IS NULL THEN bytes_out WHEN bytes_out IS NULL THEN bytes_in
            ELSE greatest(bytes_in, bytes_out) END AS peak,
       CAST(trunc(cpu_pct) AS INTEGER) AS cpu_whole
FROM ev
