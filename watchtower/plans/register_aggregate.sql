-- Lower median of bytes sent per source per day: the value at position ceil(n/2).
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), g AS (
    SELECT data_source, CAST(ts AS DATE) AS day, bytes_out FROM ev
    WHERE data_source IN ('aws', 'qualys', 'trendmicro', 'graph', 'box')
), r AS (
    SELECT data_source, day, bytes_out,
           row_number() OVER (PARTITION BY data_source, day ORDER BY bytes_out) AS pos,
           count(*) OVER (PARTITION BY data_source, day) AS n
    FROM g WHERE bytes_out IS NOT NULL
)
SELECT k.data_source, k.day, r.bytes_out AS median, coalesce(r.n, 0) AS n
FROM (SELECT DISTINCT data_source, day FROM g) k
LEFT JOIN r ON r.data_source = k.data_source AND r.day = k.day AND r.pos = CAST(ceil(r.n / 2.0) AS BIGINT)
