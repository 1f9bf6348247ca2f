-- Position of each event in its stream by event time and by arrival.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), p AS (
    SELECT ingest_offset, data_source AS stream,
           row_number() OVER (PARTITION BY data_source ORDER BY ts, ingest_offset) AS pos,
           row_number() OVER (PARTITION BY data_source ORDER BY ingest_ts, ingest_offset) AS arrival_pos
    FROM ev WHERE data_source IN ('aws', 'qualys', 'trendmicro', 'graph', 'box')
)
SELECT ingest_offset, stream, pos, arrival_pos, pos <> arrival_pos AS disordered FROM p
