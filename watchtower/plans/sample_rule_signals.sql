-- Consecutive aws events to 10.20.0.5 at most 5000 s apart, with the signal text.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), q AS (
    SELECT * FROM ev WHERE data_source = 'aws' AND dst_ip4 = '10.20.0.5'
), p AS (
    SELECT event_id AS event_id_1, lead(event_id) OVER w AS event_id_2,
           dst_ip4 AS dst_ip4_1, lead(dst_ip4) OVER w AS dst_ip4_2,
           access_check_results AS access_check_results_1, lead(access_check_results) OVER w AS access_check_results_2,
           data_source AS data_source_1, lead(data_source) OVER w AS data_source_2,
           ts AS first_ts, lead(ts) OVER w AS ts
    FROM q WINDOW w AS (ORDER BY ts, ingest_offset)
)
SELECT event_id_1, event_id_2, dst_ip4_1, dst_ip4_2, access_check_results_1, access_check_results_2,
       data_source_1, data_source_2, ts,
       '{access_check_results_1=' || coalesce(access_check_results_1, 'null')
       || ', access_check_results_2=' || coalesce(access_check_results_2, 'null')
       || ', data_source_1=' || coalesce(data_source_1, 'null')
       || ', data_source_2=' || coalesce(data_source_2, 'null')
       || ', dst_ip4_1=' || coalesce(dst_ip4_1, 'null')
       || ', dst_ip4_2=' || coalesce(dst_ip4_2, 'null')
       || ', event_id_1=' || CAST(event_id_1 AS VARCHAR)
       || ', event_id_2=' || CAST(event_id_2 AS VARCHAR) || '}' AS signal
FROM p
WHERE event_id_2 IS NOT NULL AND ts - first_ts <= INTERVAL 5000 SECOND
