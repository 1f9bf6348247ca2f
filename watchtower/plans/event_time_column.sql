-- Event time of every stored row, null unless event_time is digits only.
SELECT ingest_offset,
       CASE WHEN regexp_full_match(event_time, '[0-9]+')
            THEN make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) END AS event_ts
FROM security_events
