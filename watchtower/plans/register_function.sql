-- Events whose destination is a well-formed address inside 10.20.0.0/16.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), p AS (
    SELECT ingest_offset, dst_ip4, ts, string_split(dst_ip4, '.') AS o FROM ev
    WHERE regexp_full_match(dst_ip4, '[0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}[.][0-9]{1,3}')
)
SELECT ingest_offset, dst_ip4, ts FROM p
WHERE CAST(o[1] AS INTEGER) = 10 AND CAST(o[2] AS INTEGER) = 20
  AND CAST(o[3] AS INTEGER) <= 255 AND CAST(o[4] AS INTEGER) <= 255
