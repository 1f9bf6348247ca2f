-- Failed sign-ins and downloads of the same user within the following hour.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), u AS (SELECT *, nullif(nfc_normalize(lower(trim(user_name))), '') AS user_key FROM ev)
SELECT f.user_key, f.ingest_offset AS fail_offset, d.ingest_offset AS download_offset, f.ts AS fail_ts, d.ts AS download_ts
FROM u f JOIN u d ON d.user_key = f.user_key
  AND d.ts >= f.ts AND d.ts <= f.ts + INTERVAL 3600 SECOND
WHERE f.data_source = 'graph' AND f.event_type = 'UserLoginFailed'
  AND d.data_source = 'box' AND d.event_type = 'DOWNLOAD'
