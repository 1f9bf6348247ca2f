-- Event fields matching an indicator that was active at the event's time.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), probes AS (
    SELECT ingest_offset, ts, 'src_ip4' AS field, 'ip4' AS ind_type, lower(trim(src_ip4)) AS indicator FROM ev
    UNION ALL SELECT ingest_offset, ts, 'dst_ip4', 'ip4', lower(trim(dst_ip4)) FROM ev
    UNION ALL SELECT ingest_offset, ts, 'user_name', 'user', nfc_normalize(lower(trim(user_name))) FROM ev
    UNION ALL SELECT ingest_offset, ts, 'file_hash_sha256', 'sha256', lower(trim(file_hash_sha256)) FROM ev
), c AS (
    SELECT ind_type, lower(trim(indicator)) AS indicator, change_ts, change_id, lower(op) AS op, severity, expires_ts
    FROM indicators
), latest AS (
    SELECT p.ingest_offset, p.field, p.indicator, p.ts, c.op, c.severity, c.expires_ts
    FROM probes p JOIN c ON c.ind_type = p.ind_type AND c.indicator = p.indicator AND c.change_ts <= p.ts
    WHERE p.indicator IS NOT NULL AND p.indicator <> ''
    QUALIFY row_number() OVER (PARTITION BY p.ingest_offset, p.field ORDER BY c.change_ts DESC, c.change_id DESC) = 1
)
SELECT ingest_offset, field, indicator, severity, ts FROM latest
WHERE op IN ('add', 'update') AND (expires_ts IS NULL OR expires_ts > ts)
