-- Hits of indicators before they were first put on the watch list, per indicator and field.
WITH ev AS (
  SELECT *, make_timestamp(CAST(event_time AS BIGINT) * 1000) AS ts FROM security_events
  WHERE regexp_full_match(event_time, '[0-9]+')
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), vals AS (
  SELECT ts, 'src_ip4' AS field, 'ip4' AS ind_type, lower(trim(src_ip4)) AS indicator FROM ev
  UNION ALL SELECT ts, 'dst_ip4', 'ip4', lower(trim(dst_ip4)) FROM ev
  UNION ALL SELECT ts, 'user_name', 'user', nfc_normalize(lower(trim(user_name))) FROM ev
  UNION ALL SELECT ts, 'file_hash_sha256', 'sha256', lower(trim(file_hash_sha256)) FROM ev
), listed AS (
  SELECT ind_type, lower(trim(indicator)) AS indicator, min(change_ts) AS listed_ts FROM indicators
  WHERE lower(op) IN ('add', 'update') GROUP BY ALL
)
SELECT ind_type, indicator, field, listed_ts, count(*) AS n, min(ts) AS first_ts, max(ts) AS last_ts
FROM vals JOIN listed USING (ind_type, indicator) WHERE indicator <> '' AND ts < listed_ts GROUP BY ALL
