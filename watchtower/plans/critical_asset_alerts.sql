-- Suspicious or severe events against critical or high inventoried hosts, per host and hour.
WITH RECURSIVE ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), cur AS (
    SELECT * FROM assets QUALIFY row_number() OVER (PARTITION BY ip4 ORDER BY updated_ts DESC, asset_id DESC) = 1
), hits AS (
    SELECT ev.dst_ip4, ev.ts, ev.ingest_offset, cur.host, lower(cur.criticality) AS criticality,
           CAST(floor(epoch_us(ev.ts) / 3600000000) AS BIGINT) AS hr
    FROM ev JOIN cur ON cur.ip4 = ev.dst_ip4
    WHERE (ev.is_suspicious OR ev.severity_id >= 8) AND lower(cur.criticality) IN ('critical', 'high')
)
SELECT dst_ip4, make_timestamp(hr * 3600000000) AS window_start, arg_min(ingest_offset, (ts, ingest_offset)) AS first_offset,
       count(*) AS n, any_value(host) AS host, any_value(criticality) AS criticality
FROM hits GROUP BY dst_ip4, hr
