-- Events with the current inventory record of their destination.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), cur AS (
    SELECT * FROM assets QUALIFY row_number() OVER (PARTITION BY ip4 ORDER BY updated_ts DESC, asset_id DESC) = 1
)
SELECT ev.ingest_offset, ev.dst_ip4, cur.asset_id, cur.host, cur.owner, cur.criticality
FROM ev LEFT JOIN cur ON cur.ip4 = ev.dst_ip4
