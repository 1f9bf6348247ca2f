-- Critical finding, malware, connections onwards, perhaps a quarantine, each looked up for its finding.
WITH stored AS (
    SELECT * FROM security_events UNION ALL BY NAME SELECT * FROM drill_events
),
ev AS (
    SELECT TRY_CAST(event_time AS BIGINT) AS t, * FROM stored
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
),
v AS (
    SELECT t, ingest_offset AS o, dst_ip4 AS host FROM ev
    WHERE data_source = 'qualys' AND vuln_cvss >= 9 AND dst_ip4 <> ''
),
m AS (
    SELECT v.t AS vt, v.o AS vo, host, min((e.t, e.ingest_offset)) AS m
    FROM v JOIN ev e ON e.dst_ip4 = host AND (e.t, e.ingest_offset) > (v.t, v.o)
    WHERE e.data_source = 'trendmicro' AND e.event_type = 'malware_detected'
    GROUP BY ALL
),
q AS (
    SELECT vo, min((e.t, e.ingest_offset)) AS q
    FROM m JOIN ev e ON e.dst_ip4 = host AND (e.t, e.ingest_offset) > m AND e.t <= vt + 86400000
    WHERE e.data_source = 'trendmicro' AND e.event_type = 'file_quarantined'
    GROUP BY ALL
),
c AS (
    SELECT vo, min((e.t, e.ingest_offset)) AS first, max((e.t, e.ingest_offset)) AS last, count(*) AS n
    FROM m LEFT JOIN q USING (vo)
    JOIN ev e ON e.src_ip4 = host AND (e.t, e.ingest_offset) > m AND e.t <= vt + 86400000
    WHERE e.dst_port IN (22, 445, 3389) AND (q IS NULL OR (e.t, e.ingest_offset) < q)
    GROUP BY ALL
)
SELECT host, vo AS finding_offset, m[2] AS malware_offset, first[2] AS first_connection_offset,
       last[2] AS last_connection_offset, n AS n_connections, q[2] AS quarantine_offset
FROM m JOIN c USING (vo) LEFT JOIN q USING (vo)
