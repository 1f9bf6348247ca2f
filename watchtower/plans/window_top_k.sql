-- The five destinations with the most bytes sent in each hour.
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts
    FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
), h AS (
    SELECT CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) AS k, dst_ip4, CAST(sum(bytes_out) AS BIGINT) AS out
    FROM ev WHERE dst_ip4 IS NOT NULL AND dst_ip4 <> ''
    GROUP BY 1, 2 HAVING sum(bytes_out) IS NOT NULL
)
SELECT make_timestamp(k * 3600000000) AS window_start, CAST(rank AS INTEGER) AS rank, dst_ip4, out
FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY out DESC, dst_ip4) AS rank FROM h)
WHERE rank <= 5
