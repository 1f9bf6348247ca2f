import duckdb

from tests.oracle import assert_same
from watchtower.plans import hunts, reference_sql


def test_retro_hunt(spark, sf0001, odd):
    assert assert_same(hunts.retro_hunt(spark, sf0001), sf0001, reference_sql("retro_hunt")) > 0
    assert_same(hunts.retro_hunt(spark, odd), odd, reference_sql("retro_hunt"))


def test_compromise_spread_equals_one_walk_in_order(spark, sf001):
    rows = duckdb.sql(f"""SELECT src_ip4, dst_ip4, ingest_offset, dst_port IN (22, 445, 3389) AS connects,
        data_source = 'trendmicro' AND event_type = 'malware_detected' AND is_suspicious AND severity_id >= 7 AS infected FROM
        (SELECT * FROM '{sf001}/security_events.parquet' WHERE regexp_full_match(event_time, '[0-9]+')
         QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1)
        ORDER BY CAST(event_time AS BIGINT), ingest_offset""").fetchall()
    want = {}
    for src, dst, offset, connects, infected in rows:
        if not dst or dst in want:
            continue
        if infected:
            want[dst] = (offset, 0)
        elif connects and src and src in want:
            want[dst] = (offset, want[src][1] + 1)
    got = {r.ip4: (r.via_offset, r.hops) for r in hunts.compromise_spread(spark, sf001).collect()}
    assert got == want and max(hops for _, hops in want.values()) > 0
