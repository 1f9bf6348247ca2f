import math

import pytest

from tests.oracle import duck
from watchtower.plans import windowed

WINDOW_JOBS = [
    "running_aggregate", "running_statistics", "distinct_count", "having_threshold", "partition_by_value",
    "partition_by_range", "length_window", "time_window", "time_batch_window", "length_batch_window",
    "session_window", "event_time_order", "window_top_k", "late_events", "deduplicate", "register_transform",
    "register_aggregate",
]


EXACT_DISTINCT = """
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
)
SELECT src_ip4, make_timestamp(CAST(floor(epoch_us(ts) / 3600000000) AS BIGINT) * 3600000000) AS window_start,
       count(DISTINCT dst_port) AS exact
FROM ev WHERE src_ip4 IS NOT NULL AND src_ip4 <> '' AND dst_port IS NOT NULL GROUP BY 1, 2
"""


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_approx_distinct_ports_within_five_percent(spark, request, where):
    tables = request.getfixturevalue(where)
    got = {(r.src_ip4, r.window_start): r.n_ports_est for r in windowed.approx_distinct_ports(spark, tables).collect()}
    exact = duck(tables, EXACT_DISTINCT)
    want = {(r.src_ip4, r.window_start.to_pydatetime()): r.exact for r in exact.itertuples()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.05 * v, k


SORTED_VALUES = """
WITH ev AS (
    SELECT *, make_timestamp(TRY_CAST(event_time AS BIGINT) * 1000) AS ts FROM security_events
    WHERE regexp_full_match(event_time, '[0-9]+')
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_offset) = 1
)
SELECT data_source, CAST(ts AS DATE) AS day, list(bytes_out ORDER BY bytes_out) AS vals
FROM ev WHERE data_source IN ('aws', 'qualys', 'trendmicro', 'graph', 'box') AND bytes_out IS NOT NULL
GROUP BY 1, 2
"""


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_bytes_out_percentiles_rank_error(spark, request, where):
    tables = request.getfixturevalue(where)
    got = {(r.data_source, r.day): r for r in windowed.bytes_out_percentiles(spark, tables).collect()}
    want = {(r.data_source, r.day.date() if hasattr(r.day, "date") else r.day): list(r.vals)
            for r in duck(tables, SORTED_VALUES).itertuples()}
    assert set(got) == set(want)
    for k, vals in want.items():
        n = len(vals)
        assert got[k].n == n
        for q, v in ((0.5, got[k].p50), (0.95, got[k].p95), (0.99, got[k].p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (k, q, v)
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n, (k, q)


def test_port_sketches_only_take_the_space_they_need(spark, sf001):
    """Every group of a hash aggregate holds all registers of its estimate from its first row on."""
    plan = windowed.approx_distinct_ports(spark, sf001)._jdf.queryExecution().sparkPlan().toString()
    assert "hll_sketch" in plan and "hyperloglogplusplus" not in plan and "approx_count_distinct" not in plan
