import pytest

from tests.oracle import assert_same
from watchtower.operators.windows import sliding_distinct
from watchtower.plans import detections, reference_sql

DETECTION_JOBS = [
    "brute_force_detection", "port_scan_detection", "exfiltration_detection", "critical_asset_alerts",
    "silent_source_detection",
]


@pytest.mark.parametrize("name", DETECTION_JOBS)
def test_against_sql(spark, sf001, name):
    assert_same(getattr(detections, name)(spark, sf001), sf001, reference_sql(name))


@pytest.mark.parametrize("name", DETECTION_JOBS)
def test_against_sql_odd_rows(spark, odd, name):
    assert_same(getattr(detections, name)(spark, odd), odd, reference_sql(name))


def test_detections_fire_on_sample_data(spark, sf001):
    # The generated tables plant bursts, scans and gaps; each detector must find some.
    for name in DETECTION_JOBS:
        assert getattr(detections, name)(spark, sf001).count() > 0, name


def test_distinct_counts_shuffle_events_without_joining_them_again(spark):
    """Made-up connections: the ports of an address within a minute, ports seen again counted once."""
    rows = [(i, s, "10.0.0.1", p) for i, (s, p) in enumerate([(0, 1), (10, 2), (20, 1), (65, 3), (200, None), (201, 1)])]
    events = spark.createDataFrame(rows, "ingest_offset long, s long, src_ip4 string, dst_port int").selectExpr("*", "timestamp_seconds(s) AS ts")
    counted = sliding_distinct(events, ["src_ip4"], 60, "dst_port", "n")
    assert [r.n for r in counted.orderBy("ingest_offset").collect()] == [1, 2, 2, 3, 0, 1]
    assert "Join" not in counted._jdf.queryExecution().optimizedPlan().toString()
