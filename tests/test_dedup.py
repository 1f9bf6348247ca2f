import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from watchtower.operators.dedup import keep_after_interval
from watchtower.plans import windowed


def _made_up(spark, n=400, seed=7):
    # Made-up events for the test: a few keys (one null), many tied timestamps.
    rnd = random.Random(seed)
    base = dt.datetime(2024, 3, 1)
    rows = []
    for off in range(n):
        key = rnd.choice(["a", "b", None, "hot", "hot", "hot"])
        t = base + dt.timedelta(seconds=rnd.choice([0, 5, 6, 12]) + 7 * rnd.randrange(0, 60))
        rows.append((off, key, t))
    return spark.createDataFrame(rows, "ingest_offset long, k string, ts timestamp")


def _rows(df):
    return sorted(r.ingest_offset for r in df.select("ingest_offset").collect())


def _brute(df, interval_s):
    last, kept = {}, []
    for r in sorted(df.collect(), key=lambda r: (r.ts, r.ingest_offset)):
        if r.k not in last or (r.ts - last[r.k]).total_seconds() >= interval_s:
            kept.append(r.ingest_offset)
            last[r.k] = r.ts
    return sorted(kept)


@pytest.mark.parametrize("interval_s", [10, 60])
def test_doubling_scan_and_brute_force_agree(spark, interval_s):
    df = _made_up(spark)
    want = _brute(df, interval_s)
    assert _rows(keep_after_interval(df, ["k"], interval_s, hot_rows=10**9)) == want
    assert _rows(keep_after_interval(df, ["k"], interval_s, hot_rows=0)) == want
    assert _rows(keep_after_interval(df, ["k"], interval_s, hot_rows=100)) == want


def test_deduplicate_hot_path_on_tables(spark, odd):
    ev = windowed.accepted_events(spark, odd).select("ingest_offset", "ts", "dst_ip4", "event_type")
    scan = keep_after_interval(ev, ["dst_ip4", "event_type"], 3600, hot_rows=10**9)
    mixed = keep_after_interval(ev, ["dst_ip4", "event_type"], 3600, hot_rows=5)
    assert _rows(scan) == _rows(mixed)


def test_lower_median_matches_sorting(spark):
    import math

    from watchtower.operators.aggregates import lower_median

    # Made-up values for the test: negatives, ties, large magnitudes and an all-null group.
    rnd = random.Random(3)
    rows = [("g1", rnd.choice([-5, -5, 0, 1, 2, 2, 2, 900, 10**9])) for _ in range(101)]
    rows += [("g2", rnd.randrange(-(2**31), 2**31 - 1)) for _ in range(64)]
    rows += [("g3", None), ("g3", None), ("g4", 7)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r.g: (r.median, r.n) for r in lower_median(df, ["g"], "v").collect()}
    for g in ("g1", "g2", "g4"):
        vals = sorted(v for k, v in rows if k == g and v is not None)
        assert got[g] == (vals[math.ceil(len(vals) / 2) - 1], len(vals)), g
    assert got["g3"] == (None, 0)
