"""Hand-worked cases: small made-up event sequences with known answers.

``A@3`` is an event of type A at second 3; offsets follow the listed order.
"""

import datetime as dt

from pyspark.sql import functions as F

from watchtower.operators.dedup import keep_after_interval
from watchtower.operators.ordinal import first_later, positions
from watchtower.operators.windows import sliding_time
from watchtower.plans.rules import RuleVersion

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def _events(spark, spec, key="u"):
    # Made-up events for the test: (type, second) pairs for one user.
    rows = [(i + 1, T0 + dt.timedelta(seconds=s), key, typ) for i, (typ, s) in enumerate(spec)]
    return spark.createDataFrame(rows, "ingest_offset long, ts timestamp, k string, event_type string")


def _secs(ts):
    return int((ts - T0).total_seconds())


def _pairs(df):
    return sorted((_secs(r.a_ts), _secs(r.b_ts)) for r in df.collect())


def test_overlapping_attempts_share_the_first_b(spark):
    ev = _events(spark, [("A", 1), ("A", 2), ("B", 3), ("B", 4)])
    m = first_later(ev, ["k"], F.col("event_type") == "A", F.col("event_type") == "B")
    assert _pairs(m) == [(1, 3), (2, 3)]


def test_within_limit_is_inclusive_and_no_later_b_is_tried(spark):
    ev = _events(spark, [("A", 0), ("B", 10), ("A", 20), ("B", 31)])
    m = first_later(ev, ["k"], F.col("event_type") == "A", F.col("event_type") == "B")
    m = m.where(F.unix_micros("b_ts") - F.unix_micros("a_ts") <= 10 * 1_000_000)
    assert _pairs(m) == [(0, 10)]


def test_pattern_skips_but_sequence_needs_adjacency(spark):
    ev = _events(spark, [("A", 1), ("C", 2), ("B", 3)])
    pattern = first_later(ev, ["k"], F.col("event_type") == "A", F.col("event_type") == "B")
    assert _pairs(pattern) == [(1, 3)]
    p = positions(ev, ["k"])
    a = p.where("event_type = 'A'").select("k", (F.col("pos") + 1).alias("pos"))
    b = p.where("event_type = 'B'").select("k", "pos")
    assert a.join(b, ["k", "pos"]).count() == 0


def test_absence_decided_only_after_the_deadline(spark):
    ev = _events(spark, [("A", 0), ("B", 3), ("A", 10), ("A", 20)])
    m = first_later(ev, ["k"], F.col("event_type") == "A", F.col("event_type") == "B", how="left")
    as_of = T0 + dt.timedelta(seconds=22)
    deadline = F.col("a_ts") + F.expr("INTERVAL 5 SECONDS")
    missing = F.col("b_ts").isNull() | (F.unix_micros("b_ts") - F.unix_micros("a_ts") > 5 * 1_000_000)
    got = [_secs(r.a_ts) for r in m.where(missing & (deadline <= F.lit(as_of))).collect()]
    assert got == [10]


def test_time_window_count_with_a_tie(spark):
    ev = _events(spark, [("A", 0), ("A", 5), ("A", 5), ("A", 10)])
    out = sliding_time(ev, ["k"], 10, {"n": F.lit(1).cast("long")})
    assert [r.n for r in out.orderBy("ingest_offset").collect()] == [1, 2, 3, 3]


def test_deduplicate_against_last_kept(spark):
    ev = _events(spark, [("A", 0), ("A", 6), ("A", 12), ("A", 21), ("A", 22)])
    for hot in (10**9, 0):
        kept = keep_after_interval(ev, ["k"], 10, hot_rows=hot)
        assert sorted(_secs(r.ts) for r in kept.collect()) == [0, 12, 22]


def _rule_events(spark, spec):
    ev = _events(spark, spec).withColumn("data_source", F.lit("aws"))
    return ev
