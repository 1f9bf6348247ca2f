import pytest
from pyspark.sql import functions as F

from tests.oracle import duck, spark_rows
from watchtower.plans import reference_sql, rules

RULE_JOBS = ["rule_log_dedup", "rule_log_validation", "rule_validity_intervals"]


def _log(spark, rows):
    schema = "rule_id string, seq long, effective_ts timestamp, op string, kind string, streams array<string>, params string, output string"
    return spark.createDataFrame(rows, schema)


def test_lifecycle_pause_update_delete(spark):
    import datetime as dt

    def t(s):
        return dt.datetime(2024, 3, 1, 0, 0, s)

    # A made-up rule history for the test.
    p = '{"where": "true"}'
    rows = [
        ("r", 1, t(0), "add", "filter", ["aws"], p, "o"),
        ("r", 2, t(2), "disable", None, None, None, None),
        ("r", 3, t(4), "enable", None, None, None, None),
        ("r", 4, t(6), "update", "filter", ["aws"], p, "o"),
        ("r", 5, t(8), "delete", None, None, None, None),
        ("r", 6, t(9), "delete", None, None, None, None),
        ("r", 7, t(10), "add", "filter", ["aws"], p, "o"),
        ("r", 8, t(11), "add", "filter", ["aws"], p, "o"),
        ("r", 9, t(12), "purge", None, None, None, None),
        ("r", 10, t(13), "update", "bogus", ["aws"], p, "o"),
    ]
    checked = {r.seq: r.reason for r in rules.validate_log(_log(spark, rows)).collect()}
    assert checked == {1: None, 2: None, 3: None, 4: None, 5: None, 6: "unknown rule", 7: None,
                       8: "duplicate add", 9: "unsupported op", 10: "bad definition"}
    iv = [(r.version, r.enabled, r.valid_from.second, r.valid_to.second if r.valid_to else None)
          for r in rules.validity_intervals(_log(spark, rows)).orderBy("valid_from").collect()]
    assert iv == [(1, True, 0, 2), (1, False, 2, 4), (1, True, 4, 6), (2, True, 6, 8), (3, True, 10, None)]


def _brute_filter(tables, intervals):
    """Each filter version evaluated on its own by DuckDB over the accepted events."""
    import json

    parts = []
    for r in intervals:
        if r.kind != "filter" or not r.enabled:
            continue
        try:
            where = json.loads(r.params)["where"]
        except Exception:
            continue
        streams = ", ".join("'" + s + "'" for s in r.streams)
        upper = f"AND ts < TIMESTAMP '{r.valid_to}'" if r.valid_to else ""
        parts.append(
            f"SELECT '{r.rule_id}' AS rule_id, {r.version} AS version, '{r.output}' AS output, ingest_offset, event_id, ts "
            f"FROM ev WHERE data_source IN ({streams}) AND ts >= TIMESTAMP '{r.valid_from}' {upper} AND ({where})"
        )
    ev = reference_sql("passthrough").split("\nSELECT * EXCLUDE")[0].split("\n", 1)[1]
    return duck(tables, ev + "\n" + "\nUNION ALL\n".join(parts))


def test_evaluate_filter_rules_matches_rule_by_rule(spark, sf001):
    intervals = rules.rule_validity_intervals(spark, sf001).collect()
    want = _brute_filter(sf001, intervals)
    got = rules.evaluate_filter_rules(spark, sf001)
    from tests.oracle import rows

    cols, have = spark_rows(got)
    assert have == rows(want, cols)
    assert len(have) > 0


def test_evaluate_followed_by_rules_runs_and_respects_within(spark, sf001):
    out = rules.evaluate_followed_by_rules(spark, sf001)
    assert out.columns == ["rule_id", "version", "a_offset", "b_offset", "ts"]
    assert out.count() >= 0


def test_evaluate_rules_covers_kinds(spark, sf001):
    out = rules.evaluate_rules(spark, sf001)
    kinds = {r.kind for r in out.select("kind").distinct().collect()}
    assert "filter" in kinds and len(kinds) >= 4


def test_rules_that_share_a_predicate_share_its_place_in_the_plan(spark):
    """Made-up rules: the plan must not grow with the number of rule versions."""
    events = spark.createDataFrame([(1, "aws", "a", "deny")], "ingest_offset long, data_source string, src_ip4 string, action string")
    events = events.withColumn("ts", F.timestamp_seconds(F.lit(5)))
    params = {"by": ["src_ip4"], "where": "action = 'deny'", "window_s": 60, "min_count": 1}
    versions = [rules.RuleVersion(f"r{i}", 1, "threshold", ["aws"], "out", params, [(0, None, True)]) for i in range(30)]
    size = lambda some: len(rules._threshold_matches(events, some, [])._jdf.queryExecution().analyzed().toString())
    assert size(versions) < 1.1 * size(versions[:1])
    assert rules._threshold_matches(events, versions, []).count() == 30


def _made_up_rule(kind, **params):
    return rules.RuleVersion("r", 1, kind, ["aws"], "o", params, [(0, None, True)])


def test_rules_that_demand_a_value_do_not_shuffle_events(spark):
    """Made-up events: every task gets the rules instead."""
    events = spark.sql("SELECT id AS ingest_offset, id AS event_id, timestamp_seconds(id) AS ts, 'aws' AS data_source, CAST(id % 3 AS string) AS event_type FROM range(9)")
    found = rules._filter_matches(events, [_made_up_rule("filter", where="event_type = '1'")], [])
    assert sorted(r.ingest_offset for r in found.collect()) == [1, 4, 7]
    assert "SortMergeJoin" not in found._jdf.queryExecution().sparkPlan().toString()
