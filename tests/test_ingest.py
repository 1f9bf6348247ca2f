import json

import pytest

from tests.oracle import assert_same
from watchtower.plans import ingest, reference_sql
from watchtower.sources.ingest import decode_event_bodies, decode_rule_messages, rule_changes, rule_log_messages


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_json_event_ingest_against_sql(spark, request, where):
    tables = request.getfixturevalue(where)
    assert_same(ingest.json_event_ingest(spark, tables), tables, reference_sql("json_event_ingest"))


def test_event_body_reasons(spark):
    # Bodies below are made up for the test.
    good = {"event_id": 0, "event_time": "1", "data_source": "aws", "dst_ip4": "a", "access_check_results": "",
            "src_ip4": "", "user_name": "café", "event_type": "x", "dst_port": 1, "bytes_in": 2, "bytes_out": 3,
            "vuln_cvss": 4, "cpu_pct": 1.5, "is_suspicious": False, "extra": 1}
    cases = {
        1: json.dumps(good),
        2: "  " + json.dumps(good, ensure_ascii=False) + "\n",
        3: json.dumps([good]),
        4: json.dumps({**good, "dst_port": "22"}),
        5: json.dumps({**good, "bytes_out": 2**31}),
        6: json.dumps({**good, "is_suspicious": "yes"}),
        7: json.dumps({k: v for k, v in good.items() if k != "data_source"}),
        8: json.dumps({**good, "event_time": None}),
        9: json.dumps(good)[:40],
        10: "",
        11: json.dumps({**{k: v for k, v in good.items() if k != "user_name"}, "USER_NAME": "x"}),
    }
    df = spark.createDataFrame([(k, v, None) for k, v in cases.items()], "msg_offset long, body string, received_ts timestamp")
    got = {r.msg_offset: r for r in decode_event_bodies(df).collect()}
    assert got[1].reason is None and got[2].reason is None and got[1].user_name == got[2].user_name == "café"
    for k in range(3, 12):
        assert got[k].reason is not None, k


def test_stamp_events_ids_unique_and_stable(spark, sf001):
    a = ingest.stamp_events(spark, sf001)
    rows = a.collect()
    assert len({r.event_id for r in rows}) == len(rows)
    again = {r.msg_offset: r.event_id for r in ingest.stamp_events(spark, sf001).collect()}
    assert all(again[r.msg_offset] == r.event_id for r in rows)


def test_rule_messages_decode(spark):
    # Identifiers and queries below are made up for the test.
    u1, u2, u3 = "11111111-2222-3333-4444-555555555555", "aaaaaaaa-bbbb-cccc-dddd-eeeeeeeeeeee", "0" * 8 + "-0000-0000-0000-" + "0" * 12
    msgs = [
        (1, json.dumps({"ruleId": u1, "query": "from s select *", "sendToPartitionNumber": 3})),
        (2, json.dumps({"addedExecutionPlanMap": {u2: "q2", u1: "q1"}, "updatedExecutionPlanMap": {u3: "q3"},
                        "deletedExecutionPlanId": [u3, u1]})),
        (3, json.dumps({"action": "disable", "queryId": u2})),
        (4, json.dumps({"action": "DISABLE", "queryId": u2})),
        (5, json.dumps({"ruleId": "not-a-uuid", "query": "q"})),
        (6, json.dumps({"ruleId": u1, "query": 5})),
        (7, "null"),
        (8, ""),
        (9, json.dumps({"addedExecutionPlanMap": {}, "updatedExecutionPlanMap": {}, "deletedExecutionPlanId": []})),
        (10, '{"ruleId": "' + u1),
    ]
    df = spark.createDataFrame(msgs, "msg_offset long, value string")
    decoded = decode_rule_messages(df)
    reasons = {r.msg_offset: r.reason for r in decoded.collect()}
    assert [k for k, v in reasons.items() if v is None] == [1, 2, 3, 9]
    changes = [(r.msg_offset, r.ord, r.op, r.rule_id, r.query, r.partition_hint)
               for r in rule_changes(decoded).orderBy("msg_offset", "ord").collect()]
    assert changes == [
        (1, 1, "add", u1, "from s select *", 3), (1, 2, "enable", u1, None, 3),
        (2, 1, "delete", u3, None, -1), (2, 2, "delete", u1, None, -1), (2, 3, "add", u2, "q2", -1),
        (2, 4, "add", u1, "q1", -1), (2, 5, "update", u3, "q3", -1),
        (3, 1, "disable", u2, None, -1),
    ]


def test_rule_source_ingest_runs(spark, sf001, odd):
    for tables in (sf001, odd):
        out = ingest.rule_source_ingest(spark, tables)
        assert out.count() > 0
        assert out.where("op NOT IN ('add', 'update', 'delete', 'enable', 'disable')").count() == 0


def test_rule_publish_round_trip(spark, sf001, odd):
    from pyspark.sql import functions as F

    for tables in (sf001, odd):
        log = spark.read.parquet(f"{tables}/rule_log.parquet")
        msgs = ingest.rule_publish(spark, tables)
        assert msgs.count() == log.count()
        schema = log.schema
        back = msgs.select("msg_key", F.from_json("value", schema).alias("r")).select("msg_key", "r.*")
        assert back.where("msg_key <> rule_id").count() == 0
        assert back.exceptAll(log.withColumn("msg_key", F.col("rule_id")).select(back.columns)).count() == 0
        for v in msgs.limit(50).collect():
            obj = json.loads(v.value)
            assert all(val is not None for val in obj.values())
            assert isinstance(obj["seq"], int)
            if "params" in obj:
                assert isinstance(obj["params"], str)


def test_rule_log_messages_escape_text(spark):
    import datetime as dt

    # Rule text below is made up for the test.
    row = ("r\"1", 1, dt.datetime(2024, 3, 1, 1, 2, 3, 456789), "add", "filter", ["a\\b"], 'x "q" é', None)
    log = spark.createDataFrame([row], "rule_id string, seq long, effective_ts timestamp, op string, kind string, streams array<string>, params string, output string")
    v = json.loads(rule_log_messages(log).collect()[0].value)
    assert v == {"rule_id": 'r"1', "seq": 1, "effective_ts": "2024-03-01T01:02:03.456789Z", "op": "add",
                 "kind": "filter", "streams": ["a\\b"], "params": 'x "q" é'}


def test_text_after_a_json_value_is_refused(spark):
    from pyspark.sql import functions as F

    from watchtower.sources.ingest import whole_json

    texts = ['{"a": 1}', ' {"a": [1]} ', '{"a": 1} x', '{"a": 1}{"a": 1}', '{"a": 1}}', '{"a": 1},{"a": 1}', '{"a": 1}] x', '{"a": 1}} x', "", "{", '{"a":1},"b":{}', None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", whole_json(F.col("t")).isNotNull().alias("ok")).collect()
    assert [r.i for r in rows if r.ok] == [0, 1]
