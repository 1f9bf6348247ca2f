"""Looking rules up by their constants, rules that fail on single rows, and rules of more than two steps."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from watchtower.plans import rules
from watchtower.plans.rule_index import split_predicate

KINDS = {"dst_ip4": "text", "action": "text", "dst_port": "number"}


@pytest.mark.parametrize(("text", "column", "value"), [
    ("dst_ip4 = '10.0.0.1' AND action IN ('deny','blocked')", "dst_ip4", "10.0.0.1"),
    ("severity_id >= 7 and DST_IP4 = 'o''b\\'c\\\\'", "dst_ip4", "o'b'c\\"),
    ("dst_port = 0445 AND action = 'deny'", "dst_port", "445"),
    ("dst_ip4 = 'x' OR action = 'y'", None, None),
    ("NOT dst_ip4 = 'x'", None, None),
    ("(dst_ip4 = 'x')", None, None),
    ("dst_port BETWEEN 1 AND dst_port = 5", None, None),
    ("dst_port = 5 = true", None, None),
    ("dst_port = 4.5", None, None),
    ("dst_port = '5'", None, None),
    ("action = 'a' 'b'", None, None),
    ("action = '\\n'", None, None),
    ("action = 'a' -- AND dst_port = 5", None, None),
])
def test_what_a_predicate_demands(text, column, value):
    found = split_predicate(text, KINDS)
    assert (found.column, found.value) == (column, value)


def _rules(spark, definitions):
    """Made-up rules, each added at the start of time."""
    rows = [(name, 1, dt.datetime(1970, 1, 1), "add", kind, ["aws"], json.dumps(params), "o") for name, kind, params in definitions]
    return spark.createDataFrame(rows, "rule_id string, seq long, effective_ts timestamp, op string, kind string, streams array<string>, params string, output string")


def _events(spark, users):
    """Made-up events a second apart, all to one address."""
    table = spark.createDataFrame(list(enumerate(users)), "ingest_offset long, user_name string")
    return table.select("*", F.col("ingest_offset").alias("event_id"), F.timestamp_seconds(F.col("ingest_offset") + 1_700_000_000).alias("ts"),
                        F.lit("aws").alias("data_source"), F.lit("10.0.0.1").alias("dst_ip4"))


def test_constants_taken_out_change_no_match(spark):
    """Whether looked up or tested on every event (in brackets), a rule matches the same events."""
    users = ["abc", "o'b", "a\\b", "", None, "ABC", 'say "hi"']
    texts = ["user_name = 'abc'", "user_name = 'o\\'b'", "user_name = 'o''b'", "user_name = 'a\\\\b'", "user_name = ''", "user_name = 'abc' AND dst_ip4 <> '10.0.0.2'",
             "event_id = 3", "event_id = 0001 AND dst_ip4 = '10.0.0.1'", "user_name = 'say \\\"hi\\\"'", "user_name = NULL", "user_name <> 'abc' AND dst_ip4 = '10.0.0.1'"]
    log = _rules(spark, [(f"{i}/{way}", "filter", {"where": t if way else f"({t})"}) for i, t in enumerate(texts) for way in (0, 1)])
    got = {}
    for r in rules.rule_matches(_events(spark, users), log, ("filter",)).collect():
        got.setdefault(r.rule_id, set()).add(r.a_offset)
    for i in range(len(texts)):
        assert got.get(f"{i}/0") == got.get(f"{i}/1")
    assert got["2/1"] == {1} and got["3/1"] == {2} and got["7/1"] == {1} and got["8/1"] == {6} and "9/1" not in got


FAILING = ["user_name RLIKE '('", "'abc' RLIKE user_name", "element_at(array(1, 2), int(ingest_offset % 2)) = 1", "dst_ip4 = '10.0.0.1' AND 'abc' RLIKE user_name"]
