"""Decoding raw messages: JSON event bodies, rule and control messages, rule publishing.

Validation runs on Spark's VARIANT type: ``try_parse_json`` parses each body once and
``schema_of_variant`` reports each field's JSON token type, so "a number sent as text"
or "a string for a boolean" is detected exactly, without Python and without
re-serialising.  Every message is either accepted or sent to a rejects table with
the first reason it failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Fields of an event body and their JSON types, in the order of the event schema.
EVENT_BODY_FIELDS = [
    ("event_id", "int"),
    ("event_time", "string"),
    ("data_source", "string"),
    ("dst_ip4", "string"),
    ("access_check_results", "string"),
    ("src_ip4", "string"),
    ("user_name", "string"),
    ("event_type", "string"),
    ("dst_port", "int"),
    ("bytes_in", "int"),
    ("bytes_out", "int"),
    ("vuln_cvss", "int"),
    ("cpu_pct", "float"),
    ("is_suspicious", "boolean"),
]

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1

UUID_PATTERN = r"\A[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def whole_json(text: Column) -> Column:
    """``text`` as a variant if it is one JSON value with nothing after it, else null.

    The parser stops at the end of the first value.  Inside an array and inside an object
    that end must be followed by the closing bracket, and no text can imitate both.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    one = F.schema_of_variant(listed).isNotNull() & F.schema_of_variant(held).isNotNull()
    return F.when(one, F.try_parse_json(text))


def _vtype(v: Column, path: str) -> Column:
    """JSON type of a member: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID (null),
    OBJECT<...>, ARRAY<...>; null when the member is missing."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def _field_problem(fv: Column, name: str, kind: str) -> tuple[Column, Column]:
    """(reason or null, decoded value) for one field of an event body, given as a variant."""
    t = F.schema_of_variant(fv)
    if kind == "string":
        ok_type = t == "STRING"
        value = F.try_variant_get(fv, "$", "string")
    elif kind == "int":
        ok_type = t == "BIGINT"
        value = F.try_variant_get(fv, "$", "bigint")
    elif kind == "float":
        ok_type = (t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL")
        value = F.try_variant_get(fv, "$", "float")
    else:
        ok_type = t == "BOOLEAN"
        value = F.try_variant_get(fv, "$", "boolean")
    reason = (
        F.when(t.isNull(), F.lit(f"missing {name}"))
        .when(t == "VOID", F.lit(f"null {name}"))
        .when(~ok_type, F.lit(f"wrong type for {name}"))
    )
    if kind == "int":
        reason = reason.when(~value.between(_INT_MIN, _INT_MAX), F.lit(f"out of range {name}"))
        value = value.try_cast("int")
    return reason, value


def decode_event_bodies(messages: DataFrame) -> DataFrame:
    """Decode raw JSON bodies against the event schema.

    Returns every message with the decoded fields and ``reason``: null for an accepted
    body, otherwise the first problem found.  A body is accepted when it is one JSON
    object with all fields present, non-null and of the right JSON type (integers in
    32-bit range); unknown extra fields are ignored.
    """
    v = whole_json(F.trim(F.col("body")))
    # One parse for validity and the top-level type, one that splits the fields out as
    # variants (field names match exactly; other members are skipped).
    fields = F.from_json(F.col("body"), "struct<" + ", ".join(f"`{n}`: variant" for n, _ in EVENT_BODY_FIELDS) + ">")
    m = messages.withColumn("_v", v).withColumn("_f", fields)
    top = F.schema_of_variant(F.col("_v"))
    reason = F.when(F.col("_v").isNull(), F.lit("not valid JSON")).when(
        ~F.coalesce(top.startswith("OBJECT"), F.lit(False)), F.lit("not a JSON object")
    )
    values = []
    for name, kind in EVENT_BODY_FIELDS:
        r, val = _field_problem(F.col("_f").getField(name), name, kind)
        reason = reason.when(r.isNotNull(), r)
        values.append(val.alias(name))
    return m.select("msg_offset", "body", "received_ts", *values, reason.alias("reason"))


def accepted_bodies(messages: DataFrame) -> DataFrame:
    decoded = decode_event_bodies(messages)
    return decoded.where(F.col("reason").isNull()).select("msg_offset", "received_ts", *[n for n, _ in EVENT_BODY_FIELDS])


def rejected_bodies(messages: DataFrame) -> DataFrame:
    decoded = decode_event_bodies(messages)
    return decoded.where(F.col("reason").isNotNull()).select("msg_offset", "body", "reason")


def replay_stable_id(offset: Column) -> Column:
    """A 64-bit id derived from a unique message offset alone.

    Three xor-shift steps form a bijection on 64-bit values, so distinct offsets give
    distinct ids, reruns give the same ids, and no arithmetic can overflow.
    """
    x = offset.cast("long")
    x = x.bitwiseXOR(F.shiftleft(x, 13))
    x = x.bitwiseXOR(F.shiftrightunsigned(x, 7))
    x = x.bitwiseXOR(F.shiftleft(x, 17))
    return x


# ---------------------------------------------------------------- rule messages

_RULE_KEYS = ("ruleId", "query", "sendToPartitionNumber")
_SET_KEYS = ("addedExecutionPlanMap", "updatedExecutionPlanMap", "deletedExecutionPlanId")
_OP_KEYS = ("action", "queryId")

_SET_SCHEMA = (
    "struct<addedExecutionPlanMap: map<string, variant>, updatedExecutionPlanMap: map<string, variant>, "
    "deletedExecutionPlanId: array<variant>>"
)


def _is_uuid(c: Column) -> Column:
    return F.coalesce(c.rlike(UUID_PATTERN), F.lit(False))


def _any_present(v: Column, keys) -> Column:
    out = None
    for k in keys:
        c = _vtype(v, f"$.{k}").isNotNull()
        out = c if out is None else out | c
    return out


def _str(v: Column, key: str) -> Column:
    return F.try_variant_get(v, f"$.{key}", "string")


def drop_retries(messages: DataFrame, window_s: int = 60) -> DataFrame:
    """Drop producer retries: a message repeating the key and value of an earlier one
    received at most ``window_s`` before."""
    w = Window.partitionBy("msg_key", "value").orderBy("msg_offset")
    prev = F.lag("received_ts").over(w)
    gap = F.unix_micros("received_ts") - F.unix_micros(prev)
    retry = prev.isNotNull() & (gap <= window_s * 1_000_000)
    return messages.withColumn("_retry", retry).where(~F.col("_retry")).drop("_retry")


def decode_rule_messages(messages: DataFrame) -> DataFrame:
    """Decode rule and control messages into ordered changes, or a reason to reject.

    Returns one row per message: msg_offset, value, ``changes`` (array of
    struct<op, rule_id, query, partition_hint>, in order) and ``reason`` (null when
    accepted).  A rule ``{ruleId, query[, sendToPartitionNumber]}`` gives an add and an
    enable; a change set gives its deletes, then adds, then updates, each in text
    order; an operation gives one enable or disable.
    """
    v = whole_json(F.col("value"))
    m = messages.withColumn("_v", v)
    V = F.col("_v")
    is_obj = F.coalesce(F.schema_of_variant(V).startswith("OBJECT"), F.lit(False))
    rule_form = _any_present(V, _RULE_KEYS)
    set_form = _any_present(V, _SET_KEYS)
    op_form = _any_present(V, _OP_KEYS)
    n_forms = rule_form.cast("int") + set_form.cast("int") + op_form.cast("int")

    hint_t = _vtype(V, "$.sendToPartitionNumber")
    rule_ok = (
        (_vtype(V, "$.ruleId") == "STRING") & _is_uuid(_str(V, "ruleId")) & (_vtype(V, "$.query") == "STRING")
        & (hint_t.isNull() | (hint_t == "BIGINT"))
    )
    hint = F.coalesce(F.try_variant_get(V, "$.sendToPartitionNumber", "bigint"), F.lit(-1).cast("long"))

    parsed = F.from_json(F.col("value"), _SET_SCHEMA)
    added, updated, deleted = (parsed.getField(k) for k in _SET_KEYS)

    def entries_ok(mp: Column) -> Column:
        return F.forall(F.map_entries(mp), lambda e: _is_uuid(e["key"]) & (F.schema_of_variant(e["value"]) == "STRING"))

    set_ok = (
        F.coalesce(_vtype(V, "$.addedExecutionPlanMap").startswith("OBJECT"), F.lit(False))
        & F.coalesce(_vtype(V, "$.updatedExecutionPlanMap").startswith("OBJECT"), F.lit(False))
        & F.coalesce(_vtype(V, "$.deletedExecutionPlanId").startswith("ARRAY"), F.lit(False))
        & F.coalesce(entries_ok(added), F.lit(False))
        & F.coalesce(entries_ok(updated), F.lit(False))
        & F.coalesce(
            F.forall(deleted, lambda x: (F.schema_of_variant(x) == "STRING") & _is_uuid(x.cast("string"))), F.lit(False)
        )
    )
    op_ok = (
        (_vtype(V, "$.action") == "STRING") & _str(V, "action").isin("enable", "disable")
        & (_vtype(V, "$.queryId") == "STRING") & _is_uuid(_str(V, "queryId"))
    )

    def change(op: Column, rule_id: Column, query: Column, part: Column) -> Column:
        return F.struct(op.alias("op"), rule_id.alias("rule_id"), query.cast("string").alias("query"),
                        part.cast("long").alias("partition_hint"))

    none = F.lit(None).cast("string")
    minus_one = F.lit(-1).cast("long")
    rule_changes = F.array(
        change(F.lit("add"), _str(V, "ruleId"), _str(V, "query"), hint),
        change(F.lit("enable"), _str(V, "ruleId"), none, hint),
    )
    set_changes = F.concat(
        F.transform(deleted, lambda x: change(F.lit("delete"), x.cast("string"), none, minus_one)),
        F.transform(F.map_entries(added), lambda e: change(F.lit("add"), e["key"], e["value"].cast("string"), minus_one)),
        F.transform(F.map_entries(updated), lambda e: change(F.lit("update"), e["key"], e["value"].cast("string"), minus_one)),
    )
    op_changes = F.array(change(_str(V, "action"), _str(V, "queryId"), none, minus_one))

    reason = (
        F.when(V.isNull(), F.lit("not valid JSON"))
        .when(~is_obj, F.lit("not a JSON object"))
        .when(n_forms == 0, F.lit("unknown message form"))
        .when(n_forms > 1, F.lit("mixed message forms"))
        .when(rule_form & ~F.coalesce(rule_ok, F.lit(False)), F.lit("bad rule fields"))
        .when(set_form & ~F.coalesce(set_ok, F.lit(False)), F.lit("bad change set"))
        .when(op_form & ~F.coalesce(op_ok, F.lit(False)), F.lit("bad operation"))
    )
    changes = F.when(rule_form, rule_changes).when(set_form, set_changes).otherwise(op_changes)
    return m.select("msg_offset", "value", F.when(reason.isNull(), changes).alias("changes"), reason.alias("reason"))


def rule_changes(decoded: DataFrame) -> DataFrame:
    """One row per decoded change: msg_offset, ord (from 1), op, rule_id, query, partition_hint."""
    ok = decoded.where(F.col("reason").isNull())
    exploded = ok.select("msg_offset", F.posexplode("changes").alias("pos", "c"))
    return exploded.select(
        "msg_offset", (F.col("pos") + 1).cast("int").alias("ord"), "c.op", "c.rule_id", "c.query", "c.partition_hint"
    )


def rule_log_messages(log: DataFrame) -> DataFrame:
    """Rule changes as topic messages keyed by rule id, with JSON values.

    Null columns are left out of the JSON; ``effective_ts`` is ISO-8601 UTC with
    microseconds; ``params`` stays the original text, as a JSON string.
    """
    cols = ["rule_id", "seq", "effective_ts", "op", "kind", "streams", "params", "output"]
    value = F.to_json(F.struct(*cols), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "true"})
    return log.select(F.col("rule_id").alias("msg_key"), value.alias("value"))
