"""Rules as data: the rule change log, its validation, validity intervals and evaluation.

A rule is a row: ``kind`` names an operator and ``params`` holds its JSON arguments,
with predicates as Spark SQL text over event columns.  The log is replayed per rule in
``seq`` order with window functions only.  The only rows that reach the driver are the
rule versions themselves (a small table), whose predicates are compiled into Column
expressions; events never leave the executors.

Evaluation shares one scan among many rules.  Filter rules that demand a value of a column
are looked up by it, so an event only meets rules that it may match (``rule_index``).  Other
rules are joined with the events of their streams.  Every different predicate is compiled
once, so query plans grow with the predicates and not with the rule versions that share them.
Stateful kinds then run their keyed operator once over all versions, keyed by (rule, version,
key).
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, StringType, StructField, StructType

from watchtower.operators.chains import Step, chain_matches
from watchtower.operators.dedup import keep_after_interval
from watchtower.operators.joins import interval_join
from watchtower.operators.ordinal import first_later, running
from watchtower.operators.windows import sliding_distinct, sliding_time
from watchtower.plans.rule_index import CONSTANTS, only_compares, split_predicate
from watchtower.session import scratch_path, written
from watchtower.sources.ingest import whole_json
from watchtower.sources import sinks
from watchtower.sources.tables import accepted_events, read_table

OPS = ("add", "update", "delete", "disable", "enable")
KINDS = ("filter", "followed_by", "sequence", "threshold", "distinct_threshold", "absent", "deduplicate", "window_join")

# The greatest whole number that a column holds.
_LONGEST = 2**63 - 1

# What the state of a rule is kept by.
KEY = ["rule_id", "version", "_key"]

# Parameters of each kind besides its predicates: key columns, one column, or a whole number.
PARAMETERS = {
    "filter": {},
    "followed_by": {"by": "columns", "within_s": "number"},
    "sequence": {"by": "columns", "within_s": "number"},
    "threshold": {"by": "columns", "window_s": "number", "min_count": "number"},
    "distinct_threshold": {"by": "columns", "distinct": "column", "window_s": "number", "min_distinct": "number"},
    "absent": {"by": "columns", "within_s": "number"},
    "deduplicate": {"by": "columns", "interval_s": "number"},
    "window_join": {"on": "columns", "left_window_s": "number", "right_window_s": "number"},
}


def dedup_log(log: DataFrame) -> DataFrame:
    """One row per message identity (rule_id, seq); repeated deliveries are copies."""
    return log.dropDuplicates(["rule_id", "seq"])


def _is_json_object(text: Column) -> Column:
    parsed = whole_json(text)
    return F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))


def validate_log(log: DataFrame) -> DataFrame:
    """Each deduplicated change with ``valid`` and ``reason`` (null when valid), plus
    ``live_before``: whether the rule existed when the change arrived.

    Only adds and deletes change whether a rule exists, and a valid one always flips
    it; so within the sequence of well-formed adds and deletes, a change is effective
    exactly when its type differs from the previous one (the rule starts absent).
    """
    d = dedup_log(log)
    w = Window.partitionBy("rule_id").orderBy("seq")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    op_ok = F.col("op").isin(*OPS)
    def_ok = F.coalesce(
        F.col("kind").isin(*KINDS) & (F.size("streams") > 0) & _is_json_object(F.col("params")), F.lit(False)
    )
    toggle = F.when((F.col("op") == "add") & def_ok, F.lit("add")).when(F.col("op") == "delete", F.lit("delete"))
    d = d.withColumn("_toggle", toggle).withColumn("_def_ok", def_ok)
    prev_toggle = F.coalesce(F.last("_toggle", ignorenulls=True).over(before), F.lit("delete"))
    d = d.withColumn("_effective", F.when(F.col("_toggle").isNotNull() & (F.col("_toggle") != prev_toggle), F.col("_toggle")))
    live_before = F.coalesce(F.last("_effective", ignorenulls=True).over(before), F.lit("delete")) == "add"
    d = d.withColumn("live_before", live_before)
    reason = (
        F.when(~F.coalesce(op_ok, F.lit(False)), F.lit("unsupported op"))
        .when(F.col("op").isin("add", "update") & ~F.col("_def_ok"), F.lit("bad definition"))
        .when((F.col("op") == "add") & F.col("live_before"), F.lit("duplicate add"))
        .when((F.col("op") != "add") & ~F.col("live_before"), F.lit("unknown rule"))
    )
    d = d.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    return d.drop("_toggle", "_def_ok", "_effective")


def rule_log_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """The rule log with repeated deliveries of a message removed."""
    d = dedup_log(read_table(spark, tables, "rule_log"))
    return d.select("rule_id", "seq", "effective_ts", "op", "kind", "streams", "params", "output")


def rule_log_validation(spark: SparkSession, tables: str, rejects: str | None = None) -> DataFrame:
    """Every change marked valid or invalid with its reason; invalid ones go to a rejects table."""
    checked = validate_log(read_table(spark, tables, "rule_log")).select("rule_id", "seq", "op", "valid", "reason")
    sinks.write_replacing(checked.where(~F.col("valid")), rejects or scratch_path(spark, "rule-rejects"))
    return checked


def validity_intervals(log: DataFrame) -> DataFrame:
    """Event-time intervals per rule version with the enabled state and definition.

    ``version`` counts the rule's valid adds and updates; each valid change other than
    a delete opens an interval that the next valid change closes.  Backdated changes
    that leave an empty interval are omitted.
    """
    v = validate_log(log).where("valid")
    w = Window.partitionBy("rule_id").orderBy("seq")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    defines = F.col("op").isin("add", "update")
    v = v.withColumn("version", F.sum(defines.cast("int")).over(upto).cast("int"))
    switch = F.when(F.col("op").isin("add", "enable"), F.lit(True)).when(F.col("op") == "disable", F.lit(False))
    v = v.withColumn("enabled", F.last(switch, ignorenulls=True).over(upto))
    definition = F.when(defines, F.struct("kind", "streams", "params", "output"))
    v = v.withColumn("_def", F.last(definition, ignorenulls=True).over(upto))
    v = v.withColumn("valid_to", F.lead("effective_ts").over(w))
    v = v.where(F.col("op") != "delete").withColumnRenamed("effective_ts", "valid_from")
    v = v.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    return v.select(
        "rule_id", "version", "enabled", "valid_from", "valid_to",
        F.col("_def.kind").alias("kind"), F.col("_def.streams").alias("streams"),
        F.col("_def.params").alias("params"), F.col("_def.output").alias("output"),
    )


def rule_validity_intervals(spark: SparkSession, tables: str) -> DataFrame:
    """Validity intervals of every rule version, with enabled state and definition."""
    return validity_intervals(read_table(spark, tables, "rule_log"))


# ---------------------------------------------------------------- compiling rules


@dataclass
class RuleVersion:
    """One version of a rule, with its visibility windows and parsed parameters."""

    rule_id: str
    version: int
    kind: str
    streams: list[str]
    output: str | None
    params: dict
    windows: list[tuple] = field(default_factory=list)  # (from_us, to_us or None, enabled)
    error: str | None = None

    def end(self) -> int | None:
        """When the version ends (epoch µs), if it does."""
        ends = [end for _, end, _ in self.windows]
        return None if None in ends else max(ends)

    def spans(self) -> list[tuple]:
        """Its enabled intervals, each with the start and the end (null: lasting), in epoch µs."""
        return [(start, end) for start, end, enabled in self.windows if enabled]


def _reached(time: int, numbers: Sequence[str]) -> Column:
    """Whether a tagged event is still in its rule version's window, the longest of ``numbers``, at ``time`` (epoch µs)."""
    width = reduce(F.greatest, [F.col(f"_{n}") for n in numbers if n.endswith("_s")], F.lit(0))
    return F.unix_micros("ts") >= time - width * 1_000_000


@dataclass
class Due:
    """The matches that a continuous job decides now, later than ``after`` and up to ``upto`` (epoch µs), and its state.

    The state is what rules remember: for every kind of rule the events that it tagged, with
    the rule version and key, as long as the rule's own window reaches back to them from
    ``upto``.  Each micro-batch writes it to a folder of its own under ``root``; ``earlier`` is
    the number of the last one that did.
    """

    after: int
    upto: int
    root: str
    batch_id: int
    earlier: int | None = None

    def recalled(self, name: str, tagged: DataFrame, versions: list[RuleVersion], numbers: Sequence[str]) -> DataFrame:
        """``tagged`` together with the earlier events that the rule versions still remember."""
        if self.earlier is None:
            return tagged
        spark = tagged.sparkSession
        try:
            stored = spark.read.schema(tagged.schema).parquet(f"{self.root}/{name}/batch_id={self.earlier}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return tagged  # no rule of this kind was there yet
        # A version may have ended since its events were tagged.
        ends = [(v.rule_id, v.version, v.end()) for v in versions]
        stored = stored.drop("_end_us").join(F.broadcast(spark.createDataFrame(ends, "rule_id string, version int, _end_us long")), ["rule_id", "version"])
        return tagged.unionByName(stored.where(_reached(self.after, numbers)))

    def remember(self, name: str, rows: DataFrame, versions: list[RuleVersion], numbers: Sequence[str]) -> None:
        """Write those of ``rows`` as state that the rule versions can still look back to after ``upto``."""
        oldest = max(0, self.upto - longest_window(versions) * 1_000_000)  # lets the scan skip the others
        recent = rows.where((F.col("ts") >= F.timestamp_micros(F.lit(oldest))) & _reached(self.upto, numbers))
        recent.write.mode("overwrite").parquet(f"{self.root}/{name}/batch_id={self.batch_id}")

    def remembered(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` after they were written as state."""
        path = f"{self.root}/{name}/batch_id={self.batch_id}"
        rows.write.mode("overwrite").parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


def load_rule_versions(spark: SparkSession, log: DataFrame, kinds: tuple[str, ...] = KINDS) -> list[RuleVersion]:
    """Collect the rule versions of the given kinds (a small table) for compiling.

    Versions whose params are not a JSON object are returned with ``error`` set.
    """
    iv = validity_intervals(log).where(F.col("kind").isin(*kinds))
    iv = iv.withColumn("from_us", F.unix_micros("valid_from")).withColumn("to_us", F.unix_micros("valid_to"))
    rows = iv.orderBy("rule_id", "version", "valid_from").toLocalIterator()
    versions: dict[tuple[str, int], RuleVersion] = {}
    for r in rows:
        key = (r.rule_id, r.version)
        if key not in versions:
            try:
                params = json.loads(r.params)
                err = None if isinstance(params, dict) else "params is not an object"
            except (TypeError, ValueError) as exc:
                params, err = {}, f"params: {exc}"
            versions[key] = RuleVersion(r.rule_id, r.version, r.kind, list(r.streams or []), r.output,
                                        params if isinstance(params, dict) else {}, error=err)
        versions[key].windows.append((r.from_us, r.to_us, bool(r.enabled)))
    return list(versions.values())


def longest_window(versions: list[RuleVersion]) -> int:
    """Seconds that a match of any of the rule versions can reach back."""
    widths = [v.params.get(n) for v in versions for n, kind in PARAMETERS[v.kind].items() if kind == "number" and n.endswith("_s")]
    return max((w for w in widths if type(w) is int), default=0)


@contextmanager
def lenient_sql(spark: SparkSession) -> Iterator[None]:
    """Compile rule predicates so that invalid casts, division by zero and overflow give null, not an error.

    That only makes the part of a predicate null in which they happen; ``compile_predicate``
    handles the errors that remain.
    """
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)


_PROBES: dict = {}


def _schema_probe(events: DataFrame) -> DataFrame:
    """An empty DataFrame with the events' schema and a rule's constants: analysing a predicate against it is cheap."""
    key = (id(events.sparkSession), events.schema.json())
    if key not in _PROBES:
        _PROBES.clear()  # only the latest is used again
        _PROBES[key] = events.sparkSession.createDataFrame([], StructType([*events.schema, StructField(CONSTANTS, ArrayType(StringType()))]))
    return _PROBES[key]


def _true(predicate: Column) -> Column:
    """Whether ``predicate`` is true; false if it is null or its evaluation fails on the row.

    Some functions fail whatever the session's settings are, such as a match with a broken
    pattern from a column.  ``try_to_binary`` gives null for any failure in its argument.
    """
    held = F.coalesce(F.try_to_binary(predicate.cast("boolean").cast("string"), F.lit("utf-8")) == F.lit(b"true"), F.lit(False))
    # Generated code compiles constant patterns ahead of any row, where a broken one is not caught; a lambda keeps it out.
    return F.get(F.transform(F.array(held), lambda v: v), F.lit(0))


def compile_predicate(events: DataFrame, text) -> tuple[Column | None, str | None]:
    """A rule predicate as a boolean Column, or the reason it cannot be used."""
    if not isinstance(text, str) or not text.strip():
        return None, "missing predicate"
    try:
        plain = only_compares(text, {c.lower() for c in events.columns})
        pred = F.coalesce(F.expr(text).cast("boolean"), F.lit(False)) if plain else _true(F.expr(text))
        _schema_probe(events).where(pred).schema  # analyse now: unknown columns and bad syntax raise here
        return pred, None
    except Exception as exc:
        return None, (str(exc).strip() or type(exc).__name__).splitlines()[0][:300]


class _Expressions:
    """Different expressions over an event, each computed once per event, however many rule versions use it."""

    def __init__(self, prefix: str) -> None:
        self.prefix = prefix
        self._of: dict = {}

    def number(self, key, make: Callable[[], Column]) -> int:
        """The number of the expression known by ``key``; ``make`` builds it when it is new."""
        if key not in self._of:
            self._of[key] = (len(self._of), make())
        return self._of[key][0]

    def columns(self) -> list[Column]:
        """Every expression as a column that its number names."""
        return [c.alias(f"{self.prefix}{i}") for i, c in self._of.values()]

    def values(self, numbers: list[int], kind: str) -> Column:
        """The values of the expressions with these numbers, in their order, taken from their columns."""
        return F.array(*[F.col(f"{self.prefix}{i}") for i in numbers]).cast(f"array<{kind}>")


_SPANS = "array<struct<start:long,end:long>>"


def _in_spans(time: Column) -> Column:
    """Whether ``time`` (epoch µs) lies in one of a rule version's enabled intervals, ``_spans``."""
    return F.exists("_spans", lambda s: (time >= s["start"]) & (s["end"].isNull() | (time < s["end"])))


def _merged(spans: list[tuple]) -> list[tuple]:
    """The same times as ``spans`` in intervals that don't overlap, each with a start and an end."""
    merged: list[tuple] = []
    for start, end in sorted((start, _LONGEST if end is None else end) for start, end in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def seen_by(events: DataFrame, versions: list[tuple], schema: str) -> DataFrame:
    """Events together with each rule version that sees them.

    A version is a tuple of its streams, its enabled intervals and what ``schema`` names.  The
    versions were small enough to be compiled, so every task gets all of them.
    """
    rows = [(source, *span, *v[2:]) for v in versions for source in sorted({s for s in v[0] if s is not None}) for span in _merged(v[1])]
    table = events.sparkSession.createDataFrame(rows, f"_source string, _start_us long, _stop_us long, {schema}")
    time = F.unix_micros("ts")
    met = events.join(F.broadcast(table), (F.col("data_source") == F.col("_source")) & (time >= F.col("_start_us")) & (time < F.col("_stop_us")))
    return met.drop("_source", "_start_us", "_stop_us")


def _union(frames: list[DataFrame]) -> DataFrame | None:
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f, allowMissingColumns=True)
    return out


# ---------------------------------------------------------------- evaluation


def _filter_matches(events: DataFrame, versions: list[RuleVersion], problems: list) -> DataFrame | None:
    """Matches of filter rules: those that demand a value of a column by a join on it, the others by testing every event."""
    kinds = {f.name.lower(): "text" if isinstance(f.dataType, StringType) else "number" for f in events.schema
             if isinstance(f.dataType, (StringType, IntegralType))}
    compiled: dict[str, tuple[Column | None, str | None]] = {}
    tests, tested, looked_up = _Expressions("_t"), [], []
    for v in versions:
        where = v.params.get("where")
        test = split_predicate(where, kinds) if isinstance(where, str) and not v.error else None
        text = where if test is None or test.column is None else test.text
        if v.error is None and text not in compiled:
            compiled[text] = compile_predicate(events, text)
        pred, err = compiled[text] if v.error is None else (None, v.error)
        if err:
            problems.append((v.rule_id, v.version, err if text == where else compile_predicate(events, where)[1] or err))
        elif text != where:
            looked_up.append((v.rule_id, v.version, v.output, v.streams, v.spans(), test.column, test.value, list(compiled).index(text), list(test.constants)))
        else:
            tested.append((v.streams, v.spans(), v.rule_id, v.version, v.output, tests.number(text, lambda: pred)))
    found = [_looked_up_matches(events, looked_up, [c for c, _ in compiled.values()])]
    if tested:
        narrow = events.select("ingest_offset", "event_id", "ts", "data_source", F.array(*tests.columns()).alias("_tests"))
        seen = seen_by(narrow, tested, "rule_id string, version int, output string, _test int")
        found.append(seen.where(F.get("_tests", F.col("_test"))).select("ingest_offset", "event_id", "ts", "rule_id", "version", "output"))
    return _union([f for f in found if f is not None])


def _looked_up_matches(events: DataFrame, rules: list[tuple], tests: list[Column | None]) -> DataFrame | None:
    """Matches of rules that each demand a value of a column, which are joined with the events that have it.

    The rules were small enough to be compiled, so every task gets all of them and no event is shuffled.
    """
    if not rules:
        return None
    table = events.sparkSession.createDataFrame(
        rules, f"rule_id string, version int, output string, _streams array<string>, _spans {_SPANS}, "
               f"_column string, _value string, _test int, {CONSTANTS} array<string>")
    columns = sorted({r[5] for r in rules})
    values = F.array(*[F.struct(F.lit(c).alias("_column"), F.col(c).cast("string").alias("_value")) for c in columns])
    met = events.withColumn("_held", F.explode(values)).select(*events.columns, "_held.*").join(F.broadcast(table), ["_column", "_value"])
    visible = F.array_contains("_streams", F.col("data_source")) & _in_spans(F.unix_micros("ts"))
    matches = F.lit(False)
    for i in sorted({r[7] for r in rules}, reverse=True):
        matches = F.when(F.col("_test") == i, tests[i]).otherwise(matches)
    return met.where(visible & matches).select("ingest_offset", "event_id", "ts", "rule_id", "version", "output")


def problem_frame(spark: SparkSession, problems: list) -> DataFrame:
    return spark.createDataFrame(problems, "rule_id string, version int, error string")


def evaluate_filter_rules(spark: SparkSession, tables: str, report: str | None = None) -> DataFrame:
    """Every enabled filter rule applied to the events of its streams over its validity intervals.

    Rule versions whose predicate cannot be parsed match nothing and are written to a
    problem report; the job carries on.
    """
    events = accepted_events(spark, tables)
    problems: list = []
    with lenient_sql(spark):
        versions = load_rule_versions(spark, read_table(spark, tables, "rule_log"), ("filter",))
        out = _filter_matches(events, versions, problems)
    sinks.write_replacing(problem_frame(spark, problems), report or scratch_path(spark, "rule-problems"))
    if out is None:
        return spark.createDataFrame([], "rule_id string, version int, output string, ingest_offset long, event_id long, ts timestamp")
    return out.select("rule_id", "version", "output", "ingest_offset", "event_id", "ts")


def _parameter_problem(v: RuleVersion, columns: list[str]) -> str | None:
    """Why a rule version's parameters cannot be used, or null."""
    if v.error:
        return v.error
    for name, kind in PARAMETERS[v.kind].items():
        value = v.params.get(name)
        if kind == "number":
            ok = isinstance(value, int) and not isinstance(value, bool) and value >= 0
        elif kind == "column":
            ok = isinstance(value, str) and value in columns
        else:
            ok = isinstance(value, list) and all(isinstance(c, str) and c in columns for c in value)
        if not ok:
            return f"missing {name}" if value is None else f"unusable {name}: {value!r}"
    return None


def _by_key(by: list[str], nulls: bool = False) -> Column:
    """The values of the ``by`` columns as one comparable key.

    A key with a null value is null, or with ``nulls`` a key like any other.
    """
    if not by:
        return F.lit("")
    vals = [F.col(c).cast("string") for c in by]
    if nulls:
        return F.to_json(F.array(*vals))
    if len(vals) == 1:
        return vals[0]
    anynull = None
    for v in vals:
        anynull = v.isNull() if anynull is None else anynull | v.isNull()
    return F.when(~anynull, F.to_json(F.array(*vals)))


def _step_texts(v: RuleVersion, names: tuple[str, ...]) -> tuple[list, str | None]:
    """The predicates of a rule version as written, or the reason they cannot be used."""
    if not names or names[0] != "s1":
        return [v.params.get(n) for n in names], None
    steps = v.params.get("steps")
    if not isinstance(steps, list) or len(steps) != len(names):
        return [], "steps must list at least two predicates"
    return [s.get("where") if isinstance(s, dict) else None for s in steps], None


# The predicates of each kind that has a fixed number of them.
PREDICATES = {"threshold": ("where",), "distinct_threshold": (), "absent": ("first", "missing"), "deduplicate": (), "window_join": ("left", "right")}


class TestedEvents:
    """Events as the rules that remember them see them: every different predicate, key and value of the rule versions once.

    Events are costly to accept and test and the operators of every kind read them several
    times, so the outcome is written: ``rows`` has a column for each, which a kind reads if
    its rules use it.
    """

    __test__ = False

    def __init__(self, events: DataFrame, versions: list[RuleVersion]) -> None:
        self.columns = events.columns
        self.tests, self.keys, self.held = _Expressions("_t"), _Expressions("_k"), _Expressions("_v")
        self.errors: dict[tuple[str, int], str | None] = {}
        self._events = events
        self._compiled: dict[str, tuple[Column | None, str | None]] = {}
        self._uses: dict[tuple[str, int], tuple[int, list[int], int | None]] = {}
        for v in versions:
            self.errors[v.rule_id, v.version] = self._add(v)

    def _add(self, v: RuleVersion) -> str | None:
        """Take in what a rule version needs, or tell why it cannot be used."""
        err = _parameter_problem(v, self.columns)
        texts, err = ([], err) if err else _step_texts(v, PREDICATES[v.kind] if v.kind in PREDICATES else _step_names(v))
        texts = [text if isinstance(text, str) else "" for text in texts]
        for text in texts:
            if text not in self._compiled:
                self._compiled[text] = compile_predicate(self._events, text)
            err = err or self._compiled[text][1]
        if err:
            return err
        by, nulls = v.params["on" if v.kind == "window_join" else "by"], v.kind == "deduplicate"
        value = next((v.params[n] for n, kind in PARAMETERS[v.kind].items() if kind == "column"), None)
        self._uses[v.rule_id, v.version] = (
            self.keys.number((tuple(by), nulls), lambda: _by_key(by, nulls)),
            [self.tests.number(text, lambda: self._compiled[text][0]) for text in texts],
            None if value is None else self.held.number(value, lambda: F.col(value).cast("string")))
        return None

    def uses(self, v: RuleVersion) -> tuple[int, list[int], int | None]:
        """The numbers of a usable version's key, of its predicates and of its value."""
        return self._uses[v.rule_id, v.version]

    @cached_property
    def rows(self) -> DataFrame:
        found = [c for table in (self.keys, self.tests, self.held) for c in table.columns()]
        return written(self._events.select("ingest_offset", "ts", "data_source", *found), "tested-events")


def _tested(events: DataFrame | TestedEvents, versions: list[RuleVersion]) -> TestedEvents:
    return events if isinstance(events, TestedEvents) else TestedEvents(events, versions)


def _keyed_tags(events, versions, problems, names, numbers=(), require_any=True, due=None):
    """Tag events with (rule_id, version, output, key, step flags) for each version.

    ``names`` are the predicates and ``numbers`` parameters to carry along as ``_<name>``;
    the value of the column that a parameter names becomes ``_v``.  With ``require_any`` an
    event is tagged only when one of the named predicates holds; otherwise every visible
    event of the version is tagged.  Events with a null in their key are left out unless the
    kind takes null for a value.  With ``due``, what the versions remember of earlier events
    is added.
    """
    tested = _tested(events, versions)
    problems += [(v.rule_id, v.version, err) for v in versions if (err := tested.errors[v.rule_id, v.version])]
    usable = [v for v in versions if not tested.errors[v.rule_id, v.version]]
    if not usable:
        return None
    uses = [tested.uses(v) for v in usable]
    keys, tests, held = (sorted(set(used)) for used in (
        [key for key, _, _ in uses], [t for _, steps, _ in uses for t in steps], [v for _, _, v in uses if v is not None]))
    table = [(v.streams, v.spans(), v.rule_id, v.version, v.output, v.end(), keys.index(key), [tests.index(t) for t in steps],
              [min(v.params[n], _LONGEST) for n in numbers], None if value is None else held.index(value))
             for v, (key, steps, value) in zip(usable, uses)]
    narrow = tested.rows.select("ingest_offset", "ts", "data_source", tested.keys.values(keys, "string").alias("_keys"),
                                tested.tests.values(tests, "boolean").alias("_tests"), tested.held.values(held, "string").alias("_held"))
    seen = seen_by(narrow, table, "rule_id string, version int, output string, _end_us long, _by int, _steps array<int>, _numbers array<long>, _value int")
    holds = [F.get("_tests", F.get("_steps", F.lit(i))) for i in range(len(names))]
    key = F.get("_keys", F.col("_by"))
    tagged = seen.where(reduce(Column.__or__, holds) & key.isNotNull() if require_any else key.isNotNull()).select(
        "ingest_offset", "ts", "rule_id", "version", "output", key.alias("_key"), "_end_us", *[h.alias(f"_{n}") for n, h in zip(names, holds)],
        *[F.get("_numbers", F.lit(i)).alias(f"_{n}") for i, n in enumerate(numbers)], *([F.get("_held", F.col("_value")).alias("_v")] if held else []))
    if due is None:
        return tagged
    kind = versions[0].kind
    rows = due.recalled(f"{kind}-{len(names)}", tagged, versions, numbers)
    if kind != "deduplicate":  # these only remember what they kept
        due.remember(f"{kind}-{len(names)}", rows, usable, numbers)
    return rows


def _step_names(v: RuleVersion) -> tuple[str, ...]:
    """The names s1, s2 and so on of a pattern rule's steps, of which there are at least two."""
    steps = v.params.get("steps")
    return tuple(f"s{i + 1}" for i in range(max(2, len(steps)) if isinstance(steps, list) else 2))


def _by_number_of_steps(versions: list[RuleVersion]) -> Iterator[tuple[tuple[str, ...], list[RuleVersion]]]:
    """The versions of pattern rules with the names of their steps."""
    for names in sorted({_step_names(v) for v in versions}, key=len):
        yield names, [v for v in versions if _step_names(v) == names]


def _followed_by_matches(events, versions, problems, due=None) -> DataFrame | None:
    """Every first event with the earliest later events that meet the other steps in turn."""
    events = _tested(events, versions)
    found = []
    for names, own in _by_number_of_steps(versions):
        tagged = _keyed_tags(events, own, problems, names, ["within_s"], due=due)
        if tagged is None:
            continue
        if len(names) == 2:
            m = first_later(tagged, KEY, F.col("_s1"), F.col("_s2"))
            m = m.select("rule_id", "version", F.col("a_output").alias("output"), F.col("a__within_s").alias("_within_s"), F.col("a_ts").alias("_a_ts"),
                         F.col("a_ingest_offset").alias("a_offset"), F.col("b_ingest_offset").alias("b_offset"), F.col("b_ts").alias("ts"))
        else:
            m = chain_matches(tagged, [Step(n, f"_{n}", {k: f"s1.{k}" for k in KEY} if n != "s1" else {}) for n in names])
            m = m.select("s1.rule_id", "s1.version", "s1.output", "s1._within_s", F.col("s1.ts").alias("_a_ts"),
                         F.col("s1.ingest_offset").alias("a_offset"), F.col(f"{names[-1]}.ingest_offset").alias("b_offset"), F.col(f"{names[-1]}.ts").alias("ts"))
        found.append(m.where(F.unix_micros("ts") - F.unix_micros("_a_ts") <= F.col("_within_s") * 1_000_000).drop("_within_s", "_a_ts"))
    return _union(found)


def evaluate_followed_by_rules(spark: SparkSession, tables: str, report: str | None = None) -> DataFrame:
    """Stateful followed-by rules: state per rule version, cleared by update and delete, kept across a pause.

    Each version only sees events inside its enabled intervals, so a pause hides
    events without forgetting earlier ones, and an update starts a new version with
    nothing carried over.
    """
    events = accepted_events(spark, tables)
    problems: list = []
    with lenient_sql(spark):
        versions = load_rule_versions(spark, read_table(spark, tables, "rule_log"), ("followed_by",))
        out = _followed_by_matches(events, versions, problems)
    sinks.write_replacing(problem_frame(spark, problems), report or scratch_path(spark, "rule-problems"))
    if out is None:
        return spark.createDataFrame([], "rule_id string, version int, a_offset long, b_offset long, ts timestamp")
    return out.select("rule_id", "version", "a_offset", "b_offset", "ts")


def _sequence_matches(events, versions, problems, due=None) -> DataFrame | None:
    """Neighbours among a version's visible events of the same key that meet its steps in turn."""
    events = _tested(events, versions)
    found = []
    for names, own in _by_number_of_steps(versions):
        tagged = _keyed_tags(events, own, problems, names, ["within_s"], require_any=False, due=due)
        if tagged is None:
            continue
        position = [F.col("ts").alias("a_ts"), F.col("ingest_offset").alias("a_offset")]
        m = tagged.select(*KEY, "output", "_within_s", "ts", "ingest_offset", *[f"_{n}" for n in names], F.when(F.col("_s1"), F.struct(*position)).alias("_met"))
        for name in names[1:]:
            # What the event just before met; a struct, as an event that met nothing counts as well.
            m = running(m, KEY, {"_before": ("last", F.struct("_met"))}, inclusive=False)
            m = m.withColumn("_met", F.when(F.col(f"_{name}"), F.col("_before._met"))).drop("_before")
        m = m.select(*KEY, "output", "_within_s", "_met.*", F.col("ingest_offset").alias("b_offset"), "ts")
        found.append(m.where(F.unix_micros("ts") - F.unix_micros("a_ts") <= F.col("_within_s") * 1_000_000))
    return _union([m.select("rule_id", "version", "output", "a_offset", "b_offset", "ts") for m in found])


def _threshold_matches(events, versions, problems, due=None) -> DataFrame | None:
    """Events at which a key's count over the rule's window reaches the minimum, with the count ``n``."""
    tagged = _keyed_tags(events, versions, problems, ("where",), ["window_s", "min_count"], due=due)
    if tagged is None:
        return None
    scored = sliding_time(tagged, KEY, F.col("_window_s"), {"n": F.lit(1)})
    return _single(scored.withColumn("n", F.coalesce("n", F.lit(0).cast("long"))).where("n >= _min_count"), "n")


def _distinct_threshold_matches(events, versions, problems, due=None) -> DataFrame | None:
    """Events at which the number of different values over the rule's window reaches the minimum."""
    tagged = _keyed_tags(events, versions, problems, (), ["window_s", "min_distinct"], require_any=False, due=due)
    if tagged is None:
        return None
    return _single(sliding_distinct(tagged, KEY, F.col("_window_s"), "_v", "n").where("n >= _min_distinct"), "n")


def _single(matches: DataFrame, *more: str) -> DataFrame:
    """Matches of one event each."""
    return matches.select("rule_id", "version", "output", F.col("ingest_offset").alias("a_offset"),
                          F.lit(None).cast("long").alias("b_offset"), "ts", *more)


def _absent_matches(events, versions, problems, due=None) -> DataFrame | None:
    """First events whose expected event did not follow by the deadline, which ``ts`` holds.

    A deadline counts once the events have reached it, and only while the version lasts.
    Without ``due`` they have reached the time of the last event.
    """
    events = _tested(events, versions)
    tagged = _keyed_tags(events, versions, problems, ("first", "missing"), ["within_s"], due=due)
    if tagged is None:
        return None
    as_of = F.unix_micros(F.lit(events.rows.agg(F.max("ts")).first()[0])) if due is None else F.lit(due.upto)
    m = first_later(tagged, KEY, F.col("_first"), F.col("_missing"), how="left")
    deadline = F.unix_micros("a_ts") + F.col("a__within_s") * 1_000_000
    gone = F.col("b_ingest_offset").isNull() | (F.unix_micros("b_ts") > deadline)
    lasting = F.col("a__end_us").isNull() | (deadline < F.col("a__end_us"))
    m = m.where(gone & lasting & (deadline <= as_of))
    return m.select("rule_id", "version", F.col("a_output").alias("output"), F.col("a_ingest_offset").alias("a_offset"),
                    F.lit(None).cast("long").alias("b_offset"), F.timestamp_micros(deadline).alias("ts"), F.col("a_ts").alias("first_ts"))


def _dedup_matches(events, versions, problems, due=None) -> DataFrame | None:
    """Events kept by each deduplicate version."""
    tagged = _keyed_tags(events, versions, problems, (), ["interval_s"], require_any=False, due=due)
    if tagged is None:
        return None
    kept = keep_after_interval(tagged, KEY, F.col("_interval_s"))
    return _single(due.remembered("deduplicate-0", kept) if due else kept)


def _window_join_matches(events, versions, problems, due=None) -> DataFrame | None:
    """Pairs of left and right events on equal keys, the earlier one still in its side's window."""
    widths = ["left_window_s", "right_window_s"]
    tagged = _keyed_tags(events, versions, problems, ("left", "right"), widths, due=due)
    if tagged is None:
        return None
    usable = [v for v in versions if not _parameter_problem(v, events.columns)]
    left_s, right_s = (max(v.params[w] for v in usable) for w in widths)
    left = tagged.where("_left").select(*KEY, "output", "_left_window_s", "_right_window_s",
                                        F.col("ingest_offset").alias("a_offset"), F.col("ts").alias("a_ts"))
    right = tagged.where("_right").select(*KEY, F.col("ingest_offset").alias("b_offset"), F.col("ts").alias("b_ts"))
    gap = F.unix_micros("b_ts") - F.unix_micros("a_ts")
    right_later = (gap > 0) | ((gap == 0) & (F.col("b_offset") > F.col("a_offset")))
    open_window = F.when(right_later, gap < F.col("_left_window_s") * 1_000_000).otherwise(-gap < F.col("_right_window_s") * 1_000_000)
    pairs = interval_join(left, right, KEY, -right_s, left_s, "a_ts", "b_ts", extra=(F.col("a_offset") != F.col("b_offset")) & open_window)
    return pairs.select("rule_id", "version", "output", "a_offset", "b_offset", F.greatest("a_ts", "b_ts").alias("ts"))


def _single_filter_matches(events, versions, problems, due=None) -> DataFrame | None:
    found = _filter_matches(events, versions, problems)
    return None if found is None else _single(found)


MATCHES = {
    "filter": _single_filter_matches,
    "followed_by": _followed_by_matches,
    "sequence": _sequence_matches,
    "threshold": _threshold_matches,
    "distinct_threshold": _distinct_threshold_matches,
    "absent": _absent_matches,
    "deduplicate": _dedup_matches,
    "window_join": _window_join_matches,
}


def rule_matches(events: DataFrame, log: DataFrame, kinds: Sequence[str] = KINDS, report: str | None = None) -> DataFrame:
    """Matches of every rule of the given kinds on ``events``, which need ``ts``, ``ingest_offset`` and the columns the rules name.

    One row per match: rule_id, version, output, kind, a_offset, b_offset (null for
    matches of one event) and ts; threshold kinds add the count ``n``, absent rules
    ``first_ts``.  Rule versions whose parameters cannot be used match nothing and are
    written with the reason to the folder ``report``.
    """
    return version_matches(events, load_rule_versions(events.sparkSession, log, tuple(kinds)), kinds, report)


def matches_by_kind(events: DataFrame, versions: list[RuleVersion], kinds: Sequence[str], problems: list, due: Due | None = None) -> Iterator[DataFrame]:
    """The matches of each kind of rule that has any usable version, with their ``kind``; events are tested once for all kinds."""
    tested = TestedEvents(events, [v for v in versions if v.kind != "filter" and v.kind in kinds])
    for kind in kinds:
        matches = MATCHES[kind](events if kind == "filter" else tested, [v for v in versions if v.kind == kind], problems, due)
        if matches is not None:
            yield matches.withColumn("kind", F.lit(kind))


def version_matches(events: DataFrame, versions: list[RuleVersion], kinds: Sequence[str], report: str | None = None, due: Due | None = None) -> DataFrame:
    """As ``rule_matches``, for loaded rule versions; with ``due``, only the matches that are due, of new and remembered events."""
    spark = events.sparkSession
    problems: list = []
    with lenient_sql(spark):
        found = list(matches_by_kind(events, versions, kinds, problems, due))
    sinks.write_replacing(problem_frame(spark, problems), report or scratch_path(spark, "rule-problems"))
    none = spark.createDataFrame([], "rule_id string, version int, output string, kind string, a_offset long, b_offset long, "
                                     "ts timestamp, n long, first_ts timestamp")
    out = _union([none, *found])
    return out.where((F.unix_micros("ts") > due.after) & (F.unix_micros("ts") <= due.upto)) if due else out


def evaluate_rules(spark: SparkSession, tables: str, report: str | None = None) -> DataFrame:
    """Every enabled rule of all eight kinds over its streams and validity intervals.

    Output: one signal per match: rule_id, version, output, kind, the offsets of the
    first and (for two-event kinds) second event, and the signal time.
    """
    signals = rule_matches(accepted_events(spark, tables), read_table(spark, tables, "rule_log"), report=report)
    return signals.select("rule_id", "version", "output", "kind", "a_offset", "b_offset", "ts")
