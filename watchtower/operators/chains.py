"""Chains of any number of steps: one event after another, each tied to what earlier steps found.

A chain is data, a list of ``Step``.  Every event of the first step starts an attempt, and a
table of attempts is extended step by step; other events in between are skipped.  A step that
happens once, or is optional, takes the earliest later event that fits.  A repeated step takes
all events that fit between the steps around it, and needs at least one.

The events that any step looks for, and the attempts after each step, are written to the shared
folder: later steps read them several times.  No step scans a key in order.  The earliest later event is found by a join on its ordinal
(``first_later``), and the events of a repeated step are the difference of two running counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtower.operators.ordinal import first_later, running
from watchtower.session import scratch_path

ONE, OPTIONAL, MANY = "one", "optional", "many"
_LAST = 2**63 - 1
_ORDER = ("ts", "ingest_offset", "_side")


@dataclass(frozen=True)
class Step:
    """One step of a chain.

    ``where`` is a condition on the event as Spark SQL text, and ``same`` maps columns of it to what they must
    equal, such as ``{"src_ip4": "finding.dst_ip4"}``.  ``within_s`` is the time since the
    attempt's first event.
    """

    name: str
    where: str
    same: Mapping[str, str] = field(default_factory=dict)
    times: str = ONE
    within_s: int | None = None


def _fitting(events: DataFrame, step: Step) -> DataFrame:
    """The events of a step, with their keys ``_k0``, ``_k1`` and so on."""
    keys = [F.col(c).alias(f"_k{i}") for i, c in enumerate(step.same)]
    found = events.where(F.expr(step.where)).select(*keys, "ts", "ingest_offset", F.lit(0).alias("_side"), F.struct(*events.columns).alias("_event"))
    return found.dropna(subset=_keys(step)) if step.same else found


def _keys(step: Step) -> list[str]:
    return [f"_k{i}" for i in range(len(step.same))]


def _wanted(step: Step) -> list[Column]:
    return [F.col(c).alias(f"_k{i}") for i, c in enumerate(step.same.values())]


def _next(attempts: DataFrame, events: DataFrame, step: Step, first: str) -> DataFrame:
    """``attempts`` with the earliest later event of ``step`` in a column of its name."""
    waiting = attempts.select(*_wanted(step), "_at.ts", "_at.ingest_offset", F.lit(1).alias("_side"), F.struct(*attempts.columns).alias("_attempt"))
    both = waiting.unionByName(_fitting(events, step), allowMissingColumns=True)
    met = first_later(both, _keys(step), F.col("_attempt").isNotNull(), F.col("_event").isNotNull(), how="left", order=_ORDER)
    found = F.col("b__event")
    if step.within_s is not None:
        found = F.when(F.unix_micros("b_ts") - F.unix_micros(f"a__attempt.{first}.ts") <= step.within_s * 1_000_000, found)
    met = met.select("a__attempt.*", found.alias(step.name))
    return met if step.times == OPTIONAL else met.where(F.col(step.name).isNotNull())


def _between(attempts: DataFrame, events: DataFrame, step: Step, first: str) -> DataFrame:
    """``attempts`` with ``n`` events of a repeated step, the first and the last of them, in a column of its name."""
    keys = _keys(step)
    limit = F.lit(_LAST) if step.within_s is None else F.unix_micros(f"{first}.ts") + step.within_s * 1_000_000
    position = lambda at, side: F.struct(F.unix_micros(at["ts"]).alias("us"), at["ingest_offset"].alias("ingest_offset"), F.lit(side).alias("side"))
    upto = F.struct(limit.alias("us"), F.lit(_LAST).alias("ingest_offset"), F.lit(1).alias("side"))
    after, before = F.col(f"_after_{step.name}"), F.col(f"_before_{step.name}")
    ends = F.array(position(after, 1), F.least(F.when(before.isNotNull(), position(before, -1)), upto))
    ends = attempts.select(*_wanted(step), F.col(f"{first}.ingest_offset").alias("_id"), F.posexplode(ends).alias("_end", "_p"))
    ends = ends.select(*keys, "_id", "_end", F.timestamp_micros(F.least("_p.us", F.lit(_LAST // 1000))).alias("ts"),
                       F.col("_p.ingest_offset").alias("ingest_offset"), F.col("_p.side").alias("_side"))
    both = running(ends.unionByName(_fitting(events, step), allowMissingColumns=True), keys, {"_n": ("sum", F.col("_event").isNotNull().cast("long"))}, order=_ORDER)
    count = lambda end: F.max(F.when(F.col("_end") == end, F.col("_n")))
    spans = both.where(F.col("_id").isNotNull()).groupBy("_id", *keys).agg(count(0).alias("_from"), count(1).alias("_to")).where("_to > _from")
    fitting = both.where(F.col("_event").isNotNull())
    for name, at in (("_first", F.col("_from") + 1), ("_last", F.col("_to"))):
        side = fitting.select(*keys, F.col("_n").alias("_ordinal"), F.col("_event").alias(name))
        spans = spans.withColumn("_ordinal", at).join(side, [*keys, "_ordinal"]).drop("_ordinal")
    spans = spans.select("_id", F.struct((F.col("_to") - F.col("_from")).alias("n"), F.col("_first").alias("first"), F.col("_last").alias("last")).alias(step.name))
    return attempts.join(spans, F.col(f"{first}.ingest_offset") == spans["_id"]).drop("_id")


def _written(rows: DataFrame) -> DataFrame:
    path = scratch_path(rows.sparkSession, "chain")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def chain_matches(events: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Every completed attempt, with a column for each step.

    ``events`` need ts and ingest_offset, which is unique.  The column of a step holds its
    event, null for an optional step that did not happen, or ``n``, ``first`` and ``last`` of a
    repeated step.  A null never equals another value.
    """
    first, *rest = steps
    if first.times != ONE or first.same:
        raise ValueError("a chain starts with a step that happens once and depends on no other")
    if len({s.name for s in steps}) < len(steps):
        raise ValueError("every step needs a name of its own")
    position = lambda step: F.struct(F.col(f"{step}.ts").alias("ts"), F.col(f"{step}.ingest_offset").alias("ingest_offset"))
    events = _written(events.where(reduce(Column.__or__, [F.expr(s.where) for s in steps])))
    attempts = events.where(F.expr(first.where)).select(F.struct(*events.columns).alias(first.name))
    attempts = attempts.withColumn("_at", position(first.name))
    repeated: list[Step] = []
    for step in rest:
        if step.times == MANY:
            attempts = attempts.withColumn(f"_after_{step.name}", F.col("_at")).withColumn(f"_before_{step.name}", F.when(F.lit(False), F.col("_at")))
            repeated.append(step)
            continue
        attempts = _next(attempts, events, step, first.name)
        found = F.when(F.col(step.name).isNotNull(), position(step.name))
        open_ends = {f"_before_{s.name}": F.coalesce(f"_before_{s.name}", found) for s in repeated}
        attempts = _written(attempts.withColumns(open_ends | {"_at": F.coalesce(found, "_at")}))
    for step in repeated:
        attempts = _written(_between(attempts, events, step, first.name))
    return attempts.select(*[s.name for s in steps])
