"""Sliding, batch and session windows over keyed events.

Sliding time windows ("the last hour of this key, per event") are running sums: a value
is added at its row and taken off again when it leaves the window.  The running sum is
computed in time buckets, so a hot key spreads over its buckets.  Ties in time are
resolved by arrival (the tie column): a row's window never includes rows with the same
timestamp that come later.

Count windows ("the last N events of this key") use exact positions from the bucketed
running count and prefix sums: the sum over the last N rows is ``P(pos) - P(pos - N)``,
an equi-join on (key, position) that no hot key can unbalance.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtower.operators.ordinal import ORDER, nullsafe_join, running
from watchtower.session import written


def _micros(width_s: int | Column) -> Column:
    """A window width in microseconds; a column gives each row's own width."""
    return (width_s if isinstance(width_s, Column) else F.lit(width_s)).cast("long") * 1_000_000


def sliding_time(
    df: DataFrame,
    by: Sequence[str],
    width_s: int | Column,
    sums: Mapping[str, Column],
    ts: str = "ts",
    tie: str = "ingest_offset",
) -> DataFrame:
    """Per row, sums over the rows of its key with time in ``(ts - width, ts]`` that are
    not later than it (rows with the same time count only up to the tie order).

    ``sums`` maps a name to a whole-number column; a window without a value gives null.
    The width must be the same for all rows of a key.  Linear in the rows: each value is
    added at its row and taken off where it leaves the window, so the window's sum is a
    bucketed running sum.
    """
    by = list(by)
    rows = df.withColumns({f"_sv_{n}": c.cast("long") for n, c in sums.items()})
    rows = rows.withColumns({"_at": F.unix_micros(ts), "_kind": F.lit(1), "_tie": F.col(tie)})
    ends = rows.select(*by, (F.col("_at") + _micros(width_s)).alias("_at"), F.lit(0).alias("_kind"), "_tie",
                       *[(-F.col(f"_sv_{n}")).alias(f"_sv_{n}") for n in sums])
    both = rows.unionByName(ends, allowMissingColumns=True).withColumn("_at", F.timestamp_micros("_at"))
    present = {f"_sn_{n}": ("sum", F.when(F.col(f"_sv_{n}").isNotNull(), 2 * F.col("_kind") - 1)) for n in sums}
    totals = {f"_st_{n}": ("sum", F.col(f"_sv_{n}")) for n in sums}
    out = running(both, by, present | totals, order=("_at", "_kind", "_tie"), ts="_at").where(F.col("_kind") == 1)
    out = out.withColumns({n: F.when(F.col(f"_sn_{n}") > 0, F.col(f"_st_{n}")) for n in sums})
    return out.select(*df.columns, *sums)


def sliding_distinct(
    df: DataFrame,
    by: Sequence[str],
    width_s: int | Column,
    value: str,
    name: str,
    ts: str = "ts",
    tie: str = "ingest_offset",
) -> DataFrame:
    """Per row, the number of distinct non-null ``value`` in its sliding time window
    (same window as ``sliding_time``).

    Linear and exact: a row counts for the rows from itself up to (not including) the
    earlier of the next row with the same value and the end of its window, so the
    distinct count is a running sum of +1 at each row and -1 at that end point.  Both the
    next row and the sum are bucketed running aggregates, so no key or window is gathered
    in one task.  Rows are written once they know their next one, as the sum reads them
    twice.  ``tie`` must be unique within a key.
    """
    by = list(by)
    rows = df.withColumns({"_sd_value": F.col(value), "_at": F.unix_micros(ts), "_tie": F.col(tie).cast("long")})
    following = F.struct(F.col("_at").alias("at"), F.lit(1).alias("kind"), F.col("_tie").alias("tie"))
    rows = running(rows, [*by, "_sd_value"], {"_next": ("last", following)}, order=(ts, tie), ts=ts, inclusive=False, backwards=True)
    leaves = F.struct((F.col("_at") + _micros(width_s)).alias("at"), F.lit(0).alias("kind"), F.lit(0).cast("long").alias("tie"))
    rows = rows.withColumn("_end", F.when(F.col("_sd_value").isNotNull(), F.least("_next", leaves))).drop("_next", "_sd_value")
    rows = written(rows, "sliding-distinct")
    ends = rows.where(F.col("_end").isNotNull()).select(
        *by, F.col("_end.at").alias("_at"), F.col("_end.kind").alias("_kind"), F.col("_end.tie").alias("_tie"), F.lit(0).alias("_sub"), F.lit(-1).cast("long").alias("_d"))
    rows = rows.withColumns({"_kind": F.lit(1), "_sub": F.lit(1), "_d": F.col("_end").isNotNull().cast("long")}).drop("_end")
    both = rows.unionByName(ends, allowMissingColumns=True).withColumn("_at", F.timestamp_micros("_at"))
    scanned = running(both, by, {name: ("sum", F.col("_d"))}, order=("_at", "_kind", "_tie", "_sub"), ts="_at")
    return scanned.where(F.col("_sub") == 1).select(*df.columns, name)


def sliding_count(
    df: DataFrame,
    by: Sequence[str],
    n: int,
    sums: Mapping[str, Column],
    order: Sequence[str] = ORDER,
    ts: str = "ts",
) -> DataFrame:
    """Per row, sums over the last ``n`` rows of its key up to and including it.

    Adds ``window_rows`` (1 to n) and one column per entry of ``sums``; a sum is null
    when every value in the window is null.
    """
    by = list(by)
    aggs: dict[str, tuple[str, Column]] = {"_pos": ("sum", F.lit(1).cast("long"))}
    for name, expr in sums.items():
        aggs[f"_ps_{name}"] = ("sum", expr.cast("long"))
        aggs[f"_pc_{name}"] = ("sum", expr.isNotNull().cast("long"))
    r = running(df, by, aggs, order=order, ts=ts)
    back = r.select(
        *by,
        (F.col("_pos") + n).alias("_pos"),
        *[F.col(f"_ps_{name}").alias(f"_bs_{name}") for name in sums],
        *[F.col(f"_pc_{name}").alias(f"_bc_{name}") for name in sums],
    )
    j = nullsafe_join(r, back, by + ["_pos"], "left")
    out = j.withColumn("window_rows", F.least(F.col("_pos"), F.lit(n)).cast("int"))
    for name in sums:
        cnt = F.col(f"_pc_{name}") - F.coalesce(F.col(f"_bc_{name}"), F.lit(0))
        total = F.coalesce(F.col(f"_ps_{name}"), F.lit(0)) - F.coalesce(F.col(f"_bs_{name}"), F.lit(0))
        out = out.withColumn(name, F.when(cnt > 0, total))
    temp = ["_pos"] + [f"_{p}_{name}" for name in sums for p in ("ps", "pc", "bs", "bc")]
    return out.drop(*temp)


def time_batches(
    df: DataFrame,
    by: Sequence[str],
    size: str,
    aggs: Sequence[Column],
    slide: str | None = None,
    ts: str = "ts",
) -> DataFrame:
    """One row per (key, epoch-aligned window) holding events: tumbling or hopping.

    Adds ``window_start`` and ``window_end``.  Partial aggregation runs map-side, so a
    hot key is combined before the shuffle.
    """
    win = F.window(F.col(ts), size, slide) if slide else F.window(F.col(ts), size)
    out = df.groupBy(*by, win.alias("_w")).agg(*aggs)
    return out.withColumn("window_start", F.col("_w.start")).withColumn("window_end", F.col("_w.end")).drop("_w")


def count_batches(
    df: DataFrame,
    by: Sequence[str],
    n: int,
    aggs: Sequence[Column],
    order: Sequence[str] = ORDER,
    ts: str = "ts",
) -> DataFrame:
    """One row per full block of ``n`` consecutive events of a key; a partial block is not emitted.

    Adds ``block`` (from 1).
    """
    by = list(by)
    r = running(df, by, {"_pos": ("sum", F.lit(1).cast("long"))}, order=order, ts=ts)
    r = r.withColumn("block", F.floor((F.col("_pos") - 1) / F.lit(n)).cast("long") + 1)
    out = r.groupBy(*by, "block").agg(F.count(F.lit(1)).alias("_n"), *aggs)
    return out.where(F.col("_n") == n).drop("_n")


def sessions(
    df: DataFrame,
    by: Sequence[str],
    gap_s: int,
    aggs: Sequence[Column],
    order: Sequence[str] = ORDER,
    ts: str = "ts",
) -> DataFrame:
    """One row per burst of activity of a key; a silence of ``gap_s`` or more ends a burst.

    Bursts are found without a per-key scan: the time of the previous event comes from
    a bucketed running maximum, a burst starts where the gap is at least ``gap_s``, and
    a running count of starts numbers the bursts.  Adds ``session_start`` (first event
    time) and ``session_end`` (last event time plus the gap).
    """
    by = list(by)
    r = running(df, by, {"_prev": ("max", F.col(ts))}, order=order, ts=ts, inclusive=False)
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(F.col("_prev"))
    starts = (F.col("_prev").isNull() | (gap >= F.lit(gap_s * 1_000_000))).cast("long")
    r = running(r.withColumn("_start", starts), by, {"_sid": ("sum", F.col("_start"))}, order=order, ts=ts)
    out = r.groupBy(*by, "_sid").agg(F.min(ts).alias("session_start"), F.max(ts).alias("_last"), *aggs)
    out = out.withColumn("session_end", F.col("_last") + F.make_dt_interval(secs=F.lit(gap_s)))
    return out.drop("_sid", "_last")


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered from 1.

    Written as ``row_number() <= k`` so Spark keeps only the top rows of each group in
    every map task before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
