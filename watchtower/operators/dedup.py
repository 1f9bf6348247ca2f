"""Suppressing repeats: keep an event when at least an interval has passed since the
last kept event of its key.

The rule depends on the last *kept* event, not the last seen one, so it is a chain: the
first event is kept, and each kept event's successor is the first event at least an
interval later.  Two exact forms are used side by side:

* ordinary keys are hash-partitioned, sorted within partitions and walked by an Arrow
  batch iterator that carries one value per key, so memory stays at one batch;
* hot keys (more rows than ``hot_rows``; found with a map-side-combined count, so at
  most rows / hot_rows of them) follow the chain by pointer doubling: every event
  gets its successor's position from a bucketed running count, then log2(chain
  length) self-joins on (key, position) collect the chain.  No task holds a whole key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from watchtower.operators.ordinal import frequent_keys, nullsafe_join, running
from watchtower.session import scratch_path


def _keep_mask(starts: list[bool], times: list[int], intervals: list[int], last_kept: int | None) -> tuple[list[bool], int | None]:
    """Which rows are kept, and the time of the last kept one; ``starts`` marks the first row of every key."""
    keep = []
    for start, t, interval in zip(starts, times, intervals):
        kept = start or last_kept is None or t - last_kept >= interval
        if kept:
            last_kept = t
        keep.append(kept)
    return keep, last_kept


def _seconds(interval_s: int | Column) -> Column:
    return interval_s if isinstance(interval_s, Column) else F.lit(interval_s)


def keep_after_interval(
    df: DataFrame,
    by: Sequence[str],
    interval_s: int | Column,
    order: Sequence[str] = ("ts", "ingest_offset"),
    ts: str = "ts",
    hot_rows: int = 2_000_000,
) -> DataFrame:
    """Rows of ``df`` kept by the interval rule, per ``by`` key (null is a key of its own).

    ``interval_s`` may be a column that is the same for all rows of a key.
    Keys with more than ``hot_rows`` rows are resolved by pointer doubling, the rest by
    a sorted scan; both give the same rows.
    """
    by = list(by)
    hot = frequent_keys(df, by, hot_rows, "_dd_n")
    if hot is None:
        return _scan_keep(df, by, interval_s, order, ts)
    # At most (rows / hot_rows) keys can be hot, so their list has a proven size bound.
    hot = F.broadcast(hot.select(*by))
    cold = nullsafe_join(df, hot, by, "left_anti")
    heavy = nullsafe_join(df, hot, by, "left_semi")
    return _scan_keep(cold, by, interval_s, order, ts).unionByName(_doubling_keep(heavy, by, interval_s, order, ts))


def _doubling_keep(
    df: DataFrame, by: list[str], interval_s: int | Column, order: Sequence[str], ts: str
) -> DataFrame:
    """The interval rule by pointer doubling over (key, position)."""
    spark = df.sparkSession
    p = running(df, by, {"_pos": ("sum", F.lit(1).cast("long"))}, order=order, ts=ts)
    # Successor position = 1 + number of the key's events strictly before t + interval.
    events = p.select(*by, F.col(ts).alias("_at"), F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("_src"))
    probes = p.select(
        *by, (F.col(ts) + F.make_dt_interval(secs=_seconds(interval_s))).alias("_at"), F.lit(0).alias("_kind"),
        F.col("_pos").alias("_src"),
    )
    scanned = running(events.unionByName(probes), by, {"_before": ("sum", (F.col("_kind") == 1).cast("long"))},
                      order=("_at", "_kind"), ts="_at")
    sizes = p.groupBy(*by).agg(F.max("_pos").alias("_size"))
    jump = nullsafe_join(scanned.where(F.col("_kind") == 0), sizes, by)
    jump = jump.select(*by, F.col("_src").alias("_pos"),
                       F.when(F.col("_before") + 1 <= F.col("_size"), F.col("_before") + 1).alias("_nxt"))
    jump = _materialise(spark, jump, "dedup-jump")
    reached = _materialise(spark, p.where(F.col("_pos") == 1).select(*by, "_pos"), "dedup-reached")
    while True:
        step = nullsafe_join(reached, jump, by + ["_pos"]).where(F.col("_nxt").isNotNull())
        reached = _materialise(spark, reached.unionByName(step.select(*by, F.col("_nxt").alias("_pos"))), "dedup-reached")
        further = nullsafe_join(
            jump, jump.select(*by, F.col("_pos").alias("_nxt"), F.col("_nxt").alias("_nxt2")), by + ["_nxt"], "left"
        )
        jump = _materialise(spark, further.select(*by, "_pos", F.col("_nxt2").alias("_nxt")), "dedup-jump")
        if jump.where(F.col("_nxt").isNotNull()).isEmpty():
            break
    kept = nullsafe_join(p, reached, by + ["_pos"], "left_semi")
    return kept.drop("_pos")


def _materialise(spark, df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back, cutting lineage."""
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _scan_keep(
    df: DataFrame, by: list[str], interval_s: int | Column, order: Sequence[str], ts: str
) -> DataFrame:
    """The interval rule by a sorted scan per hash partition.

    An event an interval after the one before it is kept in any case, and one within an interval
    of the latest such event is not.  The scan only sees the others and those that are kept.
    """
    key = Window.partitionBy(*by).orderBy(*order)
    x = df.repartition(*by).withColumns({"_dd_tu": F.unix_micros(F.col(ts)), "_dd_iv": _seconds(interval_s).cast("long") * 1_000_000})
    x = x.withColumns({"_dd_first": F.row_number().over(key) == 1, "_dd_sure": F.coalesce(F.col("_dd_tu") - F.lag("_dd_tu").over(key) >= F.col("_dd_iv"), F.lit(True))})
    sure = F.last(F.when(F.col("_dd_sure"), F.col("_dd_tu")), ignorenulls=True).over(key.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    x = x.withColumn("_dd_since", F.col("_dd_tu") - sure).where(F.col("_dd_sure") | (F.col("_dd_since") >= F.col("_dd_iv"))).drop("_dd_sure", "_dd_since")
    x = x.sortWithinPartitions(*by, *order)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_kept = None
        for batch in batches:
            keep, last_kept = _keep_mask(*[batch[c].to_pylist() for c in ("_dd_first", "_dd_tu", "_dd_iv")], last_kept)
            yield batch.filter(pa.array(keep, pa.bool_()))

    return x.mapInArrow(scan, x.schema).drop("_dd_first", "_dd_tu", "_dd_iv")
