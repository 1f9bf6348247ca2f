"""Aggregates: user-registered aggregates and transforms, exact order statistics.

No aggregate here gathers a group's rows into one task.  The exact lower median works
from a (group, value, count) table built with map-side combining, then a running count
over values finds the value at the wanted rank.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class RegistryError(ValueError):
    """A name is registered twice or used without being registered."""


def _value_bucket(v):
    """An order-preserving coarse bucket of a number: about 16 buckets per power of two."""
    mag = F.floor(F.log2(F.abs(v).cast("double") + 1) * 16).cast("long")
    return F.when(v < 0, -mag - 1).otherwise(mag)


def lower_median(df: DataFrame, group: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Per group: the value at position ceil(n / 2) of the sorted non-null values, and n.

    Groups whose values are all null get a null median and n = 0.  Exact in two
    levels: a small per-group histogram over order-preserving value buckets finds the
    bucket that holds the wanted rank, then only that bucket's distinct values are
    ranked, so no task sorts a whole group.
    """
    group = list(group)
    counts = df.groupBy(*group, F.col(value).alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    present = counts.where(F.col("_v").isNotNull()).withColumn("_b", _value_bucket(F.col("_v")))
    hist = present.groupBy(*group, "_b").agg(F.sum("_c").alias("_bc"))
    w_run = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_bc").over(w_run)).withColumn("n", F.sum("_bc").over(Window.partitionBy(*group)))
    want = F.ceil(F.col("n") / 2)
    target = hist.where((F.col("_cum") >= want) & (F.col("_cum") - F.col("_bc") < want)).select(
        *group, "_b", "n", (want - (F.col("_cum") - F.col("_bc"))).alias("_r")
    )
    inside = present.join(target, group + ["_b"]) if group else present.join(target, ["_b"])
    w_in = Window.partitionBy(*group, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = inside.withColumn("_cv", F.sum("_c").over(w_in))
    picked = inside.where((F.col("_cv") >= F.col("_r")) & (F.col("_cv") - F.col("_c") < F.col("_r"))).select(
        *group, F.col("_v").alias(name), "n"
    )
    groups = counts.groupBy(*group).agg(F.lit(0).alias("_g")).drop("_g")
    out = groups.join(picked, group, "left") if group else picked
    return out.withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))


class AggregateRegistry:
    """User aggregates usable by rules: ``fn(df, group, value, name) -> DataFrame``."""

    def __init__(self) -> None:
        self._fns: dict[str, Callable[..., DataFrame]] = {}

    def register(self, name: str, fn: Callable[..., DataFrame]) -> None:
        if name in self._fns:
            raise RegistryError(f"aggregate {name!r} is already registered")
        self._fns[name] = fn

    def apply(self, name: str, df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
        if name not in self._fns:
            raise RegistryError(f"aggregate {name!r} is not registered")
        return self._fns[name](df, group, value, name)


class TransformRegistry:
    """User stream processors usable as rule kinds: ``fn(df, **params) -> DataFrame``."""

    def __init__(self) -> None:
        self._fns: dict[str, Callable[..., DataFrame]] = {}

    def register(self, name: str, fn: Callable[..., DataFrame]) -> None:
        if name in self._fns:
            raise RegistryError(f"transform {name!r} is already registered")
        self._fns[name] = fn

    def __contains__(self, name: str) -> bool:
        return name in self._fns

    def apply(self, name: str, df: DataFrame, **params) -> DataFrame:
        if name not in self._fns:
            raise RegistryError(f"transform {name!r} is not registered")
        return self._fns[name](df, **params)


def first_seen(df: DataFrame, by: Sequence[str], order: Sequence[str] = ("ts", "ingest_offset")) -> DataFrame:
    """The earliest row of each distinct ``by`` combination.

    ``row_number() = 1`` lets Spark drop all but each map task's first row per key
    before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("_fs", F.row_number().over(w)).where(F.col("_fs") == 1).drop("_fs")
