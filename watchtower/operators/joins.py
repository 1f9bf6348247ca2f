"""Windowed, interval, as-of and table joins.

Time-bounded joins are equi-joins on (key, time bucket): each left row sits in its own
bucket, and each right row is copied into every left bucket its time range can reach
(at most two when the bucket is at least as wide as the range).  A hot key therefore
splits over its buckets instead of landing in one task, and the range condition is a
filter inside each (key, bucket) pair.  No plan has a cartesian product.

As-of lookups ("the latest change at or before this event") merge both sides into one
keyed, time-ordered stream and take a bucketed running maximum of the change record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchtower.operators.ordinal import running, time_bucket


def _later(l_ts: Column, l_tie: Column, r_ts: Column, r_tie: Column) -> Column:
    """Right row is later than left row in (time, tie) order."""
    return (r_ts > l_ts) | ((r_ts == l_ts) & (r_tie > l_tie))


def interval_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    lower_s: float,
    upper_s: float,
    left_ts: str,
    right_ts: str,
    how: str = "inner",
    lower_inclusive: bool = True,
    upper_inclusive: bool = True,
    extra: Column | None = None,
    bucket_s: int | None = None,
) -> DataFrame:
    """Join rows whose right time lies within ``[left + lower, left + upper]``.

    ``on`` names key columns present on both sides (nulls never match); output keeps
    the left copy.  Other column names must differ between the sides.  ``extra`` is an
    additional join condition.  ``how`` is inner or left; a left join keeps every
    left row once, null-padded when nothing matches.
    """
    on = list(on)
    width = upper_s - lower_s
    bucket_s = bucket_s or max(int(width) + 1, 3600)
    bucket_us = bucket_s * 1_000_000
    lb = left.withColumn("_jb", time_bucket(F.col(left_ts), bucket_s))
    # Left rows that can match a right row at time r have times in [r - upper, r - lower].
    r_us = F.unix_micros(F.col(right_ts))
    first = F.floor((r_us - F.lit(int(upper_s * 1_000_000))) / F.lit(bucket_us)).cast("long")
    last = F.floor((r_us - F.lit(int(lower_s * 1_000_000))) / F.lit(bucket_us)).cast("long")
    rr = right
    for k in on:
        rr = rr.withColumnRenamed(k, f"_rk_{k}")
    rb = rr.withColumn("_rjb", F.explode(F.sequence(first, last)))
    delta = F.unix_micros(F.col(right_ts)) - F.unix_micros(F.col(left_ts))
    lo = F.lit(int(lower_s * 1_000_000))
    hi = F.lit(int(upper_s * 1_000_000))
    cond = [F.col(k) == F.col(f"_rk_{k}") for k in on] + [F.col("_jb") == F.col("_rjb")]
    cond.append(delta >= lo if lower_inclusive else delta > lo)
    cond.append(delta <= hi if upper_inclusive else delta < hi)
    if extra is not None:
        cond.append(extra)
    joined = lb.join(rb, cond, how)
    return joined.drop("_jb", "_rjb", *[f"_rk_{k}" for k in on])


def latest_before(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_ts: str,
    right_ts: str,
    right_order: Sequence[str],
    right_cols: Sequence[str],
    name: str = "match",
) -> DataFrame:
    """Attach to each left row the latest right row of its key with time at or before it.

    "Latest" is the greatest ``right_order`` tuple (for example change time, then change
    id).  The match is a struct column ``name`` holding ``right_order`` and
    ``right_cols``; it is null when nothing qualifies.  Every left row is kept.
    """
    on = list(on)
    payload = [c for c in left.columns if c not in on]
    l_rows = left.select(
        *on,
        F.col(left_ts).alias("_at"),
        F.lit(1).alias("_kind"),
        F.struct(*payload).alias("_l"),
        F.lit(None).cast(right.select(F.struct(*right_order, *right_cols)).schema[0].dataType).alias("_r"),
    )
    r_rows = right.select(
        *on,
        F.col(right_ts).alias("_at"),
        F.lit(0).alias("_kind"),
        F.lit(None).cast(left.select(F.struct(*payload)).schema[0].dataType).alias("_l"),
        F.struct(*right_order, *right_cols).alias("_r"),
    )
    merged = l_rows.unionByName(r_rows)
    scanned = running(merged, on, {name: ("max", F.col("_r"))}, order=("_at", "_kind"), ts="_at")
    out = scanned.where(F.col("_kind") == 1)
    return out.select(*on, *[F.col(f"_l.{c}").alias(c) for c in payload], name)


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The row of each key that comes first in ``order`` (for example latest update first).

    Written as ``row_number() = 1`` so each map task keeps one row per key before the
    shuffle.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_lk", F.row_number().over(w)).where(F.col("_lk") == 1).drop("_lk")


def count_window_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    n: int,
    width_s: int,
    ts: str = "ts",
    tie: str = "ingest_offset",
) -> DataFrame:
    """Join a count window on the left (its last ``n`` rows per key) with a time window
    on the right (its last ``width_s`` seconds per key), emitting each pair once, when
    its later row arrives.

    A pair (l, r) with r later than l is emitted while l is among the last ``n`` left
    rows of the key at r's arrival; a pair with l later than r is emitted while r is
    within ``width_s`` of l.  Left ordinals come from a bucketed running count over
    both sides, so the count-window half is an equi-join on (key, ordinal).
    Output columns: the key, ``l_`` and ``r_`` prefixed columns of each side.
    """
    keep_l = [c for c in left.columns if c != on]
    keep_r = [c for c in right.columns if c != on]
    lrows = left.select(on, F.col(ts).alias("_t"), F.col(tie).alias("_k"), F.lit(True).alias("_is_l"),
                        F.struct(*keep_l).alias("_lp"), F.lit(None).cast(right.select(F.struct(*keep_r)).schema[0].dataType).alias("_rp"))
    rrows = right.select(on, F.col(ts).alias("_t"), F.col(tie).alias("_k"), F.lit(False).alias("_is_l"),
                         F.lit(None).cast(left.select(F.struct(*keep_l)).schema[0].dataType).alias("_lp"), F.struct(*keep_r).alias("_rp"))
    both = running(lrows.unionByName(rrows), [on], {"_nl": ("sum", F.col("_is_l").cast("long"))}, order=("_t", "_k"), ts="_t")
    # Right later than left: l's ordinal is within the last n left ordinals at r.
    ls = both.where("_is_l").select(on, F.col("_nl").alias("_want"), "_lp")
    rs = both.where(~F.col("_is_l")).select(on, F.col("_nl").alias("_nr"), "_rp", "_t")
    rs = rs.withColumn("_back", F.explode(F.sequence(F.lit(0), F.lit(n - 1)))).withColumn("_want", F.col("_nr") - F.col("_back"))
    by_count = ls.join(rs, [on, "_want"]).select(on, "_lp", "_rp", F.col("_t").alias("_emit"))
    # Left later than right: r within the time window before l.
    l2 = left.select(on, F.col(ts).alias("_lt"), F.col(tie).alias("_lk"), F.struct(*keep_l).alias("_lp"))
    r2 = right.select(F.col(on).alias("_ron"), F.col(ts).alias("_rt"), F.col(tie).alias("_rk"), F.struct(*keep_r).alias("_rp"))
    r2 = r2.withColumnRenamed("_ron", on)
    by_time = interval_join(
        l2, r2, [on], -width_s, 0, "_lt", "_rt", lower_inclusive=False,
        extra=_later(F.col("_rt"), F.col("_rk"), F.col("_lt"), F.col("_lk")),
    ).select(on, "_lp", "_rp", F.col("_lt").alias("_emit"))
    pairs = by_count.unionByName(by_time)
    return pairs.select(
        on,
        *[F.col(f"_lp.{c}").alias(f"l_{c}") for c in keep_l],
        *[F.col(f"_rp.{c}").alias(f"r_{c}") for c in keep_r],
        F.col("_emit").alias("emit_ts"),
    )
