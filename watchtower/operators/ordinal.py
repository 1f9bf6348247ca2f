"""Exact running aggregates over keyed, ordered events that a hot key cannot stall.

A running aggregate ("so far, per key, in event order") is usually written as a window
``partitionBy(key).orderBy(ts)``.  That puts every row of a key in one task, and one
address or one log source can hold a third of all rows.  Keys of ordinary size are
computed that way, with one shuffle.  The rows of hot keys (found by a count that is
combined map-side) are cut into time buckets:

1. each (key, bucket) is reduced to one total (partial aggregation, so the hot key is
   combined map-side);
2. a window over those totals gives the value carried into every bucket;
3. that value joins the rows of its bucket as one more row ahead of them, and a window
   over each (key, bucket) then gives the exact running value.

Step 2 is the only per-key step, and it sees one row per bucket, not one per event.  All
events are shuffled once, on (key, bucket), where an ordinary key has a single bucket and a
hot one spreads over as many tasks as it has buckets.  ``first_later`` builds on this: "the earliest later B" of an A is
the latest B so far when the key's rows are read backwards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from watchtower.session import written

# Short enough that a bucket of the busiest key fits a task.
DEFAULT_BUCKET_S = 6 * 3600
# Keys with more rows are hot.  Rows of a key that has fewer are sorted and read by one task, which can spill them.
HOT_ROWS = 200_000
# Keys are counted by so many hash values first: few enough to be summed up before the shuffle.
_SLOTS = 1 << 14
ORDER = ("ts", "ingest_offset")

_AGG = {
    "sum": F.sum,
    "max": F.max,
    "min": F.min,
    "any": F.bool_or,
    "all": F.bool_and,
}


def time_bucket(ts: Column, bucket_s: int) -> Column:
    """Index of the epoch-aligned bucket of ``bucket_s`` seconds holding ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(bucket_s * 1_000_000)).cast("long")


def nullsafe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null; the right side's keys are dropped.

    The right side must not share non-key column names with the left side.
    """
    if not keys:
        raise ValueError("nullsafe_join needs at least one key")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_nk_{k}")
    cond = [F.col(k).eqNullSafe(F.col(f"_nk_{k}")) for k in keys]
    out = left.join(renamed, cond, how)
    return out.drop(*[f"_nk_{k}" for k in keys])


def frequent_keys(df: DataFrame, by: Sequence[str], rows: int, name: str) -> DataFrame | None:
    """The ``by`` keys that have more than ``rows`` rows, with their number in ``name``; None when there are none.

    Rows are counted by a hash of their key first, and only keys whose hash is that frequent
    are counted themselves, so ordinary keys are never shuffled to be counted.
    """
    slot = F.pmod(F.xxhash64(*by), F.lit(_SLOTS))
    slots = df.groupBy(slot.alias("_slot")).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > rows)
    slots = [r["_slot"] for r in slots.collect()]
    if not slots:
        return None
    found = written(df.where(slot.isin(slots)).groupBy(*by).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > rows), "frequent-keys")
    return None if found.isEmpty() else found


def running(
    df: DataFrame,
    by: Sequence[str],
    aggs: Mapping[str, tuple[str, Column]],
    order: Sequence[str] = ORDER,
    ts: str = "ts",
    bucket_s: int = DEFAULT_BUCKET_S,
    inclusive: bool = True,
    backwards: bool = False,
    hot_rows: int = HOT_ROWS,
) -> DataFrame:
    """Add running aggregates per ``by`` over rows up to and including each row.

    ``aggs`` maps an output name to ``(op, column)`` with op one of sum, max, min, any,
    all, or last: the value of the latest row that has one.  Nulls are skipped as in SQL
    aggregates.  ``order`` must start with the timestamp column ``ts`` and be a total order
    within a key.  With ``inclusive=False`` each row sees only the rows strictly before it.
    With ``backwards`` the rows are read from the last to the first.  Keys with more than
    ``hot_rows`` rows are spread over time buckets, which doesn't change the result.
    """
    by = list(by)
    bkt, carried, many = "_rb", "_rc", "_rn"
    turn = F.desc if backwards else F.asc
    latest = F.min_by if backwards else F.max_by
    base = df.withColumns({f"_rv_{name}": expr for name, (_, expr) in aggs.items()})

    def total(op: str, value: str) -> Column:
        return latest(value, F.when(F.col(value).isNotNull(), F.struct(*order))) if op == "last" else _AGG[op](value)

    def so_far(op: str, value: str, window: WindowSpec) -> Column:
        return (F.last(value, ignorenulls=True) if op == "last" else _AGG[op](value)).over(window)

    bucket = time_bucket(F.col(ts), bucket_s)
    # At most (rows / hot_rows) keys can be hot, so every task can have their list.
    hot = frequent_keys(df, by, hot_rows, many) if by else None
    if by and hot is None:
        rows = base.withColumns({bkt: F.lit(None).cast("long"), carried: F.lit(False)})
    else:
        hot = F.broadcast(hot) if by else None
        heavy = nullsafe_join(base, hot, by) if by else base
        totals = heavy.withColumn(bkt, bucket).groupBy(*by, bkt).agg(*[total(op, f"_rv_{name}").alias(f"_rv_{name}") for name, (op, _) in aggs.items()])
        before = Window.partitionBy(*by).orderBy(turn(bkt)).rowsBetween(Window.unboundedPreceding, -1)
        carry = totals.select(*by, bkt, *[so_far(op, f"_rv_{name}", before).alias(f"_rv_{name}") for name, (op, _) in aggs.items()])
        base = nullsafe_join(base, hot, by, "left").withColumn(bkt, F.when(F.col(many).isNotNull(), bucket)).drop(many) if by else base.withColumn(bkt, bucket)
        rows = base.withColumn(carried, F.lit(False)).unionByName(carry.withColumn(carried, F.lit(True)), allowMissingColumns=True)
    # Rows are sorted by the hash first, which is compared faster than long keys with equal beginnings.
    within = Window.partitionBy(F.xxhash64(*by, bkt), *by, bkt).orderBy(F.desc(carried), *map(turn, order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1
    )
    rows = rows.withColumns({f"_rl_{name}": so_far(op, f"_rv_{name}", within) for name, (op, _) in aggs.items()})
    kept = [c for c in df.columns if c not in aggs]
    return rows.where(~F.col(carried)).select(*kept, *[F.col(f"_rl_{name}").alias(name) for name in aggs])


def positions(
    df: DataFrame,
    by: Sequence[str],
    name: str = "pos",
    order: Sequence[str] = ORDER,
    ts: str = "ts",
    bucket_s: int = DEFAULT_BUCKET_S,
) -> DataFrame:
    """1-based position of each row within its key in ``order``."""
    return running(df, by, {name: ("sum", F.lit(1))}, order=order, ts=ts, bucket_s=bucket_s)


def first_later(
    df: DataFrame,
    by: Sequence[str],
    a: Column,
    b: Column,
    how: str = "inner",
    order: Sequence[str] = ORDER,
    ts: str = "ts",
    bucket_s: int = DEFAULT_BUCKET_S,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Pair every A row with the earliest B row of the same key later than it.

    Other rows are skipped.  A row may be both A and B (then its B is the next one).
    Returns the ``by`` columns and every other column of ``df`` prefixed ``a_`` and ``b_``.
    ``how='left'`` keeps A rows with no later B (their ``b_`` columns are null).  ``extra``
    adds more running sums (name to column) computed over the same A-or-B rows, reported
    for both sides as ``a_<name>`` and ``b_<name>``.
    """
    by = list(by)
    is_a = F.coalesce(a, F.lit(False))
    is_b = F.coalesce(b, F.lit(False))
    rows = df.withColumn("_is_a", is_a).withColumn("_is_b", is_b).where(F.col("_is_a") | F.col("_is_b"))
    if extra:
        rows = running(rows, by, {name: ("sum", expr) for name, expr in extra.items()}, order=order, ts=ts, bucket_s=bucket_s)
    keep = [*[c for c in df.columns if c not in by], *(extra or {})]
    later = F.when(F.col("_is_b"), F.struct(*keep))
    rows = running(rows, by, {"_later": ("last", later)}, order=order, ts=ts, bucket_s=bucket_s, inclusive=False, backwards=True)
    rows = rows.where(F.col("_is_a") if how == "left" else F.col("_is_a") & F.col("_later").isNotNull())
    return rows.select(*by, *[F.col(c).alias(f"a_{c}") for c in keep], *[F.col(f"_later.{c}").alias(f"b_{c}") for c in keep])
