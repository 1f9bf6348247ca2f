"""Mixing sources to target weights by Pfair scheduling.

Each source is cut into blocks of documents.  Block j of a source with weight w (its share of
all weights) may start at slot floor((j - 1) / w) and must be placed by slot ceil(j / w); in
every slot the released block with the earliest deadline goes next.  At any time each source
has then had its weighted share of the slots, to less than one block.

The schedule never repeats, so no rounding adds up from period to period: weights are whole
units of 2^-30 of their sum, which is off by less than a block for a billion slots.  They are
a table with a row per source.  One task plans the slots of all blocks, and each slot takes
time in proportion to the number of sources; documents find their slot by a join.

Nothing is dropped.  Once a source runs out, its slots stay empty and the others go on:
``on_target`` marks the slots before that point.

Defined cases: rows whose source has no weight of its own, null included, share the rest
weight; a source without documents takes no slots; repeated rows are placed one after the
other; an empty table gives an empty result; other columns are passed
through, but for columns of the names it adds, which it replaces.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from watchtower.llm.tables import materialise, small_side

BLOCK_DOCS = 64
#: Documents that one task numbers together.
BUCKET_DOCS = 1000
#: Slots that the scheduler plans before it adds them to the others.
BATCH_SLOTS = 500
#: Whole units that the weights add up to.
UNITS = 1 << 30


_EDF = """
flatten(aggregate(sequence(0, steps div {batch}),
  named_struct('slot', 0L, 'done', transform(pools, x -> 0L), 'full', true, 'out', cast(array() as array<array<{kind}>>)),
  (s, k) -> transform(array(aggregate(sequence(1, {batch}),
    named_struct('slot', s.slot, 'done', s.done, 'full', s.full, 'out', cast(array() as array<{kind}>)),
    (t, j) -> transform(array(array_min(transform(pools, (x, i) -> if(t.done[i] <= x.blocks,
        named_struct('slot', greatest(t.slot, t.done[i] * total div x.units), 'deadline', ((t.done[i] + 1) * total + x.units - 1) div x.units,
                     'i', i, 'pool', x.pool, 'block', t.done[i], 'full', t.full and (t.done[i] + 1) * {block_docs} <= x.n), null)))),
      b -> if(b is null, t, named_struct('slot', b.slot + 1, 'done', transform(t.done, (d, i) -> if(i = b.i, d + 1, d)), 'full', b.full,
                                         'out', array_append(t.out, named_struct('pool', b.pool, 'block', b.block, 'slot', b.slot, 'on_target', b.full)))))[0])),
    r -> named_struct('slot', r.slot, 'done', r.done, 'full', r.full, 'out', array_append(s.out, r.out)))[0],
  s -> s.out))
"""


def schedule(pools: DataFrame, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """The slot of every block: pool, block (from zero), slot, on_target.

    ``pools`` has the columns pool, n (documents) and weight.  The block after a pool's last
    one is planned too: its slot is the first to stay empty.
    """
    held = pools.agg(F.array_sort(F.collect_list(F.struct("pool", "n", "weight"))).alias("pools"), F.sum("weight").alias("all")).where(F.size("pools") > 0)
    units = F.transform("pools", lambda x: F.struct(x["pool"].alias("pool"), x["n"].alias("n"), F.ceil(x["n"] / block_docs).alias("blocks"),
                                                    F.greatest(F.lit(1), F.round(x["weight"] / F.col("all") * UNITS)).cast("long").alias("units")))
    held = held.select(units.alias("pools"))
    held = held.select("pools", F.expr("aggregate(pools, 0L, (s, x) -> s + x.units)").alias("total"), F.expr("aggregate(pools, 0L, (s, x) -> s + x.blocks + 1)").alias("steps"))
    kind = "struct<pool:bigint,block:bigint,slot:bigint,on_target:boolean>"
    return held.select(F.inline(F.expr(_EDF.format(batch=BATCH_SLOTS, kind=kind, block_docs=block_docs))))


def square_root_weights(docs: DataFrame) -> DataFrame:
    """A row per source, null included: source and weight, the square root of its number of documents."""
    return docs.groupBy("source").agg(F.sqrt(F.count(F.lit(1))).alias("weight"))


def interleave(docs: DataFrame, weights: DataFrame | Mapping[str | None, float], block_docs: int = BLOCK_DOCS) -> DataFrame:
    """Add mix_slot, mix_position (the order of the mix) and on_target to every row of ``docs``.

    ``weights`` maps sources to target weights above zero, or is a table of source and weight;
    the source None is the weight of all other rows.
    """
    if isinstance(weights, Mapping):
        weights = docs.sparkSession.createDataFrame([(k, float(w)) for k, w in weights.items()], "source string, weight double")
    weights = materialise(weights.select("source", F.col("weight").cast("double").alias("weight")), "mix-weights")
    least, rest, bad = weights.agg(F.min("weight"), F.max(F.when(F.col("source").isNull(), F.col("weight"))),
                                   F.count_if(~F.coalesce((F.col("weight") > 0) & (F.col("weight") < float("inf")), F.lit(False)))).first()
    if bad:
        raise ValueError("weights must be above zero")
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    own = F.when(F.col("weight").isNull(), F.lit(-1)).otherwise(F.monotonically_increasing_id())
    sources = materialise(counts.join(weights.where("source IS NOT NULL"), "source", "left").withColumn("pool", own), "mix-sources")
    pools = sources.groupBy("pool").agg(F.sum("n").alias("n"), F.coalesce(F.max("weight"), F.lit(rest or least or 1.0)).alias("weight"))
    places = sources.select(F.col("source").alias("of"), "pool").join(pools.select("pool", F.ceil(F.col("n") / BUCKET_DOCS).alias("buckets")), "pool")

    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("source").alias("from"), F.xxhash64(F.lit("mix"), "doc_id").alias("draw"), F.col("doc_id").alias("id"))
    rows = rows.join(small_side(places, "mix-places"), F.col("from").eqNullSafe(F.col("of"))).withColumn("bucket", F.pmod("draw", "buckets")).drop("from", "of", "buckets")
    ahead = Window.partitionBy("pool").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    filled = rows.groupBy("pool", "bucket").agg(F.count(F.lit(1)).alias("n"))
    filled = filled.withColumn("before", F.coalesce(F.sum("n").over(ahead), F.lit(0)))
    first, last = F.floor(F.col("before") / block_docs), F.floor((F.col("before") + F.col("n") - 1) / block_docs)
    slots = filled.withColumn("block", F.explode(F.sequence(first, last))).join(schedule(pools, block_docs), ["pool", "block"])
    slots = slots.groupBy("pool", "bucket", "before").agg(F.array_sort(F.collect_list(F.struct("block", "slot", "on_target"))).alias("slots"))

    inside = F.row_number().over(Window.partitionBy("pool", "bucket").orderBy("draw", "id")) - 1
    placed = rows.withColumn("inside", inside).join(slots, ["pool", "bucket"]).withColumn("nth", F.col("before") + F.col("inside"))
    placed = placed.withColumn("at", F.get("slots", (F.floor(F.col("nth") / block_docs) - first).cast("int")))
    added = {"mix_slot": F.col("at.slot"), "mix_position": F.col("at.slot") * block_docs + F.col("nth") % block_docs, "on_target": F.col("at.on_target")}
    return placed.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in added],
                         *[v.alias(k) for k, v in added.items()])


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The order in which the ``documents`` table is read when sources count by the square root of their size."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "source")
    return interleave(docs, square_root_weights(docs))
