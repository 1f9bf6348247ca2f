"""Near-duplicate documents by a grouped prefix join on word shingles.

Two documents link when their sets of five-word shingles have a Jaccard similarity of at
least 0.8.  The join is exact and runs in these steps:

1. One pass over the texts gives each document the size and hash of its set, and the part
   of the set that a partner must share: its lowest shingles by hash.  Documents of equal
   sets become one.
2. Shingles are counted.  Of its lowest shingles each document keeps the rarest ones as its
   prefix, so passages that many documents quote seldom bring two documents together.
   Shingles that only one document has are never joined.
3. Documents with the same prefix and size collapse into one group.  Groups that share a
   prefix shingle and differ little in size are candidates; groups gathered around the same
   lead document form a cluster.
4. Groups are expanded.  Clusters are verified in blocks of bounded size, other candidates
   pair by pair, in both cases on the whole sets.
5. Links are joined into components by alternating large-star and small-star steps.

Copies are never expanded into pairs, and a block returns no more links than it has
documents.  Sets are compared by 32-bit hashes, which can add a shingle to an overlap about
once in four billion pairs of shingles.

Defined cases: null texts and texts without words are linked with nothing; a text of fewer
than five words is one shingle; equal texts always link; rows of one identifier share a
component when their texts do; an empty table gives an empty result; other columns are not
read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtower.llm.tables import materialise, small_side
from watchtower.llm.words import WordIds, runs

SHINGLE_WORDS = 5
#: Shingles that a task compares at once.
BLOCK_SHINGLES = 200_000
#: Pairs of groups that one shingle may make between two clusters before the clusters are verified as one.
MOST_PAIRS = 64

_SKETCH = "doc_id long, n int, set_hash long, low array<long>"


def shingles(text: str | None, ids: WordIds, length: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text; words are split at ASCII white space, A-Z lower-cased."""
    words = ids.of((text or "").encode().lower().split())
    if not len(words):
        return np.empty(0, np.int64)
    return np.unique(runs(words, min(length, len(words))).view(np.int64))


def least_shared(n: int) -> int:
    """Shingles that a set of ``n`` must share with any partner: four fifths, rounded up."""
    return (4 * n + 4) // 5


def _spare(n: int) -> int:
    """Shingles beyond the shortest possible prefix, which let a document leave out its most frequent ones."""
    return n // 20


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids = WordIds()
    for batch in batches:
        low, sizes, hashes = [], [], []
        for text in batch["text"].to_pylist():
            tokens = shingles(text, ids)
            n = len(tokens)
            sizes.append(n)
            hashes.append(np.uint64(xxhash.xxh3_64_intdigest(tokens.tobytes())).astype(np.int64) if n else None)
            low.append(tokens[: n - least_shared(n) + 1 + _spare(n)] if n else tokens)
        ends = np.cumsum([0, *map(len, low)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int64), *low]))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int32()), pa.array(hashes, pa.int64()), lists],
                                         names=["doc_id", "n", "set_hash", "low"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids = WordIds()
    for batch in batches:
        sets = [np.unique(shingles(t, ids).astype(np.int32)) for t in batch["text"].to_pylist()]
        ends = np.cumsum([0, *map(len, sets)], dtype=np.int32)
        yield pa.RecordBatch.from_arrays([batch["node"], batch["n"], pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *sets]))],
                                         names=["node", "n", "tokens"])


def _similar(shared: Column, n: Column, m: Column) -> Column:
    return 100 * shared >= 80 * (n + m - shared)


def prefixes(sketch: DataFrame) -> DataFrame:
    """The prefix of every distinct set that shares a shingle with another document: set_hash, n, prefix."""
    tokens = sketch.select("set_hash", "n", F.explode("low").alias("token"))
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("documents")).where("documents > 1")
    shared = tokens.join(counts, "token").groupBy("set_hash", "n").agg(F.array_sort(F.collect_set(F.struct("documents", "token"))).alias("shared"))
    # The rarest come first; as many are left out as every possible partner has to spare.
    spare = F.floor(F.floor((4 * F.col("n") + 4) / 5) / 20)
    kept = F.slice("shared", F.lit(1), F.greatest(F.size("shared") - spare, F.lit(0)).cast("int"))
    return shared.select("set_hash", "n", F.transform(kept, lambda s: s["token"]).alias("prefix")).where(F.size("prefix") > 0)


def _main_leads(posts: DataFrame) -> DataFrame:
    """Per shingle the lead of most of its groups (main), how many it leads (most) and the number of leads."""
    return posts.groupBy("token", "lead").agg(F.count(F.lit(1)).alias("k")).groupBy("token").agg(
        F.max_by("lead", F.struct("k", "lead")).alias("main"), F.max("k").alias("most"), F.count(F.lit(1)).alias("leads"))


def _merged(posts: DataFrame) -> DataFrame:
    """Clusters to merge, as lead and into: those that share a shingle which would make over ``MOST_PAIRS`` pairs."""
    led = posts.groupBy("token", "lead").agg(F.count(F.lit(1)).alias("k"))
    dense = led.join(_main_leads(posts), "token").where((F.col("lead") != F.col("main")) & (F.col("k") * F.col("most") > MOST_PAIRS))
    return components(dense.select(F.col("lead").alias("a"), F.col("main").alias("b"))).select(F.col("node").alias("lead"), F.col("component").alias("into"))


def _clusters(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lead group of each group, and the candidate pairs of groups with different leads."""
    posts = groups.select("group", "n", F.explode("prefix").alias("token"))
    first = posts.groupBy("token").agg(F.min("group").alias("first"), F.count(F.lit(1)).alias("k")).where("k > 1")
    # The group that leads most of a group's shingles, so one common line doesn't draw it out of its cluster.
    led = posts.join(first, "token").groupBy("group", "first").agg(F.count(F.lit(1)).alias("k"))
    leads = led.groupBy("group").agg(F.max_by("first", F.struct("k", "first")).alias("lead"))
    leads = materialise(leads, "cluster-leads")
    posts = materialise(posts.join(first.select("token"), "token"), "cluster-prefixes")
    merged = _merged(posts.join(leads, "group"))
    leads = leads.join(merged, "lead", "left").select("group", F.coalesce("into", "lead").alias("lead"))
    leads = materialise(leads, "cluster-leads")
    posts = materialise(posts.join(leads, "group"), "cluster-prefixes")
    # One side leaves out the cluster that holds most of a shingle's groups, so a large cluster isn't paired with itself.
    main = _main_leads(posts).where("leads > 1")
    left = posts.join(main, "token").where("lead != main").select("token", "main", F.col("group").alias("a"), F.col("n").alias("an"), F.col("lead").alias("al"))
    right = posts.select("token", F.col("group").alias("b"), F.col("n").alias("bn"), F.col("lead").alias("bl"))
    near_size = (F.col("an") * 5 >= F.col("bn") * 4) & (F.col("bn") * 5 >= F.col("an") * 4)
    pairs = left.join(right, "token").where((F.col("al") != F.col("bl")) & ((F.col("bl") == F.col("main")) | (F.col("a") < F.col("b"))) & near_size)
    return leads, pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _blocks(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Cells to verify: every two blocks of a cluster meet in one cell; small clusters share a cell."""
    sizes = members.groupBy("lead").agg(F.sum("n").alias("shingles"), F.count(F.lit(1)).alias("k")).where("k > 1")
    sizes = sizes.withColumn("blocks", F.ceil(F.col("shingles") / BLOCK_SHINGLES))
    small = sizes.where("blocks = 1").agg(F.coalesce(F.sum("shingles"), F.lit(0)).alias("s")).first()["s"]
    shelves = int(small // BLOCK_SHINGLES) + 1
    placed = members.join(sizes, "lead").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    alone = F.col("blocks") == 1
    cell = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: F.struct(
        F.when(~alone, F.col("lead")).alias("lead"),
        F.when(alone, F.pmod(F.xxhash64("lead"), F.lit(shelves))).otherwise(F.least(k, "block")).alias("i"),
        F.when(alone, F.pmod(F.xxhash64("lead"), F.lit(shelves))).otherwise(F.greatest(k, "block")).alias("j")))
    return placed.select("node", "block", "blocks", F.explode(cell).alias("cell")).select("node", "cell.*", F.when(alone, F.col("cell.i")).otherwise(F.col("block")).alias("block")) \
        .join(sets, "node")


def _links_of_cell(cell: pa.Table) -> pa.Table:
    """Links within a cell, as few as keep its linked documents together."""
    i, j = cell["i"][0].as_py(), cell["j"][0].as_py()
    nodes, n, block = (cell[c].to_numpy() for c in ("node", "n", "block"))
    flat = cell["tokens"].combine_chunks()
    ends = np.concatenate([[0], np.cumsum(flat.value_lengths().to_numpy())])
    values = flat.flatten().to_numpy()
    left = np.flatnonzero(block == i)
    owner = np.repeat(np.arange(len(left)), (ends[1:] - ends[:-1])[left])
    tokens = np.concatenate([np.empty(0, np.int32), *(values[ends[x] : ends[x + 1]] for x in left)])
    order = np.argsort(tokens, kind="stable")
    owner, (known, first, count) = owner[order], np.unique(tokens[order], return_index=True, return_counts=True)
    root = list(range(len(nodes)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    out = []
    for at, y in enumerate(np.flatnonzero(block == j) if len(known) else ()):
        mine = values[ends[y] : ends[y + 1]]
        k = np.minimum(np.searchsorted(known, mine), len(known) - 1)
        k = k[known[k] == mine]
        many, start = count[k], first[k]
        where = np.arange(many.sum()) + np.repeat(start - np.cumsum(many) + many, many)
        shared = np.bincount(owner[where], minlength=len(left))
        if i == j:
            shared = shared[:at]
        other = n[left[: len(shared)]].astype(np.int64)
        for x in left[np.flatnonzero((shared > 0) & (100 * shared >= 80 * (other + int(n[y]) - shared)))]:
            a, b = find(x), find(y)
            if a != b:
                root[max(a, b)] = min(a, b)
                out.append((nodes[x], nodes[y]))
    a, b = np.array(out, np.int64).reshape(-1, 2).T
    return pa.table({"a": pa.array(a), "b": pa.array(b)})


def links(docs: DataFrame, sketch: DataFrame, classes: DataFrame) -> DataFrame:
    """Links (a, b) between the first documents of distinct sets; every linked pair is joined by some path."""
    found = materialise(prefixes(sketch).join(classes, ["set_hash", "n"]).select("node", "n", "prefix"), "shingle-prefixes")
    groups = found.groupBy("n", "prefix").agg(F.min("node").alias("group"))
    member = materialise(found.join(groups, ["n", "prefix"]).select("node", "n", "group"), "prefix-groups")
    leads, pairs = _clusters(groups)
    wanted = small_side(found.select("node", "n"), "candidates")
    texts = docs.select(F.col("doc_id").alias("node"), "text").join(wanted, "node").dropDuplicates(["node"])
    sets = materialise(texts.select("node", "n", "text").mapInArrow(_sets, "node long, n int, tokens array<int>"), "shingle-sets")

    members = member.join(leads, "group", "left").select("node", "n", F.coalesce("lead", "group").alias("lead"))
    cells = _blocks(materialise(members, "clusters"), sets)
    inside = cells.groupBy("lead", "i", "j").applyInArrow(_links_of_cell, "a long, b long")

    side = lambda x: member.select(F.col("node").alias(f"{x}_node"), F.col("group").alias(x))
    across = pairs.join(side("a"), "a").join(side("b"), "b").select(F.col("a_node").alias("a"), F.col("b_node").alias("b"))
    side = lambda x: sets.select(F.col("node").alias(x), F.col("n").alias(f"{x}n"), F.col("tokens").alias(f"{x}t"))
    across = across.join(side("a"), "a").join(side("b"), "b")
    across = across.where(_similar(F.size(F.array_intersect("at", "bt")), F.col("an"), F.col("bn"))).select("a", "b")
    return inside.unionByName(across)


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: node, component."""
    edges = materialise(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
                                                                  F.struct("a", F.col("m").alias("b")))).alias("e")).select("e.*")
        edges = materialise(small.where("a != b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles and component_id, the smallest doc_id it is linked with."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketch = materialise(docs.mapInArrow(_sketches, _SKETCH), "shingle-sketches")
    classes = sketch.where("n > 0").groupBy("set_hash", "n").agg(F.min("doc_id").alias("node"))
    classes = materialise(classes, "shingle-classes")
    found = components(links(docs, sketch, classes))
    ends = classes.join(found, "node", "left").select("set_hash", "n", F.coalesce("component", "node").alias("component"))
    whole = sketch.select("doc_id", "n", "set_hash").join(ends, ["set_hash", "n"], "left")
    return whole.select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate component of every row of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that are near-duplicates of one with a smaller identifier."""
    copies = near_duplicates(docs).where("doc_id != component_id").select(F.col("doc_id").alias("dropped"))
    copies = small_side(copies, "dropped-near-copies")
    return docs.join(copies, docs["doc_id"] == copies["dropped"], "left_anti")
