"""Exact deduplication with keyed streaming state.

Every document is reduced to a fingerprint: the SHA-256 of its text without white space,
its identifier, its length and the file that holds it.  Fingerprints arrive as a stream.
The state, kept on disk by RocksDB and never expired, holds per digest how many documents
had it and which one stays.  A digest seen before is only a hit: the full texts of hits
are then compared, and texts that differ under one digest are told apart.

Later runs can continue from the same state folder with more fingerprints.

Defined cases: null text counts as empty text; empty texts are copies of each other; of
equal texts the longest original stays, then the smallest identifier (a null identifier
comes last); rows that repeat both identifier and text are one document and stay or go
together; an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtower.llm.tables import materialise, small_side
from watchtower.session import scratch_path

#: State on disk, without space set aside for files that stay small.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = (" ", "\t", "\n", "\x0b", "\f", "\r")


def without_white_space(text: Column) -> Column:
    out = F.coalesce(text, F.lit(""))
    for mark in WHITE_SPACE:
        out = F.replace(out, F.lit(mark), F.lit(""))
    return out


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def fingerprints(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One narrow row per document: digest, doc_id, n_points and the file it was read from."""
    return docs.select(
        digest(without_white_space(F.col("text"))).alias("digest"),
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).alias("n_points"),
        F.input_file_name().alias("located_in"),
    )


def _first_of_group() -> Column:
    """The row that stays: most code points, then the smallest identifier."""
    return F.min(F.struct((-F.col("n_points")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"),
                          F.col("doc_id"), F.col("located_in")))


def update_state(arrivals: DataFrame, state: str, changes: str) -> None:
    """Run the stream of fingerprints ``arrivals`` to its end and write the digests whose state changed.

    ``state`` is the checkpoint folder; a later call with the same folder continues from it.
    """
    spark = arrivals.sparkSession
    groups = arrivals.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), _first_of_group().alias("first"))

    def write(batch: DataFrame, number: int) -> None:
        batch.select("digest", "group_size", F.col("first.doc_id").alias("keep_id"), F.col("first.located_in").alias("located_in")) \
            .write.mode("overwrite").parquet(f"{changes}/batch={number}")

    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        run = (groups.writeStream.outputMode("update").foreachBatch(write)
               .option("checkpointLocation", state).trigger(availableNow=True).start())
        run.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def current_groups(spark: SparkSession, changes: str) -> DataFrame:
    """The latest state of every digest: group_size, keep_id and the file that holds the kept text."""
    schema = "digest string, group_size long, keep_id long, located_in string, batch int"
    latest = F.max_by(F.struct("group_size", "keep_id", "located_in"), "batch").alias("now")
    return spark.read.schema(schema).parquet(changes).groupBy("digest").agg(latest).select("digest", "now.*")


def duplicate_groups(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Per row of ``docs``: doc_id, keep_id, group_size, kept, digest and the file of the kept text."""
    spark = docs.sparkSession
    arrived = scratch_path(spark, "fingerprints")
    prints = fingerprints(docs, digest).withColumn("doc_id", F.col("doc_id").cast("long"))
    prints.write.parquet(arrived)
    stored = spark.read.schema(prints.schema).parquet(arrived)
    changes = scratch_path(spark, "digest-groups")
    update_state(spark.readStream.schema(prints.schema).parquet(arrived), scratch_path(spark, "digest-state"), changes)
    groups = materialise(current_groups(spark, changes), "digest-table") if not stored.isEmpty() else \
        spark.createDataFrame([], "digest string, group_size long, keep_id long, located_in string")

    members = stored.select("digest", "doc_id").join(groups, "digest")
    differing = _differing_texts(docs, groups, digest)
    if not differing.isEmpty():
        members = _split_by_text(members, differing)
    return members.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                          "digest", "located_in")


def _differing_texts(docs: DataFrame, groups: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Documents whose full text differs from the kept text of their digest (none, unless digests collide)."""
    repeated = small_side(groups.where("group_size > 1").select("digest", "keep_id"), "repeated-digests")
    content = without_white_space(F.col("text"))
    hits = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.length(F.coalesce("text", F.lit(""))).alias("n_points"),
                       content.alias("content"), digest(content).alias("digest"))
    hits = materialise(hits.join(repeated, "digest"), "digest-hits")
    kept = hits.where(F.col("doc_id").eqNullSafe(F.col("keep_id"))).groupBy("digest").agg(F.max("content").alias("kept_content"))
    return materialise(hits.join(kept, "digest").where("content != kept_content").drop("kept_content", "keep_id"), "digest-clashes")


def _split_by_text(members: DataFrame, differing: DataFrame) -> DataFrame:
    """Give documents whose text differs from the kept one groups of their own, by their full text."""
    others = differing.withColumn("located_in", F.lit(None).cast("string"))
    own = others.groupBy("digest", "content").agg(F.count(F.lit(1)).alias("group_size"), _first_of_group().alias("first"))
    moved = differing.select("digest", "content", "doc_id").join(own, ["digest", "content"]).select(
        "digest", "doc_id", "group_size", F.col("first.doc_id").alias("keep_id"), F.col("first.located_in").alias("located_in"))
    fewer = differing.groupBy("digest").agg(F.count(F.lit(1)).alias("left"))
    same = members.join(differing.select("digest", "doc_id"), ["digest", "doc_id"], "left_anti").join(fewer, "digest", "left")
    same = same.withColumn("group_size", F.col("group_size") - F.coalesce("left", F.lit(0))).drop("left")
    return same.unionByName(moved)


def duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Which document stays of every group of equal texts in the ``documents`` table."""
    groups = duplicate_groups(spark.read.parquet(f"{tables}/documents.parquet"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"),
                         F.col("located_in").alias("kept_text_file"))


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    groups = duplicate_groups(docs)
    dropped = small_side(groups.where(~F.col("kept")).select(F.col("doc_id").alias("dropped")), "dropped-copies")
    return docs.join(dropped, docs["doc_id"] == dropped["dropped"], "left_anti")
