"""Token counts of documents without tokenising them.

A tokenizer that drops white space never makes a token across it, so the tokens of a text
are the tokens of its pre-tokens: the runs between white space.  Each distinct pre-token of
the corpus is tokenised once and only its number of pieces is kept.  The most frequent
pre-tokens are sent to every task; the rest of each document's pre-tokens find their pieces
by a join.  No token ids are kept anywhere.

Defined cases: null text counts as empty, with no tokens; rows that repeat an identifier are
one document and counted together; an empty table gives an empty result; other columns are
not read.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtower.llm.tables import materialise

TOKENIZER = "word_bpe_49k.json"
#: Pre-tokens that are sent to every task.
FREQUENT = 300_000
#: Distinct pre-tokens that a task counts before it passes them on.
HELD = 500_000
MAX_TOKENS = 2048


def pre_tokens(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(held: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], names=["pre_token", "n"])

    held: Counter = Counter()
    for batch in batches:
        for text in batch["text"].to_pylist():
            held.update(pre_tokens(text))
        if len(held) > HELD:
            yield rows(held)
            held = Counter()
    yield rows(held)


def pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Every distinct pre-token of ``docs`` with its frequency n and its number of pieces.

    ``tokenizer`` is the text of the tokenizer's file, so that executors need no copy of it.
    """
    distinct = docs.select("text").mapInArrow(_count, "pre_token binary, n long").groupBy("pre_token").agg(F.sum("n").alias("n"))
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        model = Tokenizer.from_str(sent.value)
        model.no_truncation()
        model.no_padding()
        for batch in batches:
            found = model.encode_batch_fast([t.decode() for t in batch["pre_token"].to_pylist()], add_special_tokens=False)
            yield pa.RecordBatch.from_arrays([batch["pre_token"], batch["n"], pa.array([len(e) for e in found], pa.int64())], names=["pre_token", "n", "pieces"])

    return distinct.mapInArrow(tokenise, "pre_token binary, n long, pieces long")


def token_counts(docs: DataFrame, tokenizer: str, frequent: int = FREQUENT) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every document."""
    docs = docs.select("doc_id", "text")
    known = materialise(pieces(docs, tokenizer), "pre-token-pieces")
    top = known.orderBy(F.desc("n"), "pre_token").limit(frequent).select("pre_token", "pieces").toArrow()
    sent = docs.sparkSession.sparkContext.broadcast(dict(zip(top["pre_token"].to_pylist(), top["pieces"].to_pylist(), strict=True)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value
        for batch in batches:
            sizes, totals, rare = [], [], []
            for text in batch["text"].to_pylist():
                found = pre_tokens(text)
                counted = list(map(table.get, found))
                rest = Counter(t for t, p in zip(found, counted, strict=True) if p is None) if None in counted else {}
                sizes.append(len((text or "").encode()))
                totals.append(sum(filter(None, counted)))
                rare.append([{"pre_token": t, "times": k} for t, k in rest.items()])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(totals, pa.int64()),
                                              pa.array(rare, pa.list_(pa.struct([("pre_token", pa.binary()), ("times", pa.int64())])))],
                                             names=["doc_id", "n_bytes", "n_tokens", "rare"])

    kind = dict(docs.dtypes)["doc_id"]
    counted = materialise(docs.mapInArrow(add, f"doc_id {kind}, n_bytes long, n_tokens long, rare array<struct<pre_token:binary,times:long>>"), "frequent-pieces")
    rest = counted.select("doc_id", F.explode("rare").alias("r")).select("doc_id", "r.*").join(known.select("pre_token", "pieces"), "pre_token")
    rest = rest.select("doc_id", F.lit(0).cast("long").alias("n_bytes"), (F.col("times") * F.col("pieces")).alias("n_tokens"))
    return counted.drop("rare").unionByName(rest).groupBy("doc_id").agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens"))


def document_token_counts(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every row of ``documents``, and whether they exceed a context of 2048."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        found = token_counts(spark.read.parquet(f"{tables}/documents.parquet"), file.read())
    return found.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
