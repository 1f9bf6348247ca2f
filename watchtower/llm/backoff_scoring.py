"""Language-model scores by stupid backoff, with words and word pairs counted over the whole corpus.

The score of a word after another is count(pair) / count(first word) if the pair occurs at
least twice in the corpus, else 0.4 times the word's own share of all words.  A document's
score is the mean logarithm of its words' scores.

Words are counted in a table partitioned by their hash, which grows with the vocabulary.
Only a bounded list of the most frequent words, with their exact counts, is sent to every
task.  Everything else is looked up where it is counted:

* a pair of listed words goes to the partition of the pair;
* a pair with one other word goes to the partition of that word, which meets all of the
  word's occurrences and so knows its count;
* a pair of two other words goes to the partitions of both.  The first word's adds the
  score if the pair is frequent enough, the second word's adds it if not.

Pairs of two of the very most frequent words are counted beforehand and sent to every task,
so that common pairs don't meet in one partition.  Only sums per document come back.

Words are told apart by 63-bit hashes.

Defined cases: null texts and texts without words have no score (null) and no words; the
first word of a text is scored on its own; rows that repeat an identifier are one document
and scored together; an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtower.llm.tables import materialise
from watchtower.llm.words import MIX, WordIds

BACKOFF = 0.4
LEAST = 2
#: Words whose counts are sent to every task.
LISTED = 1 << 18
#: Words whose pairs with each other are counted beforehand.
FREQUENT = 1024
#: Pairs that are counted in one partition.
PARTITION_PAIRS = 4_000_000
#: Documents whose pairs a task holds at a time.
BATCH_DOCS = 2000

_OTHER = np.uint64(1 << 63)
_HALF = np.uint64(32)
_LOW = np.uint64((1 << 32) - 1)
#: Marks the copy of a pair that went to the partition of its first word, where both words are unlisted.
_FIRST = np.uint64(1 << 63)


class _Codes(WordIds):
    """A listed word's place in the list, and any other word's hash with the highest bit set."""

    def __init__(self, listed: np.ndarray) -> None:
        self.order = np.argsort(listed)
        self.sorted = listed[self.order]

    def __missing__(self, word: bytes) -> int:
        value = super().__missing__(word) | 1 << 63
        at = int(self.sorted.searchsorted(np.uint64(value)))
        if at < len(self.sorted) and int(self.sorted[at]) == value:
            value = int(self.order[at])
        self[word] = value
        return value


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().split()


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in all texts: word (its hash) and n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordIds()
        for batch in batches:
            ids = [known.of(_words(t)) for t in batch["text"].to_pylist()]
            found, n = np.unique(np.concatenate([np.empty(0, np.uint64), *ids]) | _OTHER, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n, pa.int64())], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _most_frequent(counts: DataFrame, most: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of all words, and hashes and counts of at most ``most`` words, by falling count."""
    sizes = sorted(((r["n"], r["words"]) for r in counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).collect()), reverse=True)
    held, least = 0, sizes[0][0] + 1 if sizes else 1
    for n, words in sizes:
        held += words
        if held > most:
            break
        least = n
    rows = counts.where(F.col("n") >= least).toArrow()
    words, n = rows["word"].to_numpy().view(np.uint64), rows["n"].to_numpy()
    order = np.lexsort((words, -n))
    return sum(n * words for n, words in sizes), words[order], n[order]


def _between_frequent(codes: np.ndarray, frequent: int) -> np.ndarray:
    """For each pair of words, its number among pairs of frequent words, or -1."""
    at = np.where(codes < np.uint64(frequent), codes, np.uint64(frequent)).astype(np.int64)
    return np.where((at[:-1] < frequent) & (at[1:] < frequent), at[:-1] * frequent + at[1:], -1)


def _common_pairs(docs: DataFrame, listed, frequent: int) -> np.ndarray:
    """How often each pair of frequent words occurs in all texts."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, held = _Codes(listed.value), np.zeros(frequent * frequent, np.int64)
        for batch in batches:
            found = [_between_frequent(known.of(_words(t)), frequent) for t in batch["text"].to_pylist()]
            if found:
                found = np.concatenate(found)
                held += np.bincount(found[found >= 0], minlength=len(held))
        at = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(held[at])], names=["at", "n"])

    rows = docs.select("text").mapInArrow(add, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(frequent * frequent, np.int64)
    out[rows["at"].to_numpy()] = rows["n"].to_numpy()
    return out


def scores(docs: DataFrame, most_listed: int = LISTED, most_frequent: int = FREQUENT, partition_pairs: int = PARTITION_PAIRS) -> DataFrame:
    """doc_id, n_words, log_score (sum of natural logarithms) and mean_log_score of every document."""
    docs = docs.select("doc_id", "text")
    context = docs.sparkSession.sparkContext
    total, words, n = _most_frequent(materialise(word_counts(docs), "word-counts"), most_listed)
    size, frequent = len(words), min(most_frequent, len(words))
    listed = context.broadcast(words)
    common = _common_pairs(docs, listed, frequent)
    logs, log_total = np.log(n), float(np.log(max(1, total)))
    with np.errstate(divide="ignore"):
        after = np.where(common >= LEAST, np.log(common) - np.repeat(logs[:frequent], frequent), np.log(BACKOFF) + np.tile(logs[:frequent], frequent) - log_total)
    tables = context.broadcast((logs, after))
    partitions = total // partition_pairs + 1
    # In a packed pair, numbers below ``size`` are listed words, ``size`` is the start of a text, and higher ones count the row's other words.
    start = np.uint64(size)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, (logs, after) = _Codes(listed.value), tables.value
        for batch in (b.slice(at, BATCH_DOCS) for b in batches for at in range(0, b.num_rows, BATCH_DOCS)):
            docs_here = batch["doc_id"].to_numpy(zero_copy_only=False)
            base, sizes, first, second = [], [], [], []
            for text in batch["text"].to_pylist():
                codes = known.of(_words(text))
                sizes.append(len(codes))
                codes = np.concatenate([[start], codes])
                near = np.concatenate([[-1], _between_frequent(codes[1:], frequent)])[: len(codes) - 1]
                alone = len(codes) > 1 and codes[1] < start
                base.append(float(after[near[near >= 0]].sum() + (logs[int(codes[1])] - log_total if alone else 0)))
                sent = near < 0
                sent[:1] &= not alone
                first.append(codes[:-1][sent])
                second.append(codes[1:][sent])
            owner = np.repeat(np.arange(len(sizes)), [len(p) for p in first])
            u, v = np.concatenate(first), np.concatenate(second)
            both = np.flatnonzero((u >= _OTHER) & (v >= _OTHER))
            home_word = np.where(v >= _OTHER, v, np.where(u >= _OTHER, u, u << _HALF | v))
            home_word = np.concatenate([home_word, u[both]])
            owner, u, v = (np.concatenate([x, x[both]]) for x in (owner, u, v))
            copy = np.arange(len(u)) >= len(u) - len(both)
            part = ((home_word * MIX >> _HALF) % np.uint64(partitions)).astype(np.int64)
            order = np.lexsort((owner, part))
            cuts = np.searchsorted(part[order], np.arange(partitions + 1))
            home = int(docs_here[0])
            yield _row(home % partitions, home, docs_here, np.array(base), np.array(sizes), [], [], [])
            for p in np.flatnonzero(np.diff(cuts)):
                mine = order[cuts[p] : cuts[p + 1]]
                here, times = np.unique(owner[mine], return_counts=True)
                ends = np.concatenate([u[mine], v[mine]])
                others, at = np.unique(ends[ends >= _OTHER], return_inverse=True)
                ends[ends >= _OTHER] = at.astype(np.uint64) + start + np.uint64(1)
                pairs = ends[: len(mine)] << _HALF | ends[len(mine) :] | np.where(copy[mine], _FIRST, np.uint64(0))
                yield _row(int(p), home, docs_here[here], np.zeros(len(here)), np.zeros(len(here), np.int64), pairs.view(np.int64), times, others.view(np.int64))

    kind = "doc_id array<long>, base array<double>, words array<long>, pairs array<long>, times array<int>, others array<long>"
    dealt = docs.withColumn("doc_id", F.col("doc_id").cast("long")).where("doc_id IS NOT NULL").mapInArrow(deal, f"part long, home long, {kind}")

    def look_up(rows: pa.Table) -> pa.Table:
        logs, _ = tables.value
        flat = {c: rows[c].combine_chunks().flatten().to_numpy() for c in ("doc_id", "base", "pairs", "others")}
        lengths = {c: rows[c].combine_chunks().value_lengths().to_numpy() for c in ("pairs", "others")}
        packed = flat["pairs"].view(np.uint64)
        names, number = np.unique(flat["others"], return_inverse=True)
        before = np.repeat(np.cumsum(lengths["others"]) - lengths["others"], lengths["pairs"])

        def numbered(ends: np.ndarray) -> np.ndarray:
            """Numbers of other words that hold in the whole partition, not only in their row."""
            out, other = ends.astype(np.int64), ends > start
            out[other] = number[out[other] - size - 1 + before[other]] + size + 1
            return out

        copy = packed & _FIRST
        u, v = numbered((packed ^ copy) >> _HALF), numbered(packed & _LOW)
        times = np.bincount(v[copy == 0], minlength=size + 1 + len(names))[size + 1 :]
        # Words that are only here for their neighbour have no count here, and none is used.
        logs = np.concatenate([logs, [0.0], np.log(np.maximum(times, 1))])
        keys, which, count = np.unique(u.astype(np.uint64) << _HALF | v.astype(np.uint64) | copy, return_inverse=True, return_counts=True)
        copy, u, v = keys >= _FIRST, (keys >> _HALF & _LOW >> np.uint64(1)).astype(np.int64), (keys & _LOW).astype(np.int64)
        known, both = (count >= LEAST) & (u != size), (u > size) & (v > size)
        value = np.where(known, np.log(count) - logs[u], np.where(u == size, 0.0, np.log(BACKOFF)) + logs[v] - log_total)
        value = np.where(both & (known != copy), 0.0, value)[which]
        # Rows without pairs only carry the sums of their documents.
        times = np.concatenate([np.zeros(0, np.int64), *(t.values.to_numpy() if len(t) else np.zeros(len(d), np.int64) for t, d in zip(rows["times"], rows["doc_id"], strict=True))])
        ends = np.concatenate([[0], np.cumsum(times)])
        sums = np.concatenate([[0.0], np.cumsum(value)])
        score = pa.ListArray.from_arrays(rows["doc_id"].combine_chunks().offsets, pa.array(flat["base"] + sums[ends[1:]] - sums[ends[:-1]]))
        return pa.table({"home": rows["home"], "doc_id": rows["doc_id"], "log_score": score, "n_words": rows["words"]})

    def add_up(rows: pa.Table) -> pa.Table:
        flat = pa.table({c: rows[c].combine_chunks().flatten() for c in ("doc_id", "log_score", "n_words")})
        return flat.group_by("doc_id").aggregate([("log_score", "sum"), ("n_words", "sum")]).rename_columns(["doc_id", "log_score", "n_words"])

    # Sums return packed, a row for each batch of documents and partition.
    found = dealt.groupBy("part").applyInArrow(look_up, "home long, doc_id array<long>, log_score array<double>, n_words array<long>")
    found = found.groupBy("home").applyInArrow(add_up, "doc_id long, log_score double, n_words long")
    found = found.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score"))
    return found.select("doc_id", "n_words", F.when(F.col("n_words") > 0, F.col("log_score")).alias("log_score"),
                        F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")).alias("mean_log_score"))


def _row(part: int, home: int, *columns: np.ndarray | list) -> pa.RecordBatch:
    names = ["doc_id", "base", "words", "pairs", "times", "others"]
    kinds = [pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([home]), *(pa.array([c], pa.list_(k)) for c, k in zip(columns, kinds, strict=True))],
                                      names=["part", "home", *names])


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The backoff score of every row of ``documents`` under the counts of the whole table."""
    return scores(spark.read.parquet(f"{tables}/documents.parquet"))
