"""Document quality by Bradley-Terry ranking.

A label only says that one document is good and another is not, so the model learns from
pairs: the probability that document a is preferred to document b is the logistic function
of the difference of their scores.  The scores are linear in features of the text: the
share of each ASCII character, of other bytes and of byte classes following one another,
word and line lengths, and how much of the text repeats.

The cut between good and poor is a quantile of the scores of the labelled documents: the
share of them labelled poor.  The reported score is the logistic function of the distance
to the cut, so 0.5 is the cut.

The model is fitted on at most ``MAX_LABELLED`` documents, drawn by a hash of their
identifiers; every document is scored.

Defined cases: null text counts as empty, and empty texts get a score like any other; a
document labelled twice counts twice; with labels of one kind only, or none, every document
is accepted; other columns are passed through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtower.llm.tables import besides_text, unpacked

MAX_LABELLED = 20_000
PAIRS = 60_000
STEPS = 400
RIDGE = 1e-3

_CLASSES = np.array([0 if b in b" \t\r\x0b\f" else 1 if b == 10 else 2 if b >= 0x80 or 97 <= b < 123 else 3 if 65 <= b < 91 else 4 if 48 <= b < 58 else 5
                     for b in range(256)], np.int64)
_N = 6


def features(text: str | None) -> np.ndarray:
    """Numbers that describe how a text is written, whatever its length."""
    raw = np.frombuffer((text or "").encode(), np.uint8)
    n = max(1, len(raw))
    chars = np.bincount(np.minimum(raw, 128), minlength=129) / n
    kinds = _CLASSES[raw]
    steps = np.bincount(kinds[:-1] * _N + kinds[1:], minlength=_N * _N) / n
    words, lines = (text or "").split(), (text or "").split("\n")
    repeated = [1 - len(set(x)) / max(1, len(x)) for x in (words, lines)]
    lengths = [np.log1p(len(raw)), np.log1p(len(words)), len(raw) / (len(words) + 1) / 10, np.log1p(len(raw) / len(lines))]
    return np.concatenate([np.sqrt(chars), np.sqrt(steps), repeated, lengths, [float(len(raw) == 0)]])


class Ranking:
    """A linear score fitted to preferences, and the cut between good and poor."""

    def __init__(self, x: np.ndarray, good: np.ndarray, seed: int = 1) -> None:
        self.mean, self.spread = (x.mean(0), x.std(0) + 1e-3) if len(x) else (0.0, 1.0)
        self.weights = np.zeros(len(features("")))
        self.cut, self.scale = -1.0, 1.0
        if good.any() and not good.all():
            z = (x - self.mean) / self.spread
            draw = np.random.default_rng(seed)
            better, worse = np.flatnonzero(good), np.flatnonzero(~good)
            self._fit(z[draw.choice(better, PAIRS)] - z[draw.choice(worse, PAIRS)])
            scores = z @ self.weights
            self.cut = float(np.quantile(scores, (~good).mean()))
            self.scale = float(scores.std()) or 1.0

    def _fit(self, better_by: np.ndarray, rate: float = 0.05) -> None:
        """Logistic loss on feature differences, by gradient steps with running moments."""
        first, second = np.zeros_like(self.weights), np.zeros_like(self.weights)
        for step in range(1, STEPS + 1):
            part = better_by[(step * 4096) % PAIRS :][:4096]
            doubt = 1 / (1 + np.exp(np.clip(part @ self.weights, -30, 30)))
            slope = RIDGE * self.weights - doubt @ part / len(part)
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            self.weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)

    def score(self, text: str | None) -> float:
        away = ((features(text) - self.mean) / self.spread @ self.weights - self.cut) / self.scale
        return float(1 / (1 + np.exp(-np.clip(3 * away, -30, 30))))


def fit(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> Ranking:
    """The ranking learnt from ``labels`` (doc_id, quality), on at most ``most`` of them."""
    labels = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select(F.col("doc_id").alias("of"), "quality")
    chosen = F.broadcast(labels.orderBy(F.xxhash64("of"), "quality").limit(most))
    texts = docs.join(chosen, docs["doc_id"] == chosen["of"]).select("text", "quality")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t).tolist() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float32())), batch["quality"].cast(pa.int32())], names=["x", "quality"])

    rows = texts.mapInArrow(describe, "x array<float>, quality int").toArrow()
    x = rows["x"].combine_chunks().flatten().to_numpy().astype(float)
    return Ranking(x.reshape(len(rows), len(features(""))), rows["quality"].to_numpy() == 1)


def scored(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """``docs`` with the column score, from 0 to 1; 0.5 is the cut."""
    columns = [c for c in docs.columns if c != "score"]
    rows = docs.select(besides_text(columns), "text", F.lit(0.0).alias("score"))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([ranking.score(t) for t in batch["text"].to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["row"], batch["text"], scores], names=["row", "text", "score"])

    return rows.mapInArrow(rate, rows.schema).select(*unpacked(columns), "score")


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learnt from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The quality score of every row of ``documents``, learnt from ``labels`` outside the held-out third."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    found = scored(docs, fit(docs, labels.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` at or above the cut, with all their columns."""
    return scored(docs, fit(docs, labels)).where("score >= 0.5").select(*docs.columns)
