"""Languages of a text, told apart by a mixture model.

Each language is a distribution over letter trigrams, learnt from labelled documents.  A
text is taken as a mixture of languages: expectation-maximisation estimates the share of
each.  Languages are added one at a time, as long as the gain in log-likelihood is above a
penalty that grows with the logarithm of the text's length.  All languages found are kept
with their shares.  The predicted language is the one with the largest share, and the score
is that share, lowered where the text is too short to tell the languages apart.

The distributions are learnt from about ``MAX_DOCUMENTS`` documents per language, drawn by a
hash of their identifiers; every text is predicted as a whole.

Defined cases: null texts and texts without a letter have no languages and are ``und`` with score 0; documents
without a language are never learnt from; if no language can be learnt every text is
``und``; repeated rows are predicted one by one; other columns are passed through, but for
columns of the names that are added, which are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtower.llm.tables import besides_text, unpacked

MAX_DOCUMENTS = 3000
#: Trigrams are hashed to this many numbers.
TRIGRAMS = 1 << 14
ROUNDS = 12
UNKNOWN = "und"


#: Whether a code point is a letter; there are none from the last entry on.
LETTERS = np.fromiter((chr(c).isalpha() for c in range(0x33480)), bool, 0x33480)


def trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct letter trigrams of a text as numbers, and how often each occurs; one space stands between words."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(LETTERS[np.minimum(codes, len(LETTERS) - 1)], codes, np.uint32(32))
    codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])].astype(np.uint64)
    if len(codes) < 3:
        return np.empty(0, np.int64), np.empty(0)
    mixed = (codes[:-2] * np.uint64(0x1F35_0BAD) + codes[1:-1]) * np.uint64(0x2545_F491) + codes[2:]
    counts = np.bincount(((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(50)).astype(np.int64), minlength=TRIGRAMS)
    found = np.flatnonzero(counts)
    return found, counts[found].astype(float)


class Languages:
    """Trigram distributions of the learnt languages."""

    def __init__(self, names: list[str], counts: np.ndarray) -> None:
        self.names = names
        self.odds = (counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * TRIGRAMS)

    def _mixture(self, odds: np.ndarray, counts: np.ndarray) -> tuple[float, np.ndarray]:
        """Log-likelihood and shares of the languages after expectation-maximisation."""
        shares, total = np.full(len(odds), 1 / len(odds)), counts.sum()
        for _ in range(ROUNDS if len(odds) > 1 else 0):
            parts = shares[:, None] * odds
            shares = (parts / parts.sum(0)) @ counts / total
        return float(np.log(shares @ odds) @ counts), shares

    def shares(self, text: str | None) -> tuple[list[tuple[str, float]], float]:
        """The languages of a text with their shares, largest first, and how surely they are told apart."""
        found, counts = trigrams(text)
        if not len(found) or not self.names:
            return [], 0.0
        odds = self.odds[:, found]
        alone = np.log(odds) @ counts
        best = int(alone.argmax())
        penalty = np.log(counts.sum() + 1)
        chosen, value, shares = [best], float(alone[best]), np.ones(1)
        most, all_shares = self._mixture(odds, counts)
        others = [i for i in np.argsort(-all_shares) if i != best and all_shares[i] > 0.02]
        while others and most - value > penalty:
            tried = [(*self._mixture(odds[[*chosen, i]], counts), i) for i in others]
            gained, new_shares, i = max(tried, key=lambda t: t[0])
            if gained - value <= penalty:
                break
            chosen, value, shares = [*chosen, i], gained, new_shares
            others.remove(i)
        sure = 1 / np.exp(np.minimum(alone - alone[best], 0)).sum()
        return [(self.names[chosen[i]], float(shares[i])) for i in np.argsort(-shares, kind="stable")], float(sure)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The main language of a text and its score."""
        found, sure = self.shares(text)
        return (found[0][0], found[0][1] * sure) if found else (UNKNOWN, 0.0)


def learn(docs: DataFrame, most: int = MAX_DOCUMENTS) -> Languages:
    """The languages in the column lang, from about ``most`` documents of each."""
    docs = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    sizes = docs.groupBy("lang").agg(F.count(F.lit(1)).alias("size"))  # a row per language
    draw = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1_000_000))
    drawn = docs.join(F.broadcast(sizes), "lang").where(draw * F.col("size") < most * 1_000_000).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                found, counts = trigrams(text)
                held.setdefault(lang, np.zeros(TRIGRAMS))[found] += counts
        for lang, counts in held.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(counts[at])], names=["lang", "at", "n"])

    rows = drawn.mapInArrow(count, "lang string, at int, n double").groupBy("lang", "at").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(rows["lang"].unique().to_pylist())
    counts = np.zeros((len(names), TRIGRAMS))
    counts[np.searchsorted(names, rows["lang"].to_pylist()) if names else [], rows["at"].to_numpy()] = rows["n"].to_numpy()
    return Languages(names, counts)


def predicted(docs: DataFrame, languages: Languages) -> DataFrame:
    """``docs`` with languages (each with its share, largest first), lang_pred and score."""
    columns = [c for c in docs.columns if c not in ("languages", "lang_pred", "score")]
    rows = docs.select(besides_text(columns), "text", F.array().cast("array<struct<lang:string,share:double>>").alias("languages"), F.lit(0.0).alias("sure"))
    kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [languages.shares(t) for t in batch["text"].to_pylist()]
            held = [[{"lang": name, "share": share} for name, share in f[0]] for f in found]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["text"], pa.array(held, kind), pa.array([f[1] for f in found], pa.float64())],
                                             names=batch.schema.names)

    main = F.get("languages", F.lit(0))
    return rows.mapInArrow(tell, rows.schema).select(*unpacked(columns), "languages", F.coalesce(main["lang"], F.lit(UNKNOWN)).alias("lang_pred"),
                                                     F.coalesce(main["share"] * F.col("sure"), F.lit(0.0)).alias("score"))


def held_out(doc_id: Column) -> Column:
    """Documents that are never learnt from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The main language of every row of ``documents``, learnt outside the held-out fifth."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    found = predicted(docs.select("doc_id", "text"), learn(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
