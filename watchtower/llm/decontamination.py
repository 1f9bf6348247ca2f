"""Benchmark decontamination: finding test passages in training text.

Every run of 13 words of a test item is a window (a shorter item is one window).  The
windows are hashed and broadcast; each task slides over the words of its documents, looks
the hashes up, and confirms each hit word by word.  Words inside a confirmed window are
hit; a document is contaminated when at least one word in twenty is.

The windows that are broadcast at a time have a fixed bound.  A larger benchmark is split
into parts, and each document passes all of them in turn within its task.

Defined cases: words are runs of ASCII letters and digits and of all other non-ASCII
characters, A-Z lower-cased; null and wordless texts or items match nothing; repeated rows
are judged one by one; items that repeat an identifier count once; an empty benchmark
leaves every document clean; other columns are passed through, but for columns of the names
that are added, which are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from watchtower.llm.tables import besides_text, unpacked
from watchtower.llm.words import runs

WINDOW_WORDS = 13
#: Words of test items that are broadcast at a time, about 100 bytes each.
PART_WORDS = 500_000

#: Bytes outside words become spaces, capitals become small letters.
_CLEAN = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_CLEAN).split()


class Windows:
    """The windows of a set of test items, by length and hash."""

    def __init__(self, items: list[tuple[str, str | None]], length: int = WINDOW_WORDS) -> None:
        self.numbers: dict[bytes, int] = {}
        self.found: dict[int, dict[int, dict[tuple[int, ...], list[str]]]] = {}
        for item, text in items:
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text)], np.uint64)
            if not len(ids):
                continue
            size = min(length, len(ids))
            of_size = self.found.setdefault(size, {})
            for at, code in enumerate(runs(ids, size).tolist()):
                of_size.setdefault(code, {}).setdefault(tuple(ids[at : at + size].tolist()), []).append(item)
        self.codes = {size: np.array(sorted(of_size), np.uint64) for size, of_size in self.found.items()}

    @classmethod
    def of(cls, state: dict) -> Windows:
        """The windows whose attributes are ``state``, as they come out of a broadcast."""
        windows = cls([])
        vars(windows).update(state)
        return windows

    def hits(self, text_words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word ranges (end exclusive) covered by windows, and the items they come from."""
        ids = np.fromiter((self.numbers.get(w, 0) for w in text_words), np.uint64, len(text_words))
        spans, items = [], set()
        for size, codes in self.codes.items():
            if len(ids) < size:
                continue
            # Only runs of words that all occur in test items can be windows.
            known = np.cumsum(np.concatenate([[0], ids != 0]))
            starts = np.flatnonzero(known[size:] - known[:-size] == size)
            if not len(starts):
                continue
            seen = runs(ids, size)[starts]
            at = np.minimum(np.searchsorted(codes, seen), len(codes) - 1)
            for start, code in zip(starts[codes[at] == seen].tolist(), seen[codes[at] == seen].tolist(), strict=True):
                matched = self.found[size][code].get(tuple(ids[start : start + size].tolist()))
                if matched:
                    spans.append((start, start + size))
                    items.update(matched)
        return spans, items


def _parts(benchmark: DataFrame, most_words: int) -> Iterator[list[tuple[str, str | None]]]:
    part, held = [], 0
    for row in benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct().toLocalIterator():
        n = len(words(row["text"]))
        if part and held + n > most_words:
            yield part
            part, held = [], 0
        part.append((row["item_id"], row["text"]))
        held += n
    yield part


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


_ADDED = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"


def scan(docs: DataFrame, benchmark: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """``docs`` with n_words, spans (covered word ranges) and items (identifiers of the items found)."""
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c not in ("n_words", "spans", "items")]
    none = F.array()
    out = docs.select(besides_text(columns), "text", F.lit(0).cast("long").alias("n_words"),
                      none.cast("array<struct<start:long,end:long>>").alias("spans"), none.cast("array<string>").alias("items"))
    schema = out.schema
    for part in _parts(benchmark, part_words):
        windows = spark.sparkContext.broadcast(vars(Windows(part)))

        def look(batches: Iterator[pa.RecordBatch], windows=windows) -> Iterator[pa.RecordBatch]:
            known = Windows.of(windows.value)
            for batch in batches:
                counts, spans, items = [], [], []
                for text, before, held in zip(*(batch[c].to_pylist() for c in ("text", "spans", "items")), strict=True):
                    found = words(text)
                    hit, of = known.hits(found)
                    counts.append(len(found))
                    spans.append([{"start": a, "end": b} for a, b in _joined([(s["start"], s["end"]) for s in before] + hit)])
                    items.append(sorted({*held, *of}))
                made = [pa.array(v, batch.schema.field(c).type) for v, c in ((counts, "n_words"), (spans, "spans"), (items, "items"))]
                yield pa.RecordBatch.from_arrays([batch["row"], batch["text"], *made], names=batch.schema.names)

        out = out.mapInArrow(look, schema)
    return out.select(*unpacked(columns), "n_words", "spans", "items")


def n_hit() -> Column:
    """Words covered by windows, from the column spans."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def contaminated() -> Column:
    return (n_hit() > 0) & (20 * n_hit() >= F.col("n_words"))


def contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each row of ``documents`` comes from items of ``benchmark``."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    found = scan(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select("doc_id", "n_words", n_hit().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), contaminated().alias("contaminated"), "spans")


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are not contaminated."""
    return scan(docs, benchmark).where(~contaminated()).select(*docs.columns)


def without_test_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the covered words, and what stands between them, cut out of the text."""
    found = scan(docs, benchmark)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_cut(t, [(s["start"], s["end"]) for s in spans]) for t, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True)]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, batch.schema.field("text").type))

    return found.mapInArrow(cut, found.schema).select(*docs.columns)


def _cut(text: str | None, spans: list[tuple[int, int]]) -> str | None:
    if not spans:
        return text
    raw = text.encode()
    inside = np.concatenate([[False], np.frombuffer(raw.translate(_CLEAN), np.uint8) != 32, [False]])
    starts, ends = np.flatnonzero(~inside[:-1] & inside[1:]), np.flatnonzero(inside[:-1] & ~inside[1:])
    at, out = 0, []
    for a, b in spans:
        out.append(raw[at : starts[a]])
        at = ends[b - 1]
    return b"".join([*out, raw[at:]]).decode()
