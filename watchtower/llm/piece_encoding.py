"""Encoding text as pieces of a byte-pair vocabulary, and reading it back.

The vocabulary is that of a SentencePiece model.  Its library only reads the file; the
merging is done here, for many words at once.  The symbols of all words lie in one flat
array.  In each round every word finds the best pair of neighbouring symbols, merges it
from the left, and the array closes its gaps, until no pair of any word is in the vocabulary.

Merging all places of a pair at once gives what merging one after the other gives, unless a
new piece would merge again before the next place has its turn.  Places near such a piece
wait for a later round.  Neighbours that stand together in no piece part a word in two, so
long runs without spaces need few rounds too.

Defined cases: null text counts as empty, and empty text has no pieces; characters without
a piece are written as their UTF-8 bytes; names of control pieces in a text are plain text;
texts of any length are encoded whole, in memory proportional to their length; every row
gives a row, repeated ones too; an empty table gives an empty result; other columns are not read.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Characters of texts that are encoded together.
HELD_CHARS = 500_000
#: Words whose pieces a task remembers, and their greatest length.
REMEMBERED, REMEMBERED_LENGTH = 200_000, 64
_CHARACTERS = 0x110000
_NEVER = np.iinfo(np.int64).max


def _bytes_one_by_one(error: UnicodeError) -> tuple[str, int]:
    """A replacement character for each byte that is no part of a character."""
    return "�" * (error.end - error.start), error.end


codecs.register_error("watchtower-bytes", _bytes_one_by_one)


class Vocabulary:
    """The pieces of a model as tables: what a pair of symbols merges to, and how good that is.

    A symbol is a piece's id or, for a character without a piece, the number of pieces plus its code point.
    """

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        size = source.get_piece_size()
        if source.normalize(" ｱ  a ") != f"{SPACE * 2}ｱ{SPACE * 2}a{SPACE}":
            raise ValueError("only models that keep text as it is, with a space before it, are supported")
        names = [source.id_to_piece(i) for i in range(size)]
        self.end = source.eos_id()
        self.bytes = np.zeros(256, dtype=np.int64)
        pieces: dict[str, int] = {}
        self.written = [b""] * size
        for i, name in enumerate(names):
            if source.is_unused(i):
                raise ValueError("models with unused pieces are not supported")
            if source.is_byte(i):
                self.bytes[int(name[3:5], 16)] = i
                self.written[i] = bytes([int(name[3:5], 16)])
            elif source.is_unknown(i):
                self.written[i] = " ⁇ ".encode()
            elif not source.is_control(i):
                pieces[name] = i
                self.written[i] = name.replace(SPACE, " ").encode()
        if not self.bytes.all():
            raise ValueError("only models with a piece for every byte are supported")
        self.texts = pa.array(self.written, pa.large_binary())
        self.spaced = {i for name, i in pieces.items() if name.startswith(SPACE)}
        self.size, self.width = size, size + _CHARACTERS
        self.symbols = np.arange(size, self.width, dtype=np.int64)
        for name, i in pieces.items():
            if len(name) == 1:
                self.symbols[ord(name)] = i
        self.symbols[ord(" ")] = self.symbols[ord(SPACE)]
        self._tables(pieces, {i: source.get_score(i) for i in pieces.values()})

    def _tables(self, pieces: dict[str, int], scores: dict[int, float]) -> None:
        places = {s: n for n, s in enumerate(sorted(set(scores.values()), reverse=True))}
        self.rank = np.full(self.size, _NEVER)
        for i, s in scores.items():
            self.rank[i] = places[s]

        def symbol(part: str) -> int | None:
            return int(self.symbols[ord(part)]) if len(part) == 1 else pieces.get(part)

        pairs: dict[int, int] = {}
        for name in pieces:
            for start in range(len(name)):
                for end in range(start + 2, len(name) + 1):
                    part = name[start:end]
                    merged = pieces.get(part, -1)
                    for cut in range(1, len(part)):
                        left, right = symbol(part[:cut]), symbol(part[cut:])
                        if left is not None and right is not None:
                            pairs[left * self.width + right] = merged
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], dtype=np.int64)
        self.reach = 2 * max(map(len, pieces), default=1)
        inside = {c for name in pieces for c in name}
        stops = "".join(c for c in "\n\t\r" if c not in inside)
        # Long runs of spaces are cut into their longest pieces beforehand where merging would do so from the left, one by one.
        runs = {i for name, i in pieces.items() if len(name) > 1 and not name.strip(SPACE)}
        longest = max((len(name) for name, i in pieces.items() if i in runs), default=0)
        tied = runs and {scores[i] for i in runs} == {min(scores.values())} and self.encode_words([" " * 3 * longest]) == [(pieces[SPACE * longest],) * 3]
        words = (f" {{{longest}}}(?= )|" if tied else "") + f" *[^ {stops}]+| +" + (f"|[{stops}]" if stops else "")
        self.words = "(?s:.+)" if any(SPACE in name.lstrip(SPACE) for name in pieces) else words

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair merges to; -1 if it only stands inside longer pieces, -2 if in none."""
        if not len(self.keys):
            return np.full(len(left), -2)
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.merged[at], -2)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How good the merges of pairs are, the best being 0."""
        merged = self.lookup(left, right)
        return np.where(merged >= 0, self.rank[merged], _NEVER)

    def encode_words(self, words: list[str]) -> list[tuple[int, ...]]:
        """The ids of every word's pieces."""
        ends = np.cumsum([len(w) for w in words])
        symbols = self.symbols[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
        done = merge(self, symbols, np.concatenate([[0], ends[:-1]]).astype(np.int64))
        kept = np.flatnonzero(done >= 0)
        bounds = np.searchsorted(kept, np.concatenate([[0], ends])).tolist()
        flat = done[kept].tolist()
        if kept.size and done.max() >= self.size:
            return [tuple(chain.from_iterable(self._spelled(s) for s in flat[a:b])) for a, b in zip(bounds, bounds[1:])]
        return [tuple(flat[a:b]) for a, b in zip(bounds, bounds[1:])]

    def decode(self, ids: list[int] | pa.Array) -> str:
        """The text of ``ids`` without the space that encoding puts before a text."""
        ids = ids if isinstance(ids, pa.Array) else pa.array(ids, pa.int32())
        pieces = pa.LargeListArray.from_arrays(pa.array([0, len(ids)], pa.int64()), self.texts.take(ids))
        text = pc.binary_join(pieces, pa.scalar(b"", pa.large_binary()))[0].as_py().decode("utf-8", "watchtower-bytes")
        head = next((i for i in (value.as_py() for value in ids) if self.written[i]), None)
        return text[1:] if head in self.spaced else text

    def _spelled(self, symbol: int) -> Iterable[int]:
        return (symbol,) if symbol < self.size else self.bytes[list(chr(symbol - self.size).encode())].tolist()


def merge(vocabulary: Vocabulary, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Merge the pairs of all words; the result holds each final symbol at its first character, and -1 elsewhere."""
    done = np.full(len(symbols), -1, dtype=np.int64)
    place = np.arange(len(symbols))
    first = np.zeros(len(symbols), dtype=bool)
    first[starts] = True
    while len(symbols):
        # What each symbol gives with the one after it.
        pair = np.full(len(symbols), -2, dtype=np.int64)
        pair[:-1] = np.where(first[1:], -2, vocabulary.lookup(symbols[:-1], symbols[1:]))
        first = np.concatenate([[True], pair[:-1] == -2])
        begin = np.flatnonzero(first)
        rank = np.where(pair >= 0, vocabulary.rank[pair], _NEVER)
        length = np.diff(np.append(begin, len(symbols)))
        best = np.repeat(np.minimum.reduceat(rank, begin), length)

        going = best < _NEVER
        done[place[~going]] = symbols[~going]
        chosen = np.flatnonzero(going & (rank == best))
        if not len(chosen):
            break
        chosen = _together(vocabulary, symbols, pair, first, chosen, np.repeat(begin, length)[chosen], best[chosen])
        symbols[chosen] = pair[chosen]
        going[chosen + 1] = False
        symbols, place, first = symbols[going], place[going], first[going]
    return done


def _together(vocabulary: Vocabulary, symbols: np.ndarray, pair: np.ndarray, first: np.ndarray, at: np.ndarray, word: np.ndarray, best: np.ndarray) -> np.ndarray:
    """Of the best places, in order, those that can be merged in the same round as if merged one by one from the left."""
    index = np.arange(len(at))
    touching = (np.diff(at, prepend=-1) == 1) & (np.diff(word, prepend=-1) == 0)
    free = (index - np.maximum.accumulate(np.where(touching, 0, index))) % 2 == 0
    at, word, best = at[free], word[free], best[free]
    new = pair[at]

    # A new piece that goes on to merge with a neighbour before the next place has its turn holds up the places near it.
    after = np.minimum(at + 2, len(symbols) - 1)
    grows = (at + 2 < len(symbols)) & ~first[after] & (vocabulary.ranks(new, symbols[after]) <= best)
    before = np.where(np.diff(at, prepend=-3) == 2, np.roll(new, 1), symbols[at - 1])
    grows |= ~first[at] & (vocabulary.ranks(before, new) <= best)
    starts = (np.diff(word, prepend=-1) != 0) | (np.diff(at, prepend=-1) > vocabulary.reach)
    held = np.cumsum(grows)
    earlier = np.maximum.accumulate(np.where(starts, held - grows, 0))
    return at[starts | (held == earlier)]


class Encoder:
    """Encodes texts and remembers the pieces of common words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.words = re.compile(vocabulary.words)
        self.known: dict[str, bytes] = {}
        self.end = array("i", [vocabulary.end]).tobytes()

    def encode(self, texts: list[str | None]) -> list[list[int]]:
        """The ids of every text, the end id last."""
        return [array("i", ids).tolist() for ids in self.packed(texts)]

    def packed(self, texts: list[str | None]) -> list[bytes]:
        """As ``encode``, with the ids of a text as 32-bit numbers in a row: they are copied by the word, not one by one."""
        split = [self.words.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        fresh = [w for w in set(chain.from_iterable(split)) if w not in self.known]
        if fresh:
            self.known.update(zip(fresh, (array("i", ids).tobytes() for ids in self.vocabulary.encode_words(fresh)), strict=True))
        found = [b"".join(map(self.known.__getitem__, words)) + self.end for words in split]
        if len(self.known) > REMEMBERED:
            self.known = {}
        for word in fresh:
            if len(word) > REMEMBERED_LENGTH:
                self.known.pop(word, None)
        return found


def _groups(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in order, in groups of about HELD_CHARS characters."""
    group: list[str | None] = []
    size = 0
    for text in texts:
        group.append(text)
        size += len(text or "")
        if size >= HELD_CHARS:
            yield group
            group, size = [], 0
    yield group


def encoded(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id and ids, the pieces of its text and the end id, for every row of ``docs``."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(sent.value)
        for batch in batches:
            at = 0
            for group in _groups(batch["text"].to_pylist()):
                found = encoder.packed(group)
                ends = np.cumsum([0, *(len(ids) // 4 for ids in found)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, len(group)), ids], names=["doc_id", "ids"])
                at += len(group)

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(encode, f"doc_id {dict(docs.dtypes)['doc_id']}, ids array<int>")


def decoded(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``rows`` of doc_id and ids with the text that the ids stand for."""
    sent = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([sent.value.decode(ids.values if ids.is_valid else []) for ids in batch["ids"]], pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], texts], names=["doc_id", "ids", "text"])

    rows = rows.select("doc_id", "ids")
    return rows.mapInArrow(decode, f"doc_id {dict(rows.dtypes)['doc_id']}, ids array<int>, text string")


def read_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return Vocabulary(file.read())


def document_pieces(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the piece ids of every row of ``documents`` and of the text read back from them."""
    vocabulary = read_vocabulary(tokenizer_dir)
    rows = decoded(encoded(spark.read.parquet(f"{tables}/documents.parquet"), vocabulary), vocabulary)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))
