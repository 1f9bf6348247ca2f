"""Encoding and decoding of pieces against the library that the vocabulary is from."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from watchtower.llm import piece_encoding


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL))


@pytest.fixture(scope="module")
def vocabulary():
    return piece_encoding.read_vocabulary()


@pytest.fixture(scope="module")
def texts(library):
    """Made-up texts from random pieces and characters, and odd ones."""
    rng = random.Random(8)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.get_piece_size())]
    mixed = ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(800)]
    letters = ["".join(rng.choices(a, k=n)) for a in ("ab", "theandinrs", "= -", " \n", "#=*_", "ABCabc0+/ ") for n in (5, 50, 500, 5000) for _ in range(5)]
    runs = [c * n for c in " #=-x\n0" for n in (15, 16, 17, 33, 400, 50_000)]
    odd = [None, "", " ", "a" + " " * 40 + "the", "x▁▁y▁", "<s></s><0x0A><unk>", "日本語😀ｱ①", "\x00", "á", "\r\n\t a"]
    return [*mixed, *letters, *runs, *odd]


def test_pieces_equal_the_library(spark, library, vocabulary, texts):
    frame = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(4)
    rows = piece_encoding.decoded(piece_encoding.encoded(frame, vocabulary), vocabulary).collect()
    want = [library.encode(t or "", add_eos=True) for t in texts]
    assert len(rows) == len(texts)
    for r in rows:
        assert list(r.ids) == want[r.doc_id] and r.text == library.decode(want[r.doc_id])


def test_any_ids_are_read_as_the_library_does(library, vocabulary):
    rng = random.Random(9)
    for k in range(3000):
        ids = [rng.randrange(library.get_piece_size() if k % 2 else 400) for _ in range(rng.randint(0, 8))]
        assert vocabulary.decode(ids) == library.decode(ids)


def test_forgetting_words_changes_nothing(vocabulary, texts, monkeypatch):
    want = piece_encoding.Encoder(vocabulary).encode(texts)
    monkeypatch.setattr(piece_encoding, "REMEMBERED", 3)
    monkeypatch.setattr(piece_encoding, "REMEMBERED_LENGTH", 2)
    encoder = piece_encoding.Encoder(vocabulary)
    assert [ids for t in texts for ids in encoder.encode([t])] == want


def test_empty_table(spark, vocabulary):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert piece_encoding.decoded(piece_encoding.encoded(none, vocabulary), vocabulary).count() == 0


def test_ids_are_copied_by_the_word(vocabulary):
    """Ids come as 32-bit numbers, ready for a column, and are read back from one."""
    encoder = piece_encoding.Encoder(vocabulary)
    texts = ["two words", None, "", "ü\U0001f600 words  two"]
    packed = encoder.packed(texts)
    assert [np.frombuffer(ids, np.int32).tolist() for ids in packed] == encoder.encode(texts)
    assert [vocabulary.decode(pa.array(np.frombuffer(ids, np.int32))) for ids in packed] == [t or "" for t in texts]
