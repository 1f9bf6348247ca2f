"""Words of a text as numbers, for work on whole texts with numpy."""

from __future__ import annotations

import numpy as np
import xxhash

#: Distinct words remembered at a time.
REMEMBERED = 250_000
MIX = np.uint64(0x9E3779B97F4A7C15)
FINISH = np.uint64(0xBF58476D1CE4E5B9)


class WordIds(dict):
    """The 64-bit hash of a word, computed when it is first met."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def runs(ids: np.ndarray, length: int) -> np.ndarray:
    """One 64-bit hash for each run of ``length`` consecutive ids."""
    n = len(ids) - length + 1
    out = ids[:n].copy()
    for k in range(1, length):
        out *= MIX
        out ^= out >> np.uint64(29)
        out += ids[k : k + n]
    out *= FINISH
    out ^= out >> np.uint64(32)
    return out
