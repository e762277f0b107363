"""Words of a text, as every operator of this package sees them.

A word is a run of bytes other than the space and the control characters tab
to carriage return. ``bytes.split`` separates exactly there, so texts stay
UTF-8 bytes and are never decoded only to be split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: A word table is emptied at this many entries, so a worker's memory stays bounded.
MAX_CACHED_WORDS = 500_000


def utf8_texts(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The texts of an Arrow column as UTF-8; null counts as empty."""
    return [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]


class WordHashes(dict):
    """64-bit hash of each word, remembered while a worker process lives."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


class FoldedHashes(WordHashes):
    """Hashes that ignore the case of all letters."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word.decode(errors="surrogateescape").lower())
        return value


WORD_HASHES = WordHashes()
FOLDED_HASHES = FoldedHashes()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so distinct values stay distinct)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


#: Bytes that belong to words.
_IN_WORD = ~np.isin(np.arange(256), [*range(9, 14), 32])
#: What a byte counts for in a word's hash; capital A-Z count as small ones.
_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_FACTOR = 0xD1342543DE82EF95


def folded_word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of ``text``, whatever the case of A-Z, and where the words start.

    Polynomials over the bytes are taken for all words at once, so no word becomes an object.
    """
    data = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(_IN_WORD[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    powers, inverse = (np.full(len(data) + 1, f, np.uint64) for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * np.multiply.accumulate(powers)[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * np.multiply.accumulate(inverse)[starts]), starts


def byte_balanced(texts: list[bytes], limit: int) -> Iterator[slice]:
    """Slices of ``texts`` of about ``limit`` bytes each; one longer text is a slice of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))
