"""Words of a text as bytes and as 64-bit hashes, for work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

#: Lower-cases A-Z and leaves every other byte of a UTF-8 text alone.
LOWER = bytes(range(256)).lower()

_KEPT_WORDS = 400_000


def split_words(text: bytes | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, A-Z lower-cased."""
    return text.translate(LOWER).split() if text else []


class WordHashes(dict):
    """Hash of each word, remembering recent words.

    The memory is emptied when it is full, so that a worker's size doesn't
    follow the vocabulary.
    """

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KEPT_WORDS:
            self.clear()
        value = self[word] = xxh64_intdigest(word, 42)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD = 256


def hash_words(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of all texts, and how many words each text has.

    The words are those of ``split_words``. All are hashed at once, eight bytes at a
    time, which is several times faster than one call per word.
    """
    joined = b" ".join([*(t or b"" for t in texts), b" " * 8]).translate(LOWER)
    letters = np.frombuffer(joined, np.uint8)
    edges = np.flatnonzero(np.diff(~_SPACE[letters], prepend=False))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    eight = np.lib.stride_tricks.sliding_window_view(letters, 8)
    hashes, at = sizes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 0
    for i in np.flatnonzero(sizes > _LONG_WORD):
        hashes[i] = xxh64_intdigest(joined[starts[i]:starts[i] + sizes[i]], 42)
    rest = np.flatnonzero(sizes <= _LONG_WORD)
    while len(rest):
        part = eight[starts[rest] + at].view(np.uint64).ravel() & _FIRST_BYTES[np.minimum(sizes[rest] - at, 8)]
        mixed = (hashes[rest] ^ part) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
        hashes[rest] = mixed ^ (mixed >> np.uint64(29))
        at += 8
        rest = rest[sizes[rest] > at]
    ends = np.cumsum([len(t or b"") + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, ends), prepend=0)


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """Text column of a record batch as UTF-8 bytes."""
    return column.cast(pa.binary()).to_pylist()


def in_chunks(batches: Iterator[pa.RecordBatch], text_at: int = 1, most: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Record batches cut so that each holds about ``most`` bytes of text, or one row."""
    for batch in batches:
        sizes = np.diff(np.frombuffer(batch.column(text_at).cast(pa.large_binary()).buffers()[1], np.int64)[
            batch.column(text_at).offset:][:batch.num_rows + 1]) if batch.num_rows else np.zeros(0)
        start, held = 0, 0
        for i, size in enumerate(sizes):
            if held and held + size > most:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)
