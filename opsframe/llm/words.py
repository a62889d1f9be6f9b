"""Word splitting and word-run hashing over UTF-8 bytes, shared by the text operators.

Texts reach Python workers as Arrow batches. Working on bytes keeps the inner loops inside
``bytes.translate``, ``bytes.split`` and numpy, and none of them copies or decodes a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Word hashes kept per worker before the memo starts afresh.
_MEMO_WORDS = 200_000

_MIX_1 = np.uint64(0x9E3779B97F4A7C15)
_MIX_2 = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def text_bytes(batch: pa.RecordBatch, column: str) -> list[bytes | None]:
    """The values of a text column as UTF-8 bytes."""
    return batch.column(column).cast(pa.binary()).to_pylist()


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` of text, so that long texts do not pile up in memory."""
    for batch in batches:
        lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0))
        groups = np.cumsum(lengths, dtype=np.int64) // most_bytes
        starts = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), batch.num_rows] if batch.num_rows else [0]
        for start, end in zip(starts, starts[1:], strict=False):
            yield batch.slice(start, end - start)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word."""
    if len(_hashes) > _MEMO_WORDS:
        _hashes.clear()
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash per run of ``width`` consecutive words; shorter inputs are one run, empty ones none."""
    width = min(width, len(hashes))
    if not width:
        return hashes
    count = len(hashes) - width + 1
    mixed = np.full(count, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i : i + count]) * _MIX_1
        mixed ^= mixed >> _SHIFT
    mixed *= _MIX_2
    return mixed ^ (mixed >> _SHIFT)


def shingle_set(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; words are ASCII-lower-cased and split at ASCII white space."""
    return np.unique(run_hashes(word_hashes(text.lower().split()), width)) if text else np.empty(0, np.uint64)
