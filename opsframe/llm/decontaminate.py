"""Benchmark decontamination: find word windows of test items in documents, and remove the spans or the documents.

Words are runs of ASCII digits, ASCII letters (lower-cased) and non-ASCII characters. Every run of ``width``
consecutive words of a test item is a window; an item of fewer words is one window. Items are broadcast in blocks of
about ``BLOCK_BYTES`` of text; a worker needs up to ten times that for a block's window hashes. Each further block
is a pass of its own over the stored documents, so a large benchmark costs passes, not memory, and documents are
never shuffled. A hash hit is verified on the words themselves.

Null and empty texts have no words, as documents and as items. Repeated items count once, and items without an
id still mark spans but are not listed. Rows and other columns of the documents are returned as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsframe.llm.columns import unused_name
from opsframe.llm.words import run_hashes, slices, text_bytes, word_hashes
from opsframe.session import work_dir

BLOCK_BYTES = 16 << 20

_WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100))
_TO_WORDS = bytes(c if c in _WORD_BYTES else 0x20 for c in bytes(range(256)).lower())

SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))


def split_words(text: bytes | None) -> list[bytes]:
    return text.translate(_TO_WORDS).split() if text else []


class _Windows:
    """The windows of one block of items: hashes in order, by length, each with its item and its first word there."""

    def __init__(self, items: list[tuple[str | None, bytes]], width: int):
        self.names: list[str | None] = []
        self.texts: list[bytes] = []  # words joined by blanks
        self.edges: list[np.ndarray] = []  # where each word starts, and the text's length plus one
        found: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for item, text in items:
            words = split_words(text)
            if words:
                keys = run_hashes(word_hashes(words), width)
                found.setdefault(min(width, len(words)), []).append((keys, np.full(len(keys), len(self.names), np.int32), np.arange(len(keys), dtype=np.int32)))
                self.names.append(item)
                self.texts.append(b" ".join(words))
                self.edges.append(np.cumsum([0, *(len(word) + 1 for word in words)], dtype=np.int32))
        self.by_length: dict[int, tuple[np.ndarray, ...]] = {}
        for length in list(found):
            keys, owners, starts = (np.concatenate(part) for part in zip(*found.pop(length), strict=True))
            order = np.argsort(keys)
            self.by_length[length] = keys[order], owners[order], starts[order]

    def owners(self, length: int, key: np.uint64, window: bytes) -> set:
        """The items that contain a window."""
        keys, items, starts = self.by_length[length]
        found = set()
        for at in range(int(np.searchsorted(keys, key)), int(np.searchsorted(keys, key, "right"))):
            item, start = int(items[at]), int(starts[at])
            edges = self.edges[item]
            if self.texts[item][edges[start] : edges[start + length] - 1] == window:
                found.add(self.names[item])
        return found

    def scan(self, words: list[bytes], hashes: np.ndarray, hit: np.ndarray) -> set:
        """Mark the words inside windows; return the ids of the items they come from."""
        items: set = set()
        for length, (keys, _, _) in self.by_length.items():
            if len(words) < length:
                continue
            runs = run_hashes(hashes, length)
            at = np.searchsorted(keys, runs)
            at[at == len(keys)] = 0
            known: dict[bytes, bool] = {}  # a text may repeat a window many times
            for start in np.flatnonzero(keys[at] == runs).tolist():
                window = b" ".join(words[start : start + length])
                if window not in known:
                    owners = self.owners(length, runs[start], window)
                    known[window] = bool(owners)
                    items |= owners
                if known[window]:
                    hit[start : start + length] = True
        return items


def _spans(hit: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def _scanner(blocks, width: int, text: str, names: tuple[str, str, str]):
    n_words, hit_spans, hit_items = names

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = None
        for batch in slices(batches, text):
            windows = windows or _Windows(blocks.value, width)
            counts, spans, items = [], [], []
            before = zip(batch.column(hit_spans).to_pylist(), batch.column(hit_items).to_pylist(), strict=True)
            for value, (known, owners) in zip(text_bytes(batch, text), before, strict=True):
                words = split_words(value)
                hit = np.zeros(len(words), bool)
                for span in known:
                    hit[span["start"] : span["end"]] = True
                found = windows.scan(words, word_hashes(words), hit) if words else set()
                counts.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in _spans(hit)] if found or known else [])
                items.append(sorted({*owners, *(x for x in found if x is not None)}))
            new = {n_words: pa.array(counts, pa.int64()), hit_spans: spans, hit_items: items}
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[f.name], f.type) if f.name in new else batch.column(f.name) for f in batch.schema], schema=batch.schema
            )

    return scan


def _scanned(docs: DataFrame, benchmark: DataFrame, width: int, text: str, names: tuple[str, str, str], finish=None) -> DataFrame:
    """Documents with the columns ``names``. ``finish`` takes the last block's batches in the same Python step."""
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string").cast("binary").alias("text")).filter("length(text) > 0").distinct()
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    found = docs.withColumns({
        names[0]: F.lit(0).cast("long"), names[1]: F.array().cast(SPANS), names[2]: F.array().cast("array<string>"),
    })
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        shared = docs.sparkSession.sparkContext.broadcast([(r[0], bytes(r[1])) for r in part.toLocalIterator()])
        scan = _scanner(shared, width, text, names)
        if block < blocks - 1:
            # Stored, so that no worker holds the windows of two blocks.
            work_dir(docs.sparkSession)
            found = found.mapInArrow(scan, found.schema).checkpoint()
        elif finish:
            found = found.mapInArrow(lambda batches, scan=scan: finish(scan(batches)), docs.schema)
        else:
            found = found.mapInArrow(scan, found.schema)
    return found


def contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, width: int = 10, text: str = "text", names: tuple[str, str, str] = ("n_words", "hit_spans", "hit_items")
) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` (word positions, end exclusive) and ``hit_items`` (sorted item ids) to documents.

    ``benchmark`` has ``item_id`` and ``text``. ``names`` are those of the added columns; they replace columns so named.
    """
    return _scanned(docs, benchmark, width, text, names)


def _without_spans(value: bytes, spans: list[dict]) -> bytes:
    # Word positions as byte positions: a word starts where a word byte follows another one.
    is_word = np.frombuffer(value.translate(_TO_WORDS), np.uint8) != 0x20
    edges = np.flatnonzero(np.diff(np.concatenate([[0], is_word.view(np.int8), [0]])))
    starts, ends, parts, at = edges[::2], edges[1::2], [], 0
    for span in spans:
        parts.append(value[at : starts[span["start"]]])
        at = ends[span["end"] - 1]
    return b"".join([*parts, value[at:]])


def decontaminate(docs: DataFrame, benchmark: DataFrame, width: int = 10, most_hit: float = 0.5, text: str = "text") -> DataFrame:
    """Remove benchmark windows from documents, and drop documents of which more than ``most_hit`` of the words are hit.

    Returns the columns of ``docs``; texts without a hit are unchanged, byte for byte.
    """
    n_words, hit_spans, hit_items = names = tuple(unused_name(docs, name) for name in ("n_words", "hit_spans", "hit_items"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, words = batch.column(hit_spans).to_pylist(), batch.column(n_words).to_pylist()
            kept = [sum(s["end"] - s["start"] for s in own) <= most_hit * n for own, n in zip(spans, words, strict=True)]
            place = batch.schema.get_field_index(text)
            if any(spans):
                texts = [_without_spans(v, own) if own and keep else v for v, own, keep in zip(text_bytes(batch, text), spans, kept, strict=True)]
                batch = batch.set_column(place, batch.schema.field(place), pa.array(texts, pa.binary()).cast(batch.schema.field(place).type))
            yield batch.drop_columns([*names]).filter(pa.array(kept, pa.bool_()))

    return _scanned(docs, benchmark, width, text, names, cut)
