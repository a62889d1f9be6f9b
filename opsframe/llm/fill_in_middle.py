"""Fill-in-the-middle training texts, made and undone with a piece table.

A document is never edited. It is a list of descriptors, each a span of one of two fixed buffers: the document's text and
the sentinels. Cutting splits a descriptor, an arrangement puts the descriptors in another order with sentinels
between them, and the inverse order restores the text. Digests read the spans one after the other; only an output that
is asked for is put together.

The cuts, the arrangement and whether a document is arranged at all follow from a hash of ``seed`` and its id, so a
repeated run gives the same texts. Documents that are empty, or contain a sentinel, stay plain, so every output can be undone.

Null texts count as empty, null ids as an empty id. Rows may repeat, and other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsframe.llm.words import slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SENTINELS = PREFIX + SUFFIX + MIDDLE

# The order of the parts (prefix 0, middle 1, suffix 2) in each form, and the sentinel in front of each.
FORMS = {"psm": ((0, PREFIX), (2, SUFFIX), (1, MIDDLE)), "spm": ((2, SUFFIX), (0, PREFIX), (1, MIDDLE))}

_FOLLOWING_BYTES = bytes(range(0x80, 0xC0))
_MADE = (("n", "long"), ("form", "string"), ("prefix_chars", "long"), ("middle_chars", "long"), ("output_sha256", "string"), ("output", "string"))


class Piece(NamedTuple):
    """A span of one of the buffers."""

    buffer: memoryview
    start: int
    end: int

    def split(self, *cuts: int) -> list[Piece]:
        """The pieces between ascending positions of the buffer."""
        edges = [self.start, *cuts, self.end]
        return [Piece(self.buffer, a, b) for a, b in zip(edges, edges[1:], strict=False)]

    def content(self) -> memoryview:
        return self.buffer[self.start : self.end]

    def chars(self) -> int:
        """Code points: all bytes but those that continue one."""
        return len(bytes(self.content()).translate(None, _FOLLOWING_BYTES))


def digest(pieces: list[Piece]) -> str:
    """The SHA-256 of what the pieces spell, without putting it together."""
    found = hashlib.sha256()
    for piece in pieces:
        found.update(piece.content())
    return found.hexdigest()


def render(pieces: list[Piece]) -> bytes:
    return b"".join(piece.content() for piece in pieces)


def arranged(parts: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each behind its sentinel."""
    marks, pieces = memoryview(SENTINELS), []
    for part, mark in FORMS[form]:
        at = SENTINELS.index(mark)
        pieces += [Piece(marks, at, at + len(mark)), parts[part]]
    return pieces


def restored(output: bytes, form: str) -> list[Piece]:
    """The pieces of an output that spell the text it was made from, in order."""
    whole = Piece(memoryview(output), 0, len(output))
    if form not in FORMS:
        return [whole]
    parts, at = {}, 0
    order = FORMS[form]
    for (part, mark), (_, following) in zip(order, [*order[1:], (None, None)], strict=True):
        start = at + len(mark)
        at = output.index(following, start) if following else len(output)
        parts[part] = Piece(whole.buffer, start, at)
    return [parts[part] for part in range(3)]


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends, its line feed included; a last line may have none."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 0x0A) + 1
    return ends if not text or text.endswith(b"\n") else np.append(ends, len(text))


def _arrange(text: bytes, key: str, percent: int, spm_percent: int) -> tuple[int, str, list[Piece], list[Piece] | None]:
    """Lines, form, pieces of the output, and the parts if the text was cut."""
    ends = line_ends(text)
    whole, n = Piece(memoryview(text), 0, len(text)), len(ends)
    chance = hashlib.sha256(key.encode()).hexdigest()
    one, other, whether, which = (int(chance[at : at + 8], 16) for at in range(0, 32, 8))
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or whether % 100 >= percent:
        return n, "plain", [whole], None
    cuts = sorted((one % (n + 1), other % (n + 1)))
    parts = whole.split(*(int(ends[cut - 1]) if cut else 0 for cut in cuts))
    form = "spm" if which % 100 < spm_percent else "psm"
    return n, form, arranged(parts, form), parts


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50) -> DataFrame:
    """Arrange ``docs(doc_id, text)``, cut at two line ends each, as prefix, suffix, middle or suffix, prefix, middle.

    ``percent`` of the documents are arranged, and ``spm_percent`` of those start with their suffix. Returns ``doc_id``,
    the number of lines ``n``, ``form`` (psm, spm or plain), ``prefix_chars`` and ``middle_chars`` (null if plain),
    ``output_sha256`` and ``output``.
    """

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 8 << 20):
            rows = []
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").cast(pa.binary()), strict=True):
                n, form, pieces, parts = _arrange(text.as_py() or b"", f"{seed}:{key}", percent, spm_percent)
                rows.append((n, form, *((parts[0].chars(), parts[1].chars()) if parts else (None, None)), digest(pieces), render(pieces)))
            n, form, prefix, middle, digests, outputs = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                    pa.array(middle, pa.int64()), pa.array(digests), pa.array(outputs, pa.binary()).cast(pa.string()),
                ],
                ["doc_id", *(name for name, _ in _MADE)],
            )

    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("key"), F.col("text").cast("string"))
    schema = StructType([rows.schema["doc_id"]])
    for name, kind in _MADE:
        schema = schema.add(name, kind)
    return rows.mapInArrow(make, schema)


def restore_texts(made: DataFrame) -> DataFrame:
    """Replace ``output`` by the ``text`` that it was made from, and add its ``restored_sha256``; needs ``form`` beside it."""
    kept = [c for c in made.columns if c not in ("output", "text", "restored_sha256")]
    schema = StructType([made.schema[c] for c in kept]).add("restored_sha256", "string").add("text", "string")

    def undo(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "output", 8 << 20):
            outputs = batch.column("output").cast(pa.binary()).to_pylist()
            pieces = [restored(output, form) for output, form in zip(outputs, batch.column("form").to_pylist(), strict=True)]
            new = [pa.array(map(digest, pieces)), pa.array(map(render, pieces), pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *new], [*kept, "restored_sha256", "text"])

    return made.mapInArrow(undo, schema)
