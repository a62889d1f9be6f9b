"""Pack tokenized documents into as few fixed-size training sequences as possible.

Lengths are whole numbers up to the sequence size, so the packing problem is the table of how many pieces have
each length: at most ``size`` rows for any corpus. That table alone is solved on the driver, into patterns
("these lengths share a sequence, this many times"):

1. Dominance reduction after Martello and Toth: where some set of pieces provably does as well as every other set
   with the same longest piece, as an exact fit does, it is fixed for good and leaves the instance.
2. What remains is packed longest first, each piece into the fullest sequence with room for it.

Pieces find their places by their rank among pieces of the same length. Ranks are counted per partition and length,
so a length that many documents share stays spread over tasks.

A null or empty text is a document of the end token alone. Rows may repeat; each is packed. Other columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from opsframe.llm.columns import unused_name
from opsframe.llm.tokens import encoded, read_model
from opsframe.session import work_dir

_PIECES = (("piece", "integer"), ("start", "long"), ("length", "long"), ("ids", "binary"))


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenize ``docs(doc_id, text)``, end each document with ``end_id``, and cut it into pieces of at most ``size`` ids.

    The tokenizer file is read by the driver and sent to the executors; it must be one that drops white space.
    Returns ``doc_id, piece, start, length, ids``; ``ids`` holds little-endian unsigned 32-bit numbers.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(tokenizer_file))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in encoded(batches, model.value, end_id):
            rows = [
                (row, piece, at // 4, min(len(ids) - at, 4 * size) // 4, ids[at : at + 4 * size])
                for row, ids in enumerate(found) for piece, at in enumerate(range(0, len(ids), 4 * size))
            ]
            row, *columns = zip(*rows, strict=True)
            types = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["doc_id", *(name for name, _ in _PIECES)],
            )

    texts = docs.select("doc_id", F.col("text").cast("string"))
    schema = StructType([texts.schema["doc_id"]])
    for name, kind in _PIECES:
        schema = schema.add(name, kind)
    return texts.mapInArrow(cut, schema)


class _Stock:
    """How many pieces of each length are left to pack."""

    def __init__(self, counts: dict[int, int]):
        self.left = {n: c for n, c in counts.items() if c > 0}
        self.lengths = sorted(self.left)

    def take(self, length: int, count: int) -> None:
        self.left[length] -= count
        if not self.left[length]:
            del self.left[length]
            self.lengths.remove(length)

    def largest_up_to(self, room: int) -> int | None:
        at = bisect_right(self.lengths, room)
        return self.lengths[at - 1] if at else None

    def two_smallest(self) -> int:
        first = self.lengths[0]
        return 2 * first if self.left[first] > 1 else first + self.lengths[1] if len(self.lengths) > 1 else 2**62


def dominant_sets(stock: _Stock, size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Fix sets that dominate every other set with their longest piece, and take them out of the stock."""
    fixed, changed = [], True
    while changed:
        changed = False
        for length in sorted(stock.left, reverse=True):
            while count := stock.left.get(length, 0):
                room = size - length
                partner = stock.largest_up_to(room)
                if partner == length and count == 1:
                    partner = stock.largest_up_to(length - 1)
                # With an exact fit, or room for one more piece at most, the largest partner is as good as any set.
                # Taking pieces away only makes this truer, so it holds for all equal pairs at once.
                if partner is not None and partner != room and stock.two_smallest() <= room:
                    break
                repeats = count if partner is None else count // 2 if partner == length else min(count, stock.left[partner])
                stock.take(length, repeats)
                if partner is not None:
                    stock.take(partner, repeats)
                fixed.append((repeats, (length,) if partner is None else (length, partner)))
                changed = True
    return fixed


def best_fit(stock: _Stock, size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Pack the stock longest first, always into the fullest sequences with room; equal sequences are handled together."""
    open_: dict[int, list[tuple[int, tuple[int, ...]]]] = {size: []}
    rooms = 0  # bit r is set while there are open sequences with room for r more tokens
    for length in sorted(stock.left, reverse=True):
        count = stock.left[length]
        while count:
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                number, content = open_[room].pop()
                if not open_[room]:
                    rooms &= ~(1 << room)
            else:
                room, number, content = size, count, ()
            each = min(room // length, count)
            filled = min(number, count // each)
            count -= filled * each
            for left, bins, items in ((room - each * length, filled, content + (length,) * each), (room, number - filled, content)):
                if bins and items:
                    open_.setdefault(left, []).append((bins, items))
                    rooms |= 1 << left
    return [entry for entries in open_.values() for entry in entries]


def patterns(counts: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Sequences that hold all pieces, as (number of equal sequences, lengths in each)."""
    stock = _Stock(counts)
    return dominant_sets(stock, size) + best_fit(stock, size)


def _places(plan: list[tuple[int, tuple[int, ...]]]) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length: the ranks at which runs of equal places begin, and each run's first sequence, offset and number per sequence."""
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for number, items in plan:
        offset = 0
        for length in dict.fromkeys(items):
            each = items.count(length)
            rank = ranks.get(length, 0)
            runs.setdefault(length, []).append((rank, sequence, offset, each))
            ranks[length] = rank + number * each
            offset += each * length
        sequence += number
    return {length: tuple(np.array(x, np.int64) for x in zip(*found, strict=True)) for length, found in runs.items()}


def _placer(places):
    """The sequence and offset of a piece by its length and its rank among pieces of that length."""

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        lengths, ranks = lengths.to_numpy(), ranks.to_numpy()
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            starts, sequences, offsets, each = places.value[length]
            run = np.searchsorted(starts, ranks[rows], "right") - 1
            bins, within = np.divmod(ranks[rows] - starts[run], each[run])
            sequence[rows], offset[rows] = sequences[run] + bins, offsets[run] + within * length
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return place


def pack(pieces: DataFrame, size: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``size``; columns so named are replaced.

    The rows are written to the checkpoint folder first, so that counts and ranks see the same partitions. Other
    columns, such as the token ids, are sorted along with them but never leave the JVM.
    """
    work_dir(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns
    part, nth, before, place = (unused_name(pieces, name) for name in ("part", "nth", "before", "place"))
    stored = pieces.checkpoint().withColumn(part, F.spark_partition_id())
    counts = stored.groupBy(part, "length").agg(F.count(F.lit(1)).alias("pieces")).checkpoint()
    totals = {row["length"]: row["pieces"] for row in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    if not totals:
        return stored.select(*names, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    places = pieces.sparkSession.sparkContext.broadcast(_places(patterns(totals, size)))
    earlier = Window.partitionBy("length").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select(part, "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias(before))
    ranked = stored.withColumn(nth, F.row_number().over(Window.partitionBy(part, "length").orderBy(part))).join(firsts, [part, "length"])
    placed = ranked.withColumn(place, _placer(places)("length", F.col(before) + F.col(nth) - 1))
    return placed.select(*names, f"{place}.sequence_id", f"{place}.offset")
