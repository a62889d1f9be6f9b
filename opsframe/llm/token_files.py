"""Token files: the ids of tokenized documents in as few bits each as the vocabulary needs.

A file is a run of blocks and an index. A block holds the packed ids of whole documents; eight ids fill ``bits`` bytes,
so any range of ids is unpacked by a few numpy operations. The index, an Arrow table at the file's end, names the
documents with their places and the byte offset of each block, so a reader that maps a file into memory touches only
the blocks that it needs (``TokenFile``).

Documents stand in ascending order of their ids over all files: those without an id first, repeated ids side by side.
Files go through Spark's text writer, so they land on any file system that Spark can write to, and a task that is
lost is written again. A file holds ``blocks`` blocks of about ``BLOCK_IDS`` ids; only a document longer than that
makes a block longer. A table without rows gives no documents back.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from opsframe.llm.tokens import encoded, read_model

BLOCK_IDS, FILE_BLOCKS = 1 << 18, 64

# The end of a file: the index's length, a mark, and the line feed that the writer puts after every block.
_TAIL = struct.Struct("<Q8sc")
_MARK = b"TOKENIDS"


def _bytes_of(nth: int, bits: int) -> tuple[int, int, int]:
    """Where the nth of eight packed ids lies: its first byte, the byte after its last, and the bits before it."""
    return nth * bits // 8, -(-(nth + 1) * bits // 8), nth * bits % 8


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Ids below ``2 ** bits``, lowest bit first; the last group of eight is filled up with zeros."""
    groups = np.zeros((-(-len(ids) // 8), 8), np.uint64)
    groups.ravel()[: len(ids)] = ids
    packed = np.zeros((len(groups), bits), np.uint8)
    for nth in range(8):
        first, end, shift = _bytes_of(nth, bits)
        values = groups[:, nth] << np.uint64(shift)
        for byte in range(first, end):
            packed[:, byte] |= (values >> np.uint64(8 * (byte - first))).astype(np.uint8)
    return packed.tobytes()


def unpack_ids(packed, bits: int, start: int, count: int) -> np.ndarray:
    """The ``count`` ids from position ``start`` of a block; ``packed`` is any buffer, and only their bytes are read."""
    skipped = start // 8
    groups = -(-(start + count) // 8) - skipped
    data = np.frombuffer(packed, np.uint8, groups * bits, skipped * bits).reshape(groups, bits)
    ids = np.empty((groups, 8), np.uint32)
    for nth in range(8):
        first, end, shift = _bytes_of(nth, bits)
        values = np.zeros(groups, np.uint64)
        for byte in range(first, end):
            values |= data[:, byte].astype(np.uint64) << np.uint64(8 * (byte - first))
        ids[:, nth] = (values >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return ids.ravel()[start - 8 * skipped :][:count]


class TokenFile:
    """Random access to one file's ids, from its bytes or a memory map of it."""

    def __init__(self, data):
        self.data = memoryview(data)
        index_bytes, mark, _ = _TAIL.unpack(self.data[-_TAIL.size :])
        if mark != _MARK:
            raise ValueError("not a token file, or its end is missing")
        end = len(self.data) - _TAIL.size
        self.documents = pa.ipc.open_stream(self.data[end - index_bytes : end]).read_all()
        known = self.documents.schema.metadata
        self.bits, self.task, self.number = (int(known[key]) for key in (b"bits", b"task", b"number"))
        self.offsets, self.firsts = (np.frombuffer(known[key], np.int64) for key in (b"offsets", b"firsts"))

    @property
    def size(self) -> int:
        """All ids of the file."""
        return int(self.firsts[-1])

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start`` of the file."""
        parts, end = [], min(start + count, self.size)
        block = int(np.searchsorted(self.firsts, start, "right")) - 1
        while start < end:
            upto = min(end, int(self.firsts[block + 1]))
            parts.append(unpack_ids(self.data[self.offsets[block] :], self.bits, start - int(self.firsts[block]), upto - start))
            start, block = upto, block + 1
        return np.concatenate(parts) if parts else np.empty(0, np.uint32)

    def document(self, row: int) -> np.ndarray:
        """The ids of the nth document of the file."""
        return self.ids(self.documents["start"][row].as_py(), self.documents["n_tokens"][row].as_py())


def _index(docs: list, id_type: pa.DataType, sizes: list[int], firsts: list[int], offsets: list[int], **named: int) -> bytes:
    starts = np.cumsum([0, *sizes])
    known = {key: str(value) for key, value in named.items()} | {"firsts": np.array(firsts, np.int64).tobytes(), "offsets": np.array(offsets, np.int64).tobytes()}
    table = pa.table({"doc_id": pa.array(docs, id_type), "start": starts[:-1], "n_tokens": np.array(sizes, np.int64)}).replace_schema_metadata(known)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    index = sink.getvalue().to_pybytes()
    return index + _TAIL.pack(len(index), _MARK, b"\n")[:-1]


def _writer(model, end_id: int, bits: int, blocks: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, id_type = TaskContext.get().partitionId(), 0, pa.null()
        docs, sizes, firsts, offsets, held, n_held = [], [], [0], [0], [], 0
        row = lambda value: pa.RecordBatch.from_arrays([pa.array([value], pa.binary())], ["value"])

        def block() -> pa.RecordBatch:
            packed = pack_ids(np.frombuffer(b"".join(held), np.uint32), bits)
            firsts.append(firsts[-1] + n_held)
            offsets.append(offsets[-1] + len(packed) + 1)
            return row(packed)

        def index() -> pa.RecordBatch:
            return row(_index(docs, id_type, sizes, firsts, offsets, bits=bits, task=task, number=number))

        for batch, found in encoded(batches, model.value, end_id):
            id_type = batch.column("doc_id").type
            for doc, ids in zip(batch.column("doc_id").to_pylist(), found, strict=True):
                docs.append(doc)
                sizes.append(len(ids) // 4)
                held.append(ids)
                n_held += sizes[-1]
                if n_held >= BLOCK_IDS:
                    yield block()
                    held, n_held = [], 0
                    if len(firsts) > blocks:
                        yield index()
                        docs, sizes, firsts, offsets, number = [], [], [0], [0], number + 1
        if held:
            yield block()
        # The writer starts a new file after every ``blocks`` blocks and an index, so the last file may be shorter.
        if docs:
            yield index()

    return write


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, blocks: int = FILE_BLOCKS) -> None:
    """Tokenize ``docs(doc_id, text)``, close each document with ``end_id``, and write all ids as token files under ``path``."""
    from tokenizers import Tokenizer

    model = read_model(tokenizer_file)
    bits = max(Tokenizer.from_str(model).get_vocab_size(with_added_tokens=True) - 1, end_id, 1).bit_length()
    # Texts are sorted rather than ids, as Spark reads the rows twice to find even ranges. The hash parts the rows of an
    # id that repeats very often.
    ordered = docs.select("doc_id", F.col("text").cast("string")).orderBy("doc_id", F.xxhash64("text"))
    write = _writer(docs.sparkSession.sparkContext.broadcast(model), end_id, bits, blocks)
    written = ordered.mapInArrow(write, "value binary").select(F.col("value").cast("string"))
    written.write.option("lineSep", "\n").option("maxRecordsPerFile", blocks + 1).text(path)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = [TokenFile(x.as_buffer()) for x in batch.column("content")]
        numbers = [[f.task for f in files], [f.number for f in files], [f.size for f in files]]
        yield pa.RecordBatch.from_arrays([batch.column("path"), *(pa.array(x, pa.int64()) for x in numbers)], ["path", "task", "number", "size"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, before in zip(batch.column("content"), batch.column("before").to_pylist(), strict=True):
            file, row = TokenFile(content.as_buffer()), 0
            starts = file.documents["start"].to_numpy()
            for first, end in zip(file.firsts[:-1].tolist(), file.firsts[1:].tolist(), strict=True):
                upto = int(np.searchsorted(starts, end))
                part = file.documents.slice(row, upto - row).combine_chunks()
                places = np.append(starts[row:upto], end) - first
                ids = pa.Array.from_buffers(pa.binary(), upto - row, [None, pa.py_buffer((4 * places).astype(np.int32)), pa.py_buffer(file.ids(first, end - first))])
                columns = [part["doc_id"].combine_chunks(), pa.array(starts[row:upto] + before), part["n_tokens"].combine_chunks(), ids]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])
                row = upto


def read_token_files(spark: SparkSession, path: str, id_type: str = "long") -> DataFrame:
    """The documents of all token files under ``path``: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before this one, over all files; ``ids`` holds little-endian unsigned
    32-bit numbers. ``id_type`` is the type that ``doc_id`` had when it was written.
    """
    files = spark.read.format("binaryFile").load(path).filter("length > 0").select("path", "content")
    sizes = files.mapInArrow(_sizes, "path string, task long, number long, size long")
    earlier = Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)
    # One short row a file.
    before = sizes.select("path", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    schema = StructType().add("doc_id", id_type).add("start", "long").add("n_tokens", "long").add("ids", "binary")
    return files.join(F.broadcast(before), "path").select("content", "before").mapInArrow(_read, schema)
