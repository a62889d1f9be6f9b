"""Nearest neighbours by multi-index hashing over learned binary codes.

A rotation learned from a bounded sample turns each vector into ``BITS`` bits whose Hamming distance follows the
angle. Codes are cut into ``PARTS`` substrings and every block of rows is indexed by each substring. If two codes
differ in at most r bits, some substring differs in at most r / PARTS bits; probing those buckets finds every code
within the radius. Found rows are ranked by their exact cosine, in double precision on the original vectors.

The radius is the distance that holds ``reach`` of the true neighbours in the sample. In the whole table neighbours
are closer than in a sample of it, so fewer are missed there. Where a block holds fewer than ``k`` codes within the
radius, the radius widens until it holds ``k``.

Every row is indexed. Queries meet rows block by block, and each meeting returns at most ``k`` rows a query, so a
vector that many rows share makes no task or result larger. Vectors that are null, zero, of another length than most,
or hold null or non-finite components take no part. Equal rows count once, and a query never finds its own id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from opsframe.session import work_dir

BITS, PARTS = 64, 4

_BLOCK = "ids binary, vectors binary, codes binary"


def learn_rotation(sample: np.ndarray, rounds: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection whose signs lose least of the sample's directions (iterative quantization)."""
    centre = sample.mean(axis=0)
    _, _, axes = np.linalg.svd(sample - centre, full_matrices=False)
    basis = axes[:BITS].T
    flat = np.zeros((len(sample), BITS))
    flat[:, : basis.shape[1]] = (sample - centre) @ basis
    rotation = np.linalg.qr(np.random.default_rng(3).normal(size=(BITS, BITS)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(flat @ rotation > 0, 1.0, -1.0).T @ flat)
        rotation = (left @ right).T
    return centre, basis @ rotation[: basis.shape[1]]


def encode(vectors: np.ndarray, centre: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """The codes of unit vectors, as ``PARTS`` 16-bit substrings each."""
    return np.packbits((vectors - centre) @ projection > 0, axis=1).view(np.uint16)


def _distances(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ code).sum(axis=-1, dtype=np.int64)


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_radius(sample: np.ndarray, codes: np.ndarray, k: int, reach: float, queries: int = 300) -> int:
    """The Hamming radius that holds the share ``reach`` of true neighbours within the sample."""
    found = []
    for row in range(min(queries, len(sample))):
        nearness = sample @ sample[row]
        nearness[row] = -np.inf
        nearest = np.argsort(-nearness)[: min(k, len(sample) - 1)]
        found.append(_distances(codes[nearest], codes[row]))
    return int(np.ceil(np.quantile(np.concatenate(found), reach))) if len(sample) > 1 else BITS


class CodeIndex:
    """One block of codes, with its rows listed by the value of each substring."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.buckets = []
        for part in range(PARTS):
            order = np.argsort(codes[:, part], kind="stable")
            values, starts = np.unique(codes[order, part], return_index=True)
            self.buckets.append((values, order, np.append(starts, len(order))))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), bool)
        for part, (values, order, starts) in enumerate(self.buckets):
            near = np.bitwise_count(values ^ code[part]) <= radius // PARTS
            found[order[np.repeat(near, np.diff(starts))]] = True
        rows = np.flatnonzero(found)
        return rows[_distances(self.codes[rows], code) <= radius]


def _to_blocks(model):
    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
                codes = encode(_units(vectors), *model.value)
                parts = (batch.column("id").to_numpy(), vectors, codes)
                yield pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(x).tobytes()]) for x in parts], ["ids", "vectors", "codes"])

    return block


def _searcher(k: int, radius: int, dimensions: int):
    def read(row: dict, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = np.frombuffer(row[f"{side}ids"], np.int64)
        vectors = np.frombuffer(row[f"{side}vectors"], np.float64).reshape(-1, dimensions)
        return ids, vectors, np.frombuffer(row[f"{side}codes"], np.uint16).reshape(-1, PARTS)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, index, lengths = None, None, None
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids, vectors, codes = read(row, "")
                if row["codes"] != last:
                    last, index, lengths = row["codes"], CodeIndex(codes), np.sqrt((vectors * vectors).sum(axis=1))
                found: list[tuple[np.ndarray, ...]] = []
                for query, vector, code in zip(*read(row, "query_"), strict=True):
                    reach, rows = radius, index.within(code, radius)
                    while np.count_nonzero(ids[rows] != query) < k and reach < BITS:
                        reach += PARTS
                        rows = index.within(code, reach)
                    rows = rows[ids[rows] != query]
                    scores = (vectors[rows] * vector).sum(axis=1) / (lengths[rows] * np.sqrt((vector * vector).sum()))
                    best = np.lexsort((ids[rows], -scores))[:k]
                    found.append((np.full(len(best), query), ids[rows[best]], scores[best]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    return search


def nearest_neighbours(
    vectors: DataFrame, is_query, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding",
    sample: int = 10_000, reach: float = 0.98,
) -> DataFrame:
    """For each row that meets ``is_query``, the ``k`` nearest other rows: ``query_id, rank, vec_id, score``.

    ``sample`` bounds the rows from which rotation and radius are learned, chosen by a hash of their ids.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_column).cast("array<double>")
    sound = F.col("id").isNotNull() & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"), is_query.alias("asks")).filter(sound)
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    work_dir(spark)
    rows = rows.filter(F.size("vector") == length["n"]).distinct().checkpoint()
    drawn = rows.orderBy(F.xxhash64("id"), "id").limit(sample).select("vector").toPandas()
    units = _units(np.array(drawn.vector.tolist(), np.float64))
    model = learn_rotation(units)
    radius = learn_radius(units, encode(units, *model), k, reach)

    blocks = _to_blocks(spark.sparkContext.broadcast(model))
    index = rows.select("id", "vector").mapInArrow(blocks, _BLOCK)
    asking = rows.filter("asks").select("id", "vector")
    # Every block of queries visits every block of rows, so queries travel in few full blocks.
    asked = asking.repartition(asking.count() // 4096 + 1).mapInArrow(blocks, _BLOCK)
    # Blocks of queries against blocks of rows: few rows on either side, each holding thousands of vectors.
    met = asked.select(*(F.col(c).alias(f"query_{c}") for c in asked.columns)).crossJoin(index)
    found = met.mapInArrow(_searcher(k, radius, length["n"]), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
