"""Vector compression with product codes: each part of a vector becomes the number of its nearest codebook entry.

Components are scaled and floored to whole numbers, so distances, sums and results are exact and never depend on how
rows are spread over tasks. Codebooks start from the vectors with the smallest ids and are improved by rounds of
assignment and averaging.

Rows are stored once, in blocks. For each part position a block holds a metric tree of balls, built middle-out after
the anchors hierarchy: about the square root of the points become anchors, each new one the point farthest from its
own; anchors are merged upwards and divided further downwards. Every ball caches the sum and count of its points.
An assignment walks down the tree with a list of entries that may be nearest to some point of the ball. The triangle
inequality shortens the list, and children inherit it; a ball with one entry left belongs to it wholly, and its cached
sum is added without a look at its points. Equal distances keep both entries, down to the points, where the lower index wins.

Per round, a task returns one row for each entry it used, and the driver holds the codebooks alone: their size is fixed.

Rows without a vector, or with a null or non-finite component, are left out, and so are vectors of another length than
most. Scaled components beyond 2 ** 24 count as that. Repeated rows count each; nulls in other columns are kept.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsframe.session import work_dir

BLOCK_ROWS, LEAF_POINTS, LARGEST = 4096, 128, 1 << 24


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``x`` and of ``y``; exact for whole numbers."""
    return (x * x).sum(axis=1)[:, None] - 2 * (x @ y.T) + (y * y).sum(axis=1)


def _exact_type(dimensions: int, largest: int) -> type:
    """Doubles hold whole numbers below 2 ** 53 and multiply far faster than long integers."""
    return np.float64 if dimensions * (2 * largest) ** 2 < 2**53 else np.int64


def _anchors(points: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Up to ``count`` balls over ``points``: pivot, rows and radius of each."""
    pivots = [points.mean(axis=0)]
    owner, distance = np.zeros(len(points), np.int64), np.linalg.norm(points - pivots[0], axis=1)
    while len(pivots) < count:
        farthest = int(distance.argmax())
        if not distance[farthest]:
            break
        pivot = points[farthest]
        gaps = np.linalg.norm(np.array(pivots) - pivot, axis=1)
        # A point nearer to its anchor than half the way to the new one stays there.
        rows = np.flatnonzero(distance >= gaps[owner] / 2)
        new = np.linalg.norm(points[rows] - pivot, axis=1)
        closer = new < distance[rows]
        owner[rows[closer]], distance[rows[closer]] = len(pivots), new[closer]
        pivots.append(pivot)
    balls = ((pivot, np.flatnonzero(owner == nth)) for nth, pivot in enumerate(pivots))
    return [(pivot, rows, float(distance[rows].max())) for pivot, rows in balls if len(rows)]


class BallTree:
    """Balls over the rows of a block. ``order`` lists the rows so that each ball owns those from ``first`` to ``end``."""

    FIELDS = ("order", "pivot", "radius", "total", "first", "end", "left", "right")

    def __init__(self, **arrays: np.ndarray):
        self.arrays = arrays

    def __getattr__(self, name: str) -> np.ndarray:
        return self.arrays[name]

    @classmethod
    def build(cls, points: np.ndarray) -> BallTree:
        order: list[np.ndarray] = []
        balls: list[list] = []  # pivot, radius, first, end, left, right

        def grow(rows: np.ndarray, at: int) -> int:
            """Add the balls over ``rows``, which stand from position ``at``; return the number of the topmost."""
            anchors = _anchors(points[rows], int(np.ceil(np.sqrt(len(rows)))))
            # Merge the two balls that fit in the smallest common one, until one is left.
            pivots = np.array([pivot for pivot, _, _ in anchors])
            radii = np.array([radius for _, _, radius in anchors])
            trees: list = [mine for _, mine, _ in anchors]
            weights = np.array([len(mine) for mine in trees], np.float64)
            top = 0
            reach = np.linalg.norm(pivots[:, None] - pivots[None], axis=2) + radii[:, None] + radii
            np.fill_diagonal(reach, np.inf)
            for _ in range(len(anchors) - 1):
                a, b = sorted(divmod(int(reach.argmin()), len(anchors)))
                pivot = (pivots[a] * weights[a] + pivots[b] * weights[b]) / (weights[a] + weights[b])
                radius = float((np.linalg.norm(pivots[[a, b]] - pivot, axis=1) + radii[[a, b]]).max())
                trees[a] = (trees[a], pivots[a].copy(), radii[a], trees[b], pivots[b], radii[b])
                pivots[a], radii[a], weights[a] = pivot, radius, weights[a] + weights[b]
                reach[b] = reach[:, b] = np.inf
                others = np.isfinite(reach[a])
                reach[a, others] = np.linalg.norm(pivots[others] - pivot, axis=1) + radii[others] + radius
                reach[others, a] = reach[a, others]
                top = a

            def lay(tree, pivot, radius: float, at: int) -> int:
                """Number the balls of a merged tree, and divide anchors that own many points."""
                if isinstance(tree, tuple):
                    left = lay(*tree[:3], at)
                    right = lay(*tree[3:], balls[left][3])
                    balls.append([pivot, radius, at, balls[right][3], left, right])
                elif len(tree) > LEAF_POINTS and radius > 0 and len(anchors) > 1:
                    return grow(rows[tree], at)
                else:
                    order.append(rows[tree])
                    balls.append([pivot, radius, at, at + len(tree), -1, -1])
                return len(balls) - 1

            return lay(trees[top], pivots[top], radii[top], at)

        grow(np.arange(len(points)), 0)
        rows = np.concatenate(order)
        pivot, radius, first, end, left, right = (np.array(x) for x in zip(*balls, strict=True))
        sums = np.vstack([np.zeros(points.shape[1], np.int64), np.cumsum(points[rows].astype(np.int64), axis=0)])
        return cls(order=rows, pivot=pivot, radius=radius, total=sums[end] - sums[first], first=first, end=end, left=left, right=right)

    def save(self) -> bytes:
        file = io.BytesIO()
        np.savez(file, **self.arrays)
        return file.getvalue()

    @classmethod
    def load(cls, data: bytes) -> BallTree:
        with np.load(io.BytesIO(data)) as file:
            return cls(**{name: file[name] for name in cls.FIELDS})

    def owners(self, points: np.ndarray, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray | int, int | None]]:
        """Rows with their nearest entries. Of a wholly owned ball, the entry comes as one number, with the ball's."""
        balls, lists = np.array([len(self.first) - 1]), np.ones((1, len(entries)), bool)
        while len(balls):
            distance = np.sqrt(np.maximum(_squares(self.pivot[balls], entries.astype(np.float64)), 0))
            distance[~lists] = np.inf
            # Farther from every point of the ball than the entry nearest to its pivot; the slack covers rounding.
            bound = distance.min(axis=1) + 2 * self.radius[balls]
            lists = distance <= (bound * (1 + 1e-9) + 1e-3)[:, None]
            alone, leaf = lists.sum(axis=1) == 1, self.left[balls] < 0
            for ball, entry in zip(balls[alone].tolist(), lists[alone].argmax(axis=1).tolist(), strict=True):
                yield self.order[self.first[ball] : self.end[ball]], entry, ball
            for ball, near in zip(balls[leaf & ~alone].tolist(), lists[leaf & ~alone], strict=True):
                rows, near = self.order[self.first[ball] : self.end[ball]], np.flatnonzero(near)
                yield rows, near[_squares(points[rows], entries[near]).argmin(axis=1)], None
            inner = ~alone & ~leaf
            balls, lists = np.concatenate([self.left[balls[inner]], self.right[balls[inner]]]), np.vstack([lists[inner]] * 2)


def _to_blocks(whole: str, parts: int, scale: int, kept: list[str]):
    def block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                rows = batch.slice(at, BLOCK_ROWS)
                vectors = rows.column(whole).flatten().to_numpy().reshape(rows.num_rows, -1)
                points = np.clip(np.floor(vectors * scale), -LARGEST, LARGEST).astype(np.int32)
                trees = [BallTree.build(part.astype(np.float64)).save() for part in np.array_split(points, parts, axis=1)]
                inputs = pa.StructArray.from_arrays([rows.column(c) for c in kept], fields=[rows.schema.field(c) for c in kept])
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, rows.num_rows], pa.int32()), inputs), pa.array([points.tobytes()]), pa.array([trees], pa.list_(pa.binary()))],
                    ["inputs", "points", "trees"],
                )

    return block


def _parts(row, codebooks: list[np.ndarray]) -> Iterator[tuple[np.ndarray, BallTree, np.ndarray]]:
    """Points, tree and entries of each part position of a stored block."""
    largest = max(int(np.abs(entries).max()) for entries in codebooks)
    points = np.frombuffer(row["points"].as_py(), np.int32).reshape(-1, sum(entries.shape[1] for entries in codebooks))
    largest = max(largest, int(np.abs(points).max()))
    for part, tree, entries in zip(np.array_split(points, len(codebooks), axis=1), row["trees"], codebooks, strict=True):
        kind = _exact_type(entries.shape[1], largest)
        yield part.astype(kind), BallTree.load(tree.as_py()), entries.astype(kind)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield {name: batch.column(name)[at] for name in batch.schema.names}


def _summer(codebooks):
    """Sum and count of the points that each entry owns, over all blocks of a task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = codebooks.value
        totals, counts = [np.zeros(x.shape, np.int64) for x in entries], [np.zeros(len(x), np.int64) for x in entries]
        for row in _blocks(batches):
            for total, count, (points, tree, nearest) in zip(totals, counts, _parts(row, entries), strict=True):
                for rows, owner, ball in tree.owners(points, nearest):
                    if ball is None:
                        np.add.at(total, owner, points[rows].astype(np.int64))
                        np.add.at(count, owner, 1)
                    else:
                        total[owner] += tree.total[ball]
                        count[owner] += len(rows)
        used = [(part, entry, int(count[entry]), total[entry].tolist()) for part, (total, count) in enumerate(zip(totals, counts, strict=True)) for entry in np.flatnonzero(count).tolist()]
        if used:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*used, strict=True), (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64())), strict=True)],
                ["part", "entry", "points", "total"],
            )

    return add


def _coder(codebooks, names: list[str]):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _blocks(batches):
            inputs = row["inputs"].values
            codes, errors = np.empty((len(inputs), len(codebooks.value)), np.uint8), np.zeros(len(inputs), np.int64)
            for part, (points, tree, entries) in enumerate(_parts(row, codebooks.value)):
                for rows, owner, _ in tree.owners(points, entries):
                    codes[rows, part] = owner
                apart = points - entries[codes[:, part]]
                errors += (apart * apart).sum(axis=1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*inputs.flatten(), pa.array([x.tobytes().hex() for x in codes]), pa.array(errors)], names)

    return code


def codebook_digest(codebooks: list[np.ndarray]) -> str:
    """The SHA-256 of all entries' components by part, entry and position, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(str(x) for entries in codebooks for x in entries.ravel().tolist()).encode()).hexdigest()


def compress_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024
) -> tuple[DataFrame, str]:
    """Code every vector by its nearest entry in each of ``parts`` codebooks of up to 256 ``entries``.

    Returns the rows with ``code`` (two hex digits a part) and ``error`` (squared distance, summed over parts) in place
    of the vector, and the codebooks' digest. Columns named ``code`` or ``error`` are replaced. A length that ``parts``
    does not divide gives the first parts one component more.
    """
    spark = vectors.sparkSession
    work_dir(spark)
    kept = [c for c in vectors.columns if c not in (vector_column, "code", "error")]
    vector = F.col(vector_column).cast("array<double>")
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.filter(sound).select(*kept, vector.alias(vector_column))
    schema = T.StructType([rows.schema[c] for c in kept])
    coded_schema = T.StructType([*schema, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    length = rows.filter(F.size(vector_column) > 0).groupBy(F.size(vector_column).alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], coded_schema), codebook_digest([])
    rows = rows.filter(F.size(vector_column) == length["n"])
    first = np.array([r[0] for r in rows.orderBy(F.col(id_column).asc_nulls_last(), vector_column).limit(entries).select(vector_column).collect()])
    codebooks = np.array_split(np.clip(np.floor(first * scale), -LARGEST, LARGEST).astype(np.int64), parts, axis=1)

    stored = T.StructType().add("inputs", T.ArrayType(schema)).add("points", "binary").add("trees", T.ArrayType(T.BinaryType()))
    blocks = rows.mapInArrow(_to_blocks(vector_column, parts, scale, kept), stored).checkpoint()
    width = max(x.shape[1] for x in codebooks)
    for _ in range(rounds):
        sums = blocks.select("points", "trees").mapInArrow(_summer(spark.sparkContext.broadcast(codebooks)), "part int, entry int, points long, total array<long>")
        found = sums.groupBy("part", "entry").agg(F.sum("points"), *(F.sum(F.get("total", F.lit(nth))) for nth in range(width))).collect()
        for part, entry, points, *total in found:
            codebooks[part][entry] = [x // points for x in total[: codebooks[part].shape[1]]]
    coded = blocks.mapInArrow(_coder(spark.sparkContext.broadcast(codebooks), coded_schema.names), coded_schema)
    return coded, codebook_digest(codebooks)
