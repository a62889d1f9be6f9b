"""Near-duplicate documents: MinHash bands propose pairs, sequential Bayesian tests prune them, full sets confirm them.

A document is the set of its word shingles. Two documents are linked when the Jaccard similarity of their
sets reaches a threshold; linked documents form groups, of which one document is kept.

1. Each text becomes a sketch: set size, a digest of the whole set, one key per band of minima, and one byte
   of every minimum. Documents with equal digests collapse to one node before anything is compared.
2. Nodes that share a band key are candidates. Pairs are compared ``BATCH`` minima at a time, and dropped once
   the posterior probability that they reach the threshold falls under ``miss``. Survivors join their nodes to
   a candidate group; pairs already joined need no comparison, so a large bucket yields links, not all its pairs.
3. Every true link lies within one candidate group. There the same test runs again, with the texts at hand, and
   each survivor is confirmed on both full shingle sets. Confirmed links make the final groups.

A bucket or group above ``BLOCK`` nodes is cut into blocks that meet pairwise in separate tasks: no task holds all
of a popular group, and no pair is left out. For near copies of one template that work grows with the square of
their number, divided over tasks; exact copies cost nothing, as they collapse first.

Texts that are null, empty or white space have no shingles: they are linked with nothing and kept.
Rows may repeat; rows with the same id and the same set belong to one group. A row without an id joins only
the group of its exact copies. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import lgamma

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.llm.columns import unused_name
from opsframe.llm.components import connected_components
from opsframe.llm.words import shingle_set, slices, text_bytes
from opsframe.session import work_dir

# At the usual thresholds, of 80 percent and more, 25 bands of 5 minima miss fewer than one link in 20,000.
BANDS, ROWS = 25, 5
MINIMA = 192
BATCH = 32
BLOCK = 1024

_SKETCH = "doc_id long, text_key long, n_shingles long, digest binary, bands array<long>, signature binary"


@lru_cache(1)
def _multipliers() -> np.ndarray:
    return np.random.default_rng(20).integers(1, 2**63, MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each multiplicative hash function."""
    factors, least = _multipliers()[:, None], np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[None, start : start + 1024] * factors).min(axis=1), out=least)
    return least


def band_shape(percent: int) -> tuple[int, int]:
    """How many bands of how many minima find pairs of this similarity: lower thresholds need shorter bands, and more."""
    missed = lambda bands, rows: (1 - (percent / 100) ** rows) ** bands
    rows = next((n for n in range(ROWS, 1, -1) if missed(MINIMA // n, n) <= 1e-3), 1)
    return next((n for n in range(BANDS, MINIMA // rows) if missed(n, rows) <= 5e-5), MINIMA // rows), rows


def _band_keys(minima: np.ndarray, bands: int, rows: int) -> np.ndarray:
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(minima), bands)).copy()
    grid = minima[:, : bands * rows].reshape(len(minima), bands, rows)
    for row in range(rows):
        keys = (keys ^ grid[:, :, row]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def _sketcher(width: int, percent: int):
    bands, rows = band_shape(percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, digests, minima = [], [], np.zeros((batch.num_rows, MINIMA), np.uint64)
            for row, text in enumerate(text_bytes(batch, "text")):
                shingles = shingle_set(text, width)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                if len(shingles):
                    minima[row] = _minima(shingles)
            keys = pa.array(_band_keys(minima, bands, rows).ravel())
            # Middle bits: the top bits of a minimum are nearly always zero.
            marks = (minima >> np.uint64(24)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, len(keys) + 1, bands, dtype=np.int32), keys),
                    pa.array([x.tobytes() for x in marks], pa.binary()),
                ],
                ["doc_id", "text_key", "n_shingles", "digest", "bands", "signature"],
            )

    return sketch


@lru_cache(16)
def least_matches(similarity: float, miss: float) -> tuple[int, ...]:
    """For each number of compared batches, the fewest equal minima with which a pair stays a candidate.

    With a uniform prior, the similarity after ``m`` matches in ``n`` trials has a Beta(m + 1, n - m + 1)
    posterior; a pair is dropped when its mass above ``similarity`` is under ``miss``.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    bounds = []
    for n in range(BATCH, MINIMA + 1, BATCH):
        for m in range(n + 1):
            logs = m * np.log(grid) + (n - m) * np.log1p(-grid) + lgamma(n + 2) - lgamma(m + 1) - lgamma(n - m + 1)
            if np.exp(logs[grid >= similarity]).sum() / len(grid) >= miss:
                bounds.append(m)
                break
    return tuple(bounds)


def _link_within(keys: list[np.ndarray], block: np.ndarray, test) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs that join the rows of each task: neighbours at growing distance are tested unless already connected.

    ``keys`` are (key, low, high) sorted so that a task's rows are adjacent. If ``low`` and ``high`` differ, the
    task is about pairs between two blocks, and rows of one block are not compared again.
    """
    task = np.cumsum(np.concatenate([[False], np.logical_or.reduce([k[1:] != k[:-1] for k in keys])]))
    side = np.where(keys[1] == keys[2], -1, block)
    label, rows, shift = np.arange(len(task)), np.arange(len(task)), 0
    while len(rows):
        shift += 1
        rows = rows[rows + shift < len(task)]
        rows = rows[task[rows] == task[rows + shift]]
        open_ = (label[rows] != label[rows + shift]) & ((side[rows] < 0) | (side[rows] != side[rows + shift]))
        left, right = test(rows[open_], rows[open_] + shift)
        if not len(left):
            continue
        yield left, right
        while (apart := label[left] != label[right]).any():
            x, y = label[left[apart]], label[right[apart]]
            parent = np.arange(len(label))
            np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            label = parent[label]


def _whole_tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of sorted batches, cut only between tasks."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        if not table.num_rows:
            continue
        same = np.logical_and.reduce([(k := table.column(c).to_numpy()) == k[-1] for c in ("key", "low", "high")])
        whole = int(np.argmax(same))
        if whole:
            yield table.slice(0, whole)
        held = table.slice(whole)
    if held is not None and held.num_rows:
        yield held


def _linker(width: int, percent: int, miss: float, confirm: bool):
    bounds = least_matches(percent / 100, miss)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Texts are taken in slices and one at a time, so that a worker holds few of them beside their shingles.
        for table in _whole_tasks(slices(batches, "text", 8 << 20) if confirm else batches):
            if confirm:
                shingles = [shingle_set(x.as_py(), width) for x in table.column("text").cast(pa.binary())]
                # a repeated id may bring another text than the one that was sketched
                right_text = [xxhash.xxh3_128_digest(x.tobytes()) == d for x, d in zip(shingles, table.column("digest").to_pylist(), strict=True)]
                table = table.drop_columns("text").filter(pa.array(right_text, pa.bool_()))
                shingles = [x for x, right in zip(shingles, right_text, strict=True) if right]
            if table.num_rows < 2:
                continue
            marks = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, MINIMA)
            size = table.column("n_shingles").to_numpy()

            def test(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                fits = 100 * np.minimum(size[left], size[right]) >= percent * np.maximum(size[left], size[right])
                left, right = left[fits], right[fits]
                matches = np.zeros(len(left), np.int64)
                for step, bound in enumerate(bounds):
                    part = slice(step * BATCH, (step + 1) * BATCH)
                    matches += np.count_nonzero(marks[left, part] == marks[right, part], axis=1)
                    fits = matches >= bound
                    left, right, matches = left[fits], right[fits], matches[fits]
                if confirm:
                    alike = np.fromiter((_alike(shingles[x], shingles[y], percent) for x, y in zip(left, right, strict=True)), bool, len(left))
                    left, right = left[alike], right[alike]
                return left, right

            digests = table.column("digest").combine_chunks()
            for left, right in _link_within([table.column(c).to_numpy() for c in ("key", "low", "high")], table.column("block").to_numpy(), test):
                yield pa.RecordBatch.from_arrays([digests.take(pa.array(left)), digests.take(pa.array(right))], ["a", "b"])

    return link


def _alike(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    both = np.concatenate([left, right])
    both.sort()
    shared = np.count_nonzero(both[1:] == both[:-1])
    return 100 * shared >= percent * (len(both) - shared)


def _text_key():
    return F.xxhash64(F.col("text").cast("string")).alias("text_key")


def sketches(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """One sketch per row of ``docs(doc_id, text)``, with band keys that suit the threshold."""
    texts = docs.select(F.col("doc_id").cast("long"), _text_key(), F.col("text").cast("string"))
    return texts.mapInArrow(_sketcher(width, percent), _SKETCH)


def _links(members: DataFrame, link) -> DataFrame:
    """Run ``link`` over the members of each key, in blocks of about ``BLOCK`` that meet pairwise."""
    columns = [c for c in members.columns if c not in ("key", "members")]
    return (
        members
        .withColumn("blocks", F.ceil(F.col("members") / BLOCK).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", *columns)
        .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
        .mapInArrow(link, "a binary, b binary")
    )


def _shared(keyed: DataFrame) -> DataFrame:
    """The rows whose key other rows have too, with the number of ``members`` of the key."""
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("members")).filter("members > 1").checkpoint()
    return keyed.join(sizes, "key")


def near_groups(nodes: DataFrame, percent: int, miss: float) -> DataFrame:
    """Join nodes that share a band key and pass the sequential test: ``(node, root)``. Every true link lies inside a root."""
    keys = _shared(nodes.select("digest", F.explode("bands").alias("key")))
    members = keys.join(nodes.select("digest", "n_shingles", "signature"), "digest")
    return connected_components(_links(members, _linker(0, percent, miss, False)))


def confirmed_links(docs: DataFrame, nodes: DataFrame, groups: DataFrame, width: int, percent: int, miss: float) -> DataFrame:
    """Links ``(a, b)`` that hold on the full shingle sets and connect all that any link connects."""
    members = _shared(groups.select(F.xxhash64("root").alias("key"), F.col("node").alias("digest"))).join(
        nodes.select("digest", "doc_id", "text_key", "n_shingles", "signature"), "digest"
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), _text_key().alias("of_text"), F.col("text").cast("string"))
    # without ids, copies of a text cannot be told apart, and one is enough
    texts = texts.filter("id is not null").union(texts.filter("id is null").dropDuplicates(["of_text"]))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("of_text"))
    return _links(members.join(texts, same).drop("id", "of_text", "text_key"), _linker(width, percent, miss, True))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, miss: float = 1e-4) -> DataFrame:
    """Group near duplicates among ``docs(doc_id, text)``.

    ``width`` is the number of words in a shingle, ``percent`` the least Jaccard similarity of a link, and
    ``miss`` the chance at which the sequential test may drop a pair that would reach it.
    Returns one row per input row: ``doc_id, n_shingles, component_id, kept, text_key``.
    ``component_id`` is the smallest id in the group, and ``text_key`` tells apart the texts of a repeated id.
    """
    return _grouped(docs, width, percent, miss).drop("root")


def _grouped(docs: DataFrame, width: int, percent: int, miss: float = 1e-4) -> DataFrame:
    """The rows of ``near_duplicates`` with the ``root`` of their group, which also tells apart groups without any id."""
    work_dir(docs.sparkSession)
    drawn = sketches(docs, width, percent).checkpoint()
    filled = drawn.filter("n_shingles > 0")
    nodes = (
        filled.groupBy("digest")
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "n_shingles", "bands", "signature")).alias("one"))
        .select("digest", "one.doc_id", "one.text_key", "one.n_shingles", "one.bands", "one.signature")
        .checkpoint()
    )
    groups = near_groups(nodes, percent, miss)
    roots = connected_components(confirmed_links(docs, nodes, groups, width, percent, miss))
    grouped = nodes.select("digest", "doc_id").join(roots, nodes.digest == roots.node, "left").select("digest", "doc_id", F.coalesce("root", "digest").alias("root"))
    firsts = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(firsts, "root").select("digest", "root", "component_id").checkpoint()
    return drawn.join(named, "digest", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        F.col("doc_id").eqNullSafe(F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))).alias("kept"),
        "text_key", "root",
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group, the one with the smallest id, and return its row unchanged."""
    grouped = _grouped(docs, width, percent).checkpoint()
    in_groups = grouped.filter("n_shingles > 0")
    # Under a repeated id, several rows or texts of one group may carry the smallest id: all but one of them go too.
    key = F.struct("doc_id", "text_key")
    extra = in_groups.filter("kept").groupBy("root").agg(F.min(key).alias("first"), F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    others = in_groups.join(extra.select("root", "first"), "root").filter(F.col("kept") & (key != F.col("first")))
    dropped = in_groups.filter("not kept").select("doc_id", "text_key").union(others.select("doc_id", "text_key")).distinct()
    name = unused_name(docs, "text_key")
    keyed = docs.withColumn(name, _text_key())
    left = keyed.join(dropped, keyed.doc_id.eqNullSafe(dropped.doc_id) & (keyed[name] == dropped.text_key), "left_anti")
    if in_groups.filter("kept").groupBy("doc_id", "text_key").count().filter("count > 1").isEmpty():
        return left.drop(name)
    filled = F.length(F.trim(F.coalesce("text", F.lit("")))) > 0
    return left.filter(filled).dropDuplicates(["doc_id", name]).union(left.filter(~filled)).drop(name)
