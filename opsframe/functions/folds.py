"""Fold each key's rows in order, in even tasks, however many rows one key has.

Rows are sorted over ranges of key and order, so a large key spreads over many tasks. A first pass reduces what each task
holds of its last key to one summary. The driver chains these summaries, one for each task, into the state in which
the following task starts; a second pass then produces the results. Both passes read the same stored rows.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from opsframe.session import work_dir


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            yield from batch.slice(at, 256).to_pylist()


def fold_in_order(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    summarize: Callable[[Iterator[dict]], Any],
    chain: Callable[[Any, Any], Any],
    fold: Callable[[Any, Iterator[dict], bool], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Results of ``fold(state, rows, ends)`` for each key's rows, in order.

    A key may reach over several tasks. ``state`` is then what came before, else None, and ``ends`` tells whether these
    are its last rows. ``summarize(rows)`` reduces a run of rows, and ``chain(state, summary)`` gives the state after it.
    Summaries and states must be small and not grow with the number of rows.
    """
    work_dir(rows.sparkSession)
    placed = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order).checkpoint()
    key_of = lambda row: tuple(row[k] for k in keys)

    edges = placed.groupBy(F.spark_partition_id().alias("task")).agg(F.min(F.struct(*keys)).alias("first"), F.max(F.struct(*keys)).alias("last"))
    spans = sorted((r["task"], tuple(r["first"]), tuple(r["last"])) for r in edges.collect())
    # Tasks whose last key goes on in the next one that has rows.
    cut = {task: following for (task, _, last), (following, first, _) in zip(spans, spans[1:], strict=False) if last == first}
    lasts = {task: last for task, _, last in spans if task in cut}

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        if task in cut:
            summary = summarize(row for row in _rows(batches) if key_of(row) == lasts[task])
            yield pa.RecordBatch.from_pydict({"task": pa.array([task], pa.int32()), "summary": pa.array([pickle.dumps(summary)], pa.binary())})

    states: dict[int, Any] = {}
    if cut:
        whole = {task for task, first, last in spans if first == last}
        found = {r["task"]: pickle.loads(r["summary"]) for r in placed.mapInArrow(reduce, "task int, summary binary").collect()}
        for task in sorted(cut):
            states[cut[task]] = chain(states.get(task) if task in whole else None, found[task])
    started = rows.sparkSession.sparkContext.broadcast(states)
    made = to_arrow_schema(StructType.fromDDL(schema))

    def produce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, out = TaskContext.get().partitionId(), []
        state = started.value.get(task)
        for key, group in groupby(_rows(batches), key_of):
            for result in fold(state, group, lasts.get(task) != key):
                out.append(result)
                if len(out) == 1024:
                    yield pa.RecordBatch.from_pylist(out, made)
                    out = []
            state = None
        if out:
            yield pa.RecordBatch.from_pylist(out, made)

    return placed.mapInArrow(produce, schema)
