"""Chat records of many layouts as canonical turns, and turns as training text with a loss mask.

Each record's nested field paths are hashed. The hash selects a declarative layout, which names where roles and texts
stand; a record whose fields fit no layout is returned with its paths, not dropped. So a new source needs a new
layout, not new code, and a source that changes its fields is noticed at once.

The template marks turns with control strings. Their common opening ``<|`` is escaped inside texts and roles, so no
text can forge a turn, and reading a formatted turn gives back exactly what went in. A conversation stays one row per
turn throughout, however long it is; joined in order, the rows are the training text.

A null role or text is an empty one. Turns are ordered by position (nulls first), then role and text, so repeated
positions have a fixed order. Records that are null, or no JSON objects, have no fields and fit no layout.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Layout:
    """Fields of one kind of record, and the turns they hold.

    A turn is ``(role, path of the text)`` or, for a list of messages, ``(path of the role, path of the text)`` with
    ``[]`` after the list's name. Several text paths joined by ``+`` are put together with blank lines between.
    """

    name: str
    turns: tuple[tuple[str, str], ...]
    required: frozenset[str]
    optional: frozenset[str] = frozenset()

    def fingerprints(self) -> Iterator[str]:
        for size in range(len(self.optional) + 1):
            for some in combinations(sorted(self.optional), size):
                yield fingerprint(self.required | set(some))


def fingerprint(paths: frozenset[str] | set[str]) -> str:
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()


LAYOUTS = (
    Layout("turn", (("role", "text"),), frozenset(("role", "text"))),
    Layout("messages", (("messages[].role", "messages[].content"),), frozenset(("messages[].role", "messages[].content"))),
    Layout("shared", (("conversations[].from", "conversations[].value"),), frozenset(("conversations[].from", "conversations[].value")), frozenset(("id",))),
    Layout("instruction", (("=system", "system"), ("=user", "instruction+input"), ("=assistant", "output")), frozenset(("instruction", "output")), frozenset(("input", "system"))),
    Layout("prompt", (("=user", "prompt"), ("=assistant", "response")), frozenset(("prompt", "response"))),
    Layout("completion", (("=user", "prompt"), ("=assistant", "completion")), frozenset(("prompt", "completion"))),
)

ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


_STRUCTURE = re.compile(r"[.\[\]\\]")


def field_paths(value, path: str = "") -> Iterator[str]:
    """The paths of all fields that hold no further fields."""
    if isinstance(value, dict) and value:
        for name, inner in value.items():
            # Signs that stand for structure in a path are marked where a name contains them.
            name = _STRUCTURE.sub(r"\\\g<0>", name)
            yield from field_paths(inner, f"{path}.{name}" if path else name)
    elif isinstance(value, list) and value:
        for inner in value:
            yield from field_paths(inner, f"{path}[]")
    elif path:
        yield path


def _at(record: dict, path: str) -> list[str]:
    found = [record]
    for name in path.split("."):
        found = [x.get(name.removesuffix("[]")) for x in found]
        if name.endswith("[]"):
            found = [y for x in found for y in x or []]
    return ["" if x is None else x if isinstance(x, str) else json.dumps(x, ensure_ascii=False) for x in found]


def turns_of(record: dict, layout: Layout) -> list[tuple[str, str]]:
    turns = []
    for role, text in layout.turns:
        if role.startswith("="):
            parts = [part for path in text.split("+") for part in _at(record, path) if part]
            if parts or text in layout.required:
                turns.append((role[1:], "\n\n".join(parts)))
        else:
            turns += zip(_at(record, role), _at(record, text), strict=True)
    return [(ROLES.get(role, role), text) for role, text in turns]


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Turn ``records(conv_id, position, record)`` into ``conv_id, position, part, role, text, layout, unknown``.

    ``record`` is JSON text. ``part`` numbers the turns of one record. A record without a layout gives one row with
    its field paths in ``unknown``, and no role or text; so does one that cannot be read, is nested too deeply, or holds
    half a character pair, which no text can store, without any paths.
    """
    known = {key: layout for layout in layouts for key in layout.fingerprints()}

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for conv, position, source in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "position", "record")), strict=True):
                try:
                    record = json.loads(source or "null")
                    if "\\ud" in (source or "").lower():
                        json.dumps(record, ensure_ascii=False).encode()
                    paths = frozenset(field_paths(record)) if isinstance(record, dict) else frozenset()
                except (ValueError, RecursionError):
                    paths = frozenset()
                layout = known.get(fingerprint(paths))
                if layout is None:
                    rows.append((conv, position, 0, None, None, None, sorted(paths)))
                else:
                    rows += [(conv, position, part, *turn, layout.name, None) for part, turn in enumerate(turns_of(record, layout))]
            types = (pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.list_(pa.string()))
            names = ["conv_id", "position", "part", "role", "text", "layout", "unknown"]
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    chosen = records.select(F.col("conv_id").cast("long"), F.col("position").cast("long"), F.col("record").cast("string"))
    return chosen.mapInArrow(convert, "conv_id long, position long, part int, role string, text string, layout string, unknown array<string>")


START, STOP = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``, and one more where there were some already, so that it can be undone."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_turns(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Add ``formatted``, and the part of it that the loss covers: ``loss_start`` (code points from 0) and ``loss_length``."""
    # A line break ends the role, so those inside it are written as a control string of their own.
    role = F.replace(escape(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit("<|br|>"))
    text = escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    learnt = F.coalesce(F.col("role") == learn_from, F.lit(False))
    return turns.withColumns({
        "formatted": F.concat(head, text, F.lit(f"{STOP}\n")),
        "loss_start": F.when(learnt, F.length(head)),
        "loss_length": F.when(learnt, F.length(text)).otherwise(0),
    })


def read_turns(formatted: DataFrame) -> DataFrame:
    """Replace ``role`` and ``text`` by what the formatted turns say, and add ``loss_text``, the text under the mask."""
    body = F.substring("formatted", F.lit(len(START) + 1), F.length("formatted") - len(START) - len(STOP) - 1)
    role_end = F.locate("\n", body)
    masked = F.substring("formatted", F.col("loss_start") + 1, F.col("loss_length"))
    return formatted.withColumns({
        "role": unescape(F.replace(F.substring(body, F.lit(1), role_end - 1), F.lit("<|br|>"), F.lit("\n"))),
        "text": unescape(F.substring(body, role_end + 1, F.length(body))),
        "loss_text": F.coalesce(unescape(masked), F.lit("")),
    })


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its turns in order; only running hashes are held, never a conversation."""
    at, state = None, None

    def row() -> pa.RecordBatch:
        values = [at[0], state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]]
        return pa.RecordBatch.from_pylist(
            [dict(zip(schema.names, values, strict=True))], schema
        )

    schema = pa.schema([
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
    ])
    for batch in batches:
        ended = []
        for conv, role, text, loss, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text", "loss_text", "size")), strict=True):
            if at != (conv,):
                if at:
                    ended.append(row())
                at, state = (conv,), [0, sha256(), 0, sha256(), 0]
            state[0] += 1
            state[1].update(f"{role}\n{text}\n".encode())
            state[2] += len(loss)
            state[3].update(loss.encode())
            state[4] += size
        if ended:
            yield pa.Table.from_batches(ended).combine_chunks().to_batches()[0]
    if at:
        yield row()


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back and summarise each conversation: sizes, and hashes of all turns and of the loss text."""
    turns = read_turns(formatted).withColumn("size", F.length("formatted").cast("long"))
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("position"), "part", "role", "text")
    return ordered.select("conv_id", "role", "text", "loss_text", "size").mapInArrow(
        _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
