"""Every state that each catalog item has had, and when it held.

Stored rows and change requests are folded per item in the order of issue. An item in a state is a map from attribute to
``(text, number text, number)``. Updates without a known row before them are kept as assignments and sums until it is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Context, Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsframe.functions.folds import fold_in_order
from opsframe.operators.catalog import KEY
from opsframe.sources import typed_json as tj

_VALUE = "struct<S:string,N:string,number:decimal(38,9)>"
_EXACT = Context(prec=60)


def _with_numbers(tagged: Column) -> Column:
    return F.transform_values(tagged, lambda _, v: F.struct(v["S"].alias("S"), v["N"].alias("N"), v["N"].try_cast("decimal(38,9)").alias("number")))


def _values(pairs: list | None) -> dict:
    return {name: (v["S"], v["N"], v["number"]) if v else (None, None, None) for name, v in pairs or []}


def _sum(value: tuple, delta: Decimal) -> tuple:
    """A number with ``delta`` added; anything else stays as it is."""
    if value[2] is None:
        return value
    total = _EXACT.add(value[2], delta)
    text = f"{total:f}"
    return None, text.rstrip("0").rstrip(".") if "." in text else text, total


def _update(item: dict, sets: dict, deltas: dict) -> dict:
    """The item after one or several updates: assignments, and sums added to attributes that they do not assign."""
    added = {name: _sum(item[name], delta) for name, delta in deltas.items() if name in item}
    return {**item, **added, **sets}


def _deltas(row: dict) -> dict:
    """What a request adds, without attributes that it also assigns."""
    assigned = {name for name, _ in row["set"] or []}
    return {name: v["number"] for name, v in row["add"] or [] if v and v["number"] is not None and name not in assigned}


def _start(row: dict) -> tuple:
    return row["change_id"], row["issued_at"]


def _step(state: dict | None, row: dict) -> dict | None:
    """The state after a request; the same object if it changes nothing. A state has an ``item`` and its ``start``."""
    if row["op"] in ("stored", "put"):
        return {"item": _values(row["item"]), "start": _start(row)}
    if row["op"] == "delete" or state is None:
        return None
    return {"item": _update(state["item"], _values(row["set"]), _deltas(row)), "start": _start(row)}


def _summarize(rows: Iterator[dict]) -> dict:
    """What a run of requests does to a state that is not known yet."""
    known, state, sets, deltas, start = False, None, {}, {}, None
    for row in rows:
        if known or row["op"] != "update":
            known, state = True, _step(state, row)
            continue
        new = _values(row["set"])
        for name, delta in _deltas(row).items():
            if name in sets:
                sets[name] = _sum(sets[name], delta)
            else:
                deltas[name] = _EXACT.add(deltas.get(name, Decimal(0)), delta)
        sets, deltas = {**sets, **new}, {name: delta for name, delta in deltas.items() if name not in new}
        start = _start(row)
    return {"known": known, "state": state, "sets": sets, "deltas": deltas, "start": start}


def _chain(state: dict | None, summary: dict) -> dict | None:
    if summary["known"]:
        return summary["state"]
    return state and {"item": _update(state["item"], summary["sets"], summary["deltas"]), "start": summary["start"]}


def _states(state: dict | None, rows: Iterator[dict], ends: bool) -> Iterator[dict]:
    """Each state at the request that ends it, and the last one if nothing follows."""

    def held(state: dict, end: tuple) -> dict:
        (change_id, valid_from), (ended_by, valid_to) = state["start"], end
        item = {name: {"S": text, "N": number} for name, (text, number, _) in state["item"].items()}
        return {**key, "item": list(item.items()), "change_id": change_id, "valid_from": valid_from, "ended_by": ended_by, "valid_to": valid_to}

    for row in rows:
        key = {k: row[k] for k in KEY}
        after = _step(state, row)
        if state is not None:
            yield held(state, _start(row))
        state = after
    if ends and state is not None:
        yield held(state, (None, None))


def item_history(items: DataFrame, decoded: DataFrame) -> DataFrame:
    """One row for each state of each item: its columns, the request that started it and the one that ended it.

    ``decoded`` are parsed change requests with ``issued_at``; those that are invalid or update an absent item change
    nothing. Stored rows are first states, started by no request. States that still hold have no ``ended_by``. A hot item's requests spread over tasks.
    """
    stored = items.select(
        *KEY, F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("bigint").alias("change_id"), F.lit(None).cast("timestamp").alias("issued_at"),
        F.lit("stored").alias("op"), _with_numbers(tj.tagged_map(items)).alias("item"),
        *(F.lit(None).cast(f"map<string,{_VALUE}>").alias(name) for name in ("set", "add")))
    requests = decoded.filter("reason is null").select(
        *KEY, "seq", "change_id", "issued_at", "op", *(_with_numbers(F.col(name)).alias(name) for name in ("item", "set", "add")))
    schema = ("ProductID string, Category string, item map<string,struct<S:string,N:string>>, change_id bigint, valid_from timestamp, "
              "ended_by bigint, valid_to timestamp")
    held = fold_in_order(stored.unionByName(requests), KEY, ["seq", "change_id"], _summarize, _chain, _states, schema)
    return held.select(*KEY, *tj.decode_tagged(F.col("item"), keys=False), "change_id", "valid_from", "ended_by", "valid_to")
