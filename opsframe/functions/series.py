"""Metric series identity: dimension maps compared independently of entry order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dims_key(dims: Column | str) -> Column:
    """JSON text of the entries sorted by key: ``[{"key":"K","value":"V"},...]``."""
    c = F.col(dims) if isinstance(dims, str) else dims
    return F.to_json(F.array_sort(F.map_entries(c)))


def dims_contain(dims: Column, selector: Column) -> Column:
    """True when ``dims`` holds every entry of ``selector``."""
    return F.forall(F.map_entries(selector), lambda e: F.try_element_at(dims, e["key"]).eqNullSafe(e["value"]))


def dims_equal(dims: Column, selector: Column) -> Column:
    return dims_key(dims) == dims_key(selector)
