"""Wildcard patterns turned into SQL ``LIKE`` patterns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def glob_to_like(pattern: str, single: bool = True) -> str:
    """``*`` is any text and (optionally) ``?`` one character; ``%``, ``_`` and ``\\`` are escaped."""
    out = []
    for ch in pattern:
        if ch in "\\%_":
            out.append("\\" + ch)
        elif ch == "*":
            out.append("%")
        elif ch == "?" and single:
            out.append("_")
        else:
            out.append(ch)
    return "".join(out)


def glob_column_to_like(pattern: Column) -> Column:
    """The same translation for a pattern stored in a column."""
    escaped = F.regexp_replace(pattern, r"([\\%_])", r"\\$1")
    return F.translate(escaped, "*?", "%_")
