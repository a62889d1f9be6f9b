"""Data-quality checks: row rules, unique keys and foreign keys, listed as violations.

Each check returns rows ``(row_id, rule)``; a NULL result of a rule's
condition passes, as a SQL CHECK does, so only the not-null rule reports a
missing value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_row_constraints(df: DataFrame, rules: list[tuple[Column, str]], id_col: str = "id") -> DataFrame:
    """One row per (row, rule) whose violation condition is true."""
    flagged = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for cond, rule in rules]))
    return df.select(F.col(id_col).cast("bigint").alias("row_id"), F.explode(flagged).alias("rule"))


def not_null_rules(columns: list[str]) -> list[tuple[Column, str]]:
    return [(F.col(c).isNull(), f"not_null:{c}") for c in columns]


def check_unique(df: DataFrame, columns: list[str], id_col: str = "id", rule: str | None = None) -> DataFrame:
    """Every row whose (non-null) key is held by more than one row.

    Keys are counted with a hash aggregate and the repeated ones joined
    back, so a key repeated many times is never gathered into one list.
    """
    keyed = df.dropna(subset=columns)
    repeated = keyed.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select(*columns)
    name = rule or f"unique:{','.join(columns)}"
    return keyed.join(repeated, columns, "left_semi").select(
        F.col(id_col).cast("bigint").alias("row_id"), F.lit(name).alias("rule"))


def check_foreign_key(child: DataFrame, parent: DataFrame, on: dict[str, str], id_col: str = "id",
                      rule: str | None = None) -> DataFrame:
    """Child rows whose non-null reference matches no parent row (``on``: child column -> parent column)."""
    keys = list(on)
    parents = parent.select(*[F.col(p).alias(c) for c, p in on.items()]).distinct()
    name = rule or f"foreign_key:{','.join(keys)}"
    return child.dropna(subset=keys).join(parents, keys, "left_anti").select(
        F.col(id_col).cast("bigint").alias("row_id"), F.lit(name).alias("rule"))
