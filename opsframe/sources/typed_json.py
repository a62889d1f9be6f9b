"""Type-tagged JSON items: ``{"attr": {"S": text}}`` or ``{"attr": {"N": number text}}``.

A catalog row is carried as a map from attribute name to a tagged value,
which is how requests name attributes, and decoded back into typed columns
(the declared ones) plus an ``extra`` map of undeclared attributes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType, LongType, MapType, StringType, StructField, StructType,
)

from opsframe.sources.json_array import json_array_items

TAGGED = StructType([StructField("S", StringType()), StructField("N", StringType())])
TAGGED_MAP = MapType(StringType(), TAGGED)

# Declared catalog attributes and how each is typed.
KEY_ATTRS = ["ProductID", "Category"]
NUMBER_ATTRS = {"Price": DecimalType(12, 2), "Stock": LongType()}
TEXT_ATTRS = ["Name", "Description"]
DECLARED = KEY_ATTRS + ["Price", "Name", "Stock", "Description"]
CATALOG_COLUMNS = ["ProductID", "Category", "Price", "Name", "Stock", "Description", "extra"]


def _number_text(c: Column) -> Column:
    return c.cast("string")


def tagged_map(df: DataFrame, declared: list[str] = DECLARED) -> Column:
    """The row as one map of tagged values: declared non-null columns plus ``extra``."""
    entries = []
    for name in declared:
        if name in NUMBER_ATTRS:
            value = F.struct(F.lit(None).cast("string").alias("S"), _number_text(F.col(name)).alias("N"))
        else:
            value = F.struct(F.col(name).cast("string").alias("S"), F.lit(None).cast("string").alias("N"))
        entries.append(F.when(F.col(name).isNotNull(), F.struct(F.lit(name).alias("key"), value.alias("value"))))
    declared_map = F.map_from_entries(F.array_compact(F.array(*entries)))
    if "extra" not in df.columns:
        return declared_map
    names = F.array(*[F.lit(n) for n in declared])
    others = F.map_filter(F.coalesce(F.col("extra"), F.create_map().cast(TAGGED_MAP)),
                          lambda k, v: ~F.array_contains(names, k))
    return F.map_concat(declared_map, others)


def _tag_value(m: Column, name: str) -> Column:
    v = F.try_element_at(m, F.lit(name))
    return F.coalesce(v.getField("N"), v.getField("S"))


def typed_number(text: Column, dtype) -> Column:
    """Number text to a declared type; text that is not a number gives NULL."""
    wide = text.try_cast(DecimalType(38, 9))
    if isinstance(dtype, LongType):
        return F.when(wide == F.floor(wide), wide.cast("bigint"))
    return wide.cast(dtype)


def decode_tagged(m: Column, keys: bool = True) -> list[Column]:
    """Typed catalog columns from a tagged map column, with or without the keys."""
    out = []
    for name in (KEY_ATTRS if keys else []) + ["Price", "Name", "Stock", "Description"]:
        if name in NUMBER_ATTRS:
            out.append(typed_number(_tag_value(m, name), NUMBER_ATTRS[name]).alias(name))
        else:
            v = F.try_element_at(m, F.lit(name))
            out.append(F.coalesce(v.getField("S"), v.getField("N")).alias(name))
    names = F.array(*[F.lit(n) for n in DECLARED])
    out.append(F.map_filter(m, lambda k, v: ~F.array_contains(names, k)).alias("extra"))
    return out


def request_schema() -> StructType:
    return StructType([
        StructField("Item", TAGGED_MAP), StructField("Key", TAGGED_MAP),
        StructField("Set", TAGGED_MAP), StructField("Add", TAGGED_MAP),
    ])


def typed_json_scan(spark: SparkSession, path: str) -> DataFrame:
    """The catalog rows of a file that holds one JSON array of tagged items; anything else in it fails the load."""
    items = json_array_items(spark, path).select(F.from_json("item", TAGGED_MAP, {"mode": "FAILFAST"}).alias("m"))
    return items.select(*decode_tagged(F.col("m")))
