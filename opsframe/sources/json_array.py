"""One large JSON array of objects, read by many tasks.

A JSON document has no line structure to split it by, so the file is read as text that ends at every closing brace,
which Spark can split anywhere. Where an item ends follows from what came before: whether a quote is open, and how
many braces are. Both are running sums, taken within each part of the file and then over the parts' totals, one row a
part. Items are put together from their pieces and parsed each on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsframe.session import work_dir

SPACE = r"[ \t\r\n]*"


def _running(pieces: DataFrame, value: Column, name: str) -> DataFrame:
    """Add the sum of ``value`` over all earlier pieces of the file."""
    earlier = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    totals = pieces.groupBy("part").agg(F.sum(value).alias("_total"))
    parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("part", F.coalesce(F.sum("_total").over(parts), F.lit(0)).alias("_before"))
    within = F.coalesce(F.sum(value).over(earlier), F.lit(0))
    return pieces.withColumn("_within", within).join(F.broadcast(before), "part").withColumn(name, F.col("_before") + F.col("_within")).drop("_before", "_within")


def json_array_items(spark: SparkSession, path: str) -> DataFrame:
    """The items of the array in the file ``path`` as JSON text: ``nth`` (from 0) and ``item``.

    Anything but one array of valid objects is a ``ValueError``, raised before any item is returned.
    """
    work_dir(spark)
    pieces = spark.read.option("lineSep", "}").text(path).select(
        F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("row"), F.col("value").alias("text")).checkpoint()
    # Escaped characters cannot open or close anything.
    plain = F.regexp_replace("text", r"\\.", "")

    def opened(before: str) -> Column:
        """Opening braces outside quotes; ``before`` is a quote if the piece starts inside a text."""
        outside = F.regexp_replace(F.concat(F.lit(before), plain), r'"[^"]*("|$)', "")
        return F.length(outside) - F.length(F.replace(outside, F.lit("{"), F.lit("")))

    # The sums need no text, only these few numbers of each piece.
    marks = pieces.select("part", "row", F.regexp_count(plain, F.lit('"')).alias("own_quotes"), opened("").alias("opens"), opened('"').alias("opens_inside"))
    marks = _running(marks, F.col("own_quotes"), "quotes").checkpoint()
    marks = marks.withColumn("opened", F.when(F.col("quotes") % 2 == 1, F.col("opens_inside")).otherwise(F.col("opens")))
    marks = marks.withColumn("closed", F.when((F.col("quotes") + F.col("own_quotes")) % 2 == 1, 0).otherwise(1))
    marks = _running(marks, F.col("opened") - F.col("closed"), "depth").checkpoint()
    marks = marks.withColumn("ends", (F.col("closed") == 1) & (F.col("depth") + F.col("opened") == 1))
    marks = _running(marks, F.col("ends").cast("int"), "nth").select("part", "row", "nth", "ends")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("part", "row", "text"))), lambda p: p["text"])
    found = pieces.join(marks, ["part", "row"]).groupBy("nth").agg(F.array_join(in_order, "}").alias("text"), F.max("ends").alias("whole")).checkpoint()

    # In front of an item stands the opening bracket or a comma, and after the last one the closing bracket.
    item = F.concat(F.regexp_extract("text", r"(?s)^[^{]*(\{.*)$", 1), F.lit("}"))
    lead = F.regexp_extract("text", r"(?s)^([^{]*)", 1)
    items = found.filter("whole").select("nth", item.alias("item"), lead.alias("lead"))
    led = F.when(F.col("nth") == 0, F.col("lead").rlike(rf"^{SPACE}\[{SPACE}$")).otherwise(F.col("lead").rlike(rf"^{SPACE},{SPACE}$"))
    good = led & F.try_parse_json("item").isNotNull()
    bad = items.filter(~F.coalesce(good, F.lit(False))).count()
    tail = [r.text for r in found.filter("not whole").select(F.substring("text", 1, 100).alias("text")).limit(2).collect()]
    closing = "]" if items.limit(1).count() else "[]"
    if bad or len(tail) != 1 or "".join(tail[0].split()) != closing:
        raise ValueError(f"{path} is not one JSON array of objects")
    return items.select("nth", "item")
