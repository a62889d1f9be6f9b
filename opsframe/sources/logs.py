"""Log lines decoded into columns: flow records and the collector's JSON events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Flow record layout: eight fields separated by single spaces, '-' for none.
FLOW_FIELDS = ["start", "src_ip", "dst_ip", "src_port", "dst_port", "protocol", "bytes", "action"]
FLOW_NUMBERS = {"start": "bigint", "src_port": "int", "dst_port": "int", "protocol": "int", "bytes": "bigint"}
INTEGER_RE = r"^-?[0-9]+$"


def unique_lines(logs: DataFrame, key: list[str]) -> DataFrame:
    """Lines delivered more than once count once; the earliest ingestion is kept."""
    others = [c for c in logs.columns if c not in key]
    if "ingested_at" not in others:
        return logs.select(*key, *others).distinct().select(*logs.columns)
    if others == ["ingested_at"]:
        return logs.groupBy(*key).agg(F.min("ingested_at").alias("ingested_at")).select(*logs.columns)
    return logs.groupBy(*key).agg(F.min(F.struct("ingested_at", *[c for c in others if c != "ingested_at"]))
                                  .alias("_r")).select(*key, "_r.*").select(*logs.columns)


def parse_flow_lines(lines: DataFrame) -> DataFrame:
    """Split flow records into typed fields, with ``reason`` set for malformed lines.

    A line is malformed when it does not have exactly eight fields or a
    numeric field is neither '-' nor an integer that fits its type.
    """
    parts = F.split(F.col("message"), " ")
    fields = {name: F.when(F.get(parts, i) != "-", F.get(parts, i)) for i, name in enumerate(FLOW_FIELDS)}
    typed = {}
    bad = F.lit(False)
    for name, text in fields.items():
        if name in FLOW_NUMBERS:
            value = F.when(text.rlike(INTEGER_RE), text.try_cast(FLOW_NUMBERS[name]))
            bad = bad | (text.isNotNull() & value.isNull())
            typed[name] = value
        else:
            typed[name] = text
    reason = F.when(F.size(parts) != len(FLOW_FIELDS), F.lit("field_count")).when(bad, F.lit("not_integer"))
    return lines.select("*", *[v.alias(k) for k, v in typed.items()], reason.alias("reason")).withColumn(
        "start_ts", F.timestamp_seconds("start"))


FN_EVENT_SCHEMA = (
    "struct<event:string,request_id:string,trigger:string,namespace:string,region:string,"
    "metrics:struct<region:string,UnattachedVolumes:bigint,UnattachedVolumesTotalSizeGiB:bigint,"
    "UnencryptedVolumes:bigint,UnencryptedSnapshots:bigint>,metrics_sent:int,error_type:string,"
    "error_message:string>"
)


def is_json_object(text: Column) -> Column:
    return F.coalesce(F.trim(text).startswith("{") & F.try_parse_json(text).isNotNull(), F.lit(False))


def parse_function_events(lines: DataFrame) -> DataFrame:
    """Collector JSON events as typed columns; fields an event lacks are NULL.

    ``trigger`` is 'manual' when a start event has none; event-specific
    fields are NULL on other events.
    """
    e = F.from_json("message", FN_EVENT_SCHEMA)
    kind = e["event"]

    def only(event: str, c: Column) -> Column:
        return F.when(kind == F.lit(event), c)

    return lines.select(
        "log_stream", "ts", kind.alias("event"), e["request_id"].alias("request_id"),
        only("invocation_start", F.coalesce(e["trigger"], F.lit("manual"))).alias("trigger"),
        only("metrics_collected", e["namespace"]).alias("namespace"),
        only("metrics_collected", F.coalesce(e["region"], e["metrics"]["region"])).alias("region"),
        only("metrics_collected", e["metrics"]["UnattachedVolumes"]).alias("unattached_volumes"),
        only("metrics_collected", e["metrics"]["UnattachedVolumesTotalSizeGiB"]).alias("unattached_gib"),
        only("metrics_collected", e["metrics"]["UnencryptedVolumes"]).alias("unencrypted_volumes"),
        only("metrics_collected", e["metrics"]["UnencryptedSnapshots"]).alias("unencrypted_snapshots"),
        only("metrics_published", e["metrics_sent"]).alias("metrics_sent"),
        only("invocation_error", e["error_type"]).alias("error_type"),
        only("invocation_error", e["error_message"]).alias("error_message"),
    )
