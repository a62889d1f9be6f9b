"""The streaming jobs.

Each function starts a query over ``source`` (a folder of Parquet files
that grows as data arrives) and returns the ``StreamingQuery``. Progress is
kept in ``checkpoint``; sinks are the exactly-once file sink or
``foreachBatch`` writes that overwrite a path named by the batch id, so a
replayed batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from opsframe.functions.periods import period_start, ts_lit
from opsframe.operators import alarms as al
from opsframe.operators import catalog
from opsframe.operators import requests as rq
from opsframe.session import work_dir
from opsframe.sources.keyed_table import KeyedTable
from opsframe.sources.logs import is_json_object, unique_lines
from opsframe.sources.typed_json import CATALOG_COLUMNS
from opsframe.streaming import alarm_state as al_state


def file_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Files of ``source`` in arrival order, ``files_per_batch`` per micro-batch."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(source))


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def dropped_rows(spark: SparkSession, query: StreamingQuery, name: str = "arrivals") -> DataFrame:
    """Rows that a finished query dropped, by batch: logged too late, and on time but behind the watermark."""
    found = []
    for progress in query.recentProgress:
        observed = (progress.observedMetrics or {}).get(name)
        late = observed["late_rows"] if observed else 0
        found.append((progress.batchId, int(late or 0), sum(int(x.numRowsDroppedByWatermark) for x in progress.stateOperators)))
    return spark.createDataFrame(found, "batch_id long, late_rows long, behind_watermark long")


def store_dropped_rows(spark: SparkSession, query: StreamingQuery, dest: str) -> None:
    """Keep a finished run's counts of dropped rows under ``dest``, in a folder of that run."""
    dropped_rows(spark, query).coalesce(1).write.mode("overwrite").parquet(f"{dest}/run={query.runId}")


# ---------------------------------------------------------------- request metrics

def request_stats_stream(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                         period_s: int = 60, late_after_s: int = rq.LATE_AFTER_S, margin_s: int = 900,
                         available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Closed per-period sum, max and count of the app points, appended once per period.

    Rows logged more than ``late_after_s`` after they started are dropped and
    counted (observed metric ``arrivals.late_rows``). The watermark on ``ts``
    trails by that bound plus ``margin_s``, so a row that is not late stays
    ahead of it while files arrive in logging order. Copies of a request are
    dropped within the watermark.
    """
    rows = file_stream(spark, source, schema, files_per_batch)
    late = rq.is_late(rows, late_after_s)
    observed = rows.observe("arrivals", F.count_if(late).alias("late_rows"), F.count(F.lit(1)).alias("rows"))
    kept = (observed.filter(~late).withWatermark("ts", f"{late_after_s + margin_s} seconds")
            .dropDuplicatesWithinWatermark(["request_id"]))
    points = rq.request_points(kept)
    stats = points.groupBy(F.window("ts", f"{period_s} seconds"), "service", "endpoint", "metric").agg(
        F.sum("value").alias("sum"), F.max("value").alias("max"), F.count("value").alias("sample_count"))
    out = stats.select("service", "endpoint", "metric", F.col("window.start").alias("period_start"),
                       "sum", "max", "sample_count")
    writer = (out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
              .option("path", sink))
    return _start(writer, available_now)


# ---------------------------------------------------------------- log tails

LINE_KEY = ["log_stream", "ts", "message"]


def log_tail_stream(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                    group: str, term: str, available_now: bool = True, files_per_batch: int = 1) -> StreamingQuery:
    """Follow one log group and append the lines containing ``term`` (case-sensitive).

    Every delivery is appended, however late; ``read_log_tail`` returns each line once.
    """
    rows = file_stream(spark, source, schema, files_per_batch).filter(
        (F.col("log_group") == group) & F.col("message").contains(term))
    kept = rows.select("log_stream", "ts", "ingested_at", "message")
    writer = (kept.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
              .option("path", sink))
    return _start(writer, available_now)


def read_log_tail(spark: SparkSession, sink: str) -> DataFrame:
    """The lines of a log tail, each once with its earliest ingestion."""
    return unique_lines(spark.read.parquet(sink), LINE_KEY).select("log_stream", "ts", "ingested_at", "message")


def dead_letter_reason(stale_after_s: int = 3600) -> Column:
    """'failed' for an error event or an unreadable event line, else 'stale' when ingested too late."""
    message = F.col("message")
    unreadable = message.startswith("{") & ~is_json_object(message)
    error = F.get_json_object(message, "$.event") == F.lit("invocation_error")
    stale = (F.unix_micros("ingested_at") - F.unix_micros("ts")) > F.lit(stale_after_s * 1_000_000)
    return (F.when(unreadable | F.coalesce(error, F.lit(False)), F.lit("failed"))
            .when(stale, F.lit("stale")))


def dead_letter_stream(spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
                       group: str = "/fn/posture-collector", available_now: bool = True,
                       files_per_batch: int = 1) -> StreamingQuery:
    """Quarantine failed or stale collector records, with per-batch counts of deliveries.

    Each batch writes ``<sink>/records/batch=<id>`` and ``<sink>/counts/batch=<id>`` with overwrite, so a replayed
    batch neither loses nor repeats a record. Every delivery of a dead letter is kept, however late it comes;
    ``read_dead_letters`` returns each record once.
    """
    rows = file_stream(spark, source, schema, files_per_batch).filter(F.col("log_group") == group)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        dead = batch.select("log_stream", "ts", "ingested_at", "message", dead_letter_reason().alias("reason")).filter(
            F.col("reason").isNotNull())
        dead.write.mode("overwrite").parquet(f"{sink}/records/batch={batch_id}")
        stored = batch.sparkSession.read.parquet(f"{sink}/records/batch={batch_id}")
        stored.agg(F.count_if(F.col("reason") == "failed").alias("failed"),
                   F.count_if(F.col("reason") == "stale").alias("stale")).withColumn(
            "batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{sink}/counts/batch={batch_id}")

    writer = rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def read_dead_letters(spark: SparkSession, sink: str, source: DataFrame) -> DataFrame:
    """The quarantined records, each once, judged by its earliest ingestion.

    ``source`` holds all deliveries so far: one that came in time, and so was not quarantined, shows that a later
    copy is not stale. Only copies of quarantined lines are looked up.
    """
    kept = spark.read.parquet(f"{sink}/records").drop("batch")
    stale = kept.filter(F.col("reason") == "stale").select(*LINE_KEY).distinct()
    copies = source.join(stale, LINE_KEY, "left_semi").select(*LINE_KEY, "ingested_at")
    lines = unique_lines(kept.select(*LINE_KEY, "ingested_at").unionByName(copies), LINE_KEY)
    return lines.withColumn("reason", dead_letter_reason()).filter(F.col("reason").isNotNull()).select(
        "log_stream", "ts", "ingested_at", "message", "reason")


# ---------------------------------------------------------------- catalog changes

def catalog_table(spark: SparkSession, base: DataFrame, dest: str, buckets: int = 64) -> KeyedTable:
    """The catalog under ``dest``, which starts from the rows of ``base``."""
    table = KeyedTable(spark, f"{dest}/table", base.select(*CATALOG_COLUMNS).schema, catalog.KEY, buckets)
    if not table.versions():
        table.create(base)
    return table


def catalog_change_stream(spark: SparkSession, source: str, schema: StructType, base: DataFrame, dest: str,
                          checkpoint: str, available_now: bool = True, buckets: int = 64,
                          files_per_batch: int = 1) -> StreamingQuery:
    """Keep the catalog current as change requests arrive.

    Each batch stores its decoded requests by key bucket, sets invalid ones aside under ``quarantine``, and writes
    the buckets that it touches anew: their starting rows with every request for them so far, in (seq, change_id)
    order. So requests that arrive out of order or twice still apply once and in order. Other buckets are neither
    read nor written. Every write overwrites what the same batch wrote before, so a restart repeats nothing.
    """
    work_dir(spark)
    table = catalog_table(spark, base, dest, buckets)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        valid = F.col("reason").isNull()
        decoded = catalog.decode_changes(batch).withColumn("bucket", F.when(valid, table.bucket()).otherwise(-1))
        decoded.write.mode("overwrite").partitionBy("bucket").parquet(f"{dest}/log/batch={batch_id}")
        log = session.read.schema(decoded.schema.add("batch", "long")).parquet(f"{dest}/log").filter(F.col("batch") <= batch_id)
        mine = log.filter(F.col("batch") == batch_id)
        mine.filter("bucket = -1").select("change_id", "seq", "op", "request", "reason").write.mode("overwrite").parquet(
            f"{dest}/quarantine/batch={batch_id}")
        touched = [r.bucket for r in mine.select("bucket").distinct().collect() if r.bucket >= 0]
        requests = log.filter(F.col("bucket").isin(touched)).drop("batch", "bucket").dropDuplicates(["change_id"]).checkpoint()
        table.change(touched, lambda rows: catalog.apply_changes(rows, requests)["table"], batch_id + 1, based_on=0)

    writer = file_stream(spark, source, schema, files_per_batch).writeStream.foreachBatch(apply_batch).option(
        "checkpointLocation", checkpoint)
    return _start(writer, available_now)


# ---------------------------------------------------------------- alarms

EPOCH = dt.datetime(1970, 1, 1)
# Counting all rows of the store would cost one more look-up for every request.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _micros(t: dt.datetime) -> int:
    return (t - EPOCH) // dt.timedelta(microseconds=1)


def alarm_stream(spark: SparkSession, requests_source: str, requests_schema: StructType, points_source: str,
                 points_schema: StructType, rules: DataFrame, dest: str, checkpoint: str,
                 start: dt.datetime, end: dt.datetime, late_after_s: int = rq.LATE_AFTER_S, margin_s: int = 900,
                 available_now: bool = True, request_files: int = 1, point_files: int = 1) -> StreamingQuery:
    """Evaluate alarms continuously from live requests and published metrics.

    Request rows logged too late are dropped, and so are copies of a request within the watermark, which trails the
    slower source by the lateness bound and a margin. Points are summed up by alarm and period in each task before
    they travel. ``AlarmGroups`` keeps the open periods, run lengths and states in the state store, and a timer
    judges each period as the watermark passes it. State changes are appended once each under ``dest/changes``
    (``read_transitions``), beside the number of metric points that came after their period was judged.
    """
    delay = f"{late_after_s + margin_s} seconds"
    requests = file_stream(spark, requests_source, requests_schema, request_files)
    late = rq.is_late(requests, late_after_s)
    requests = requests.observe("arrivals", F.count_if(late).alias("late_rows"), F.count(F.lit(1)).alias("rows"))
    kept = requests.filter(~late).select(*rq.POINT_COLUMNS).withWatermark("ts", delay).dropDuplicatesWithinWatermark(["request_id"])
    columns = ["ts", "namespace", "metric", "dims", "value"]
    metrics = file_stream(spark, points_source, points_schema, point_files).withWatermark("ts", delay)
    both = rq.app_datapoints(rq.request_points(kept)).select(*columns).unionByName(metrics.select(*columns))
    in_window = (F.col("ts") >= ts_lit(start)) & (F.col("ts") < ts_lit(end))
    points = al.select_points(both.filter(in_window), rules).select(
        "alarm", F.unix_micros(period_start("ts", F.col("period_s"))).alias("start_us"), "metric", "value")
    groups = al_state.alarm_groups(rules)
    changes = points.mapInArrow(al_state.combine_points(groups), al_state.PARTIALS).groupBy("group").transformWithStateInPandas(
        al_state.AlarmGroups(groups, _micros(start), _micros(end)), al_state.CHANGES, "Append", "EventTime")
    writer = (changes.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
              .option("path", f"{dest}/changes"))
    # Timers need this store. A query keeps the settings it was started with, so the session gets its own back.
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        return _start(writer, available_now)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def read_transitions(spark: SparkSession, dest: str, rules: DataFrame) -> DataFrame:
    """The state changes so far, one row for each action of the alarm."""
    changes = spark.read.parquet(f"{dest}/changes").filter(F.col("new_state").isNotNull())
    return al.with_actions(changes.select("alarm", F.timestamp_micros("eval_us").alias("eval_ts"), "old_state", "new_state"), rules)
