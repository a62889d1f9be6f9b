"""Incidents: alarms that overlap in time, with what failed meanwhile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsframe.functions.intervals import join_interval, merge_intervals
from opsframe.operators.alarms import ALARM
from opsframe.session import work_dir
from opsframe.sources.logs import unique_lines


def episodes(states: DataFrame) -> DataFrame:
    """Each unbroken run of an alarm's ALARM rows, from its first period's start to its last evaluation."""
    rows = Window.partitionBy("alarm").orderBy("eval_ts").rowsBetween(Window.unboundedPreceding, 0)
    runs = states.withColumn("_run", F.count_if(F.col("state") != ALARM).over(rows)).filter(F.col("state") == ALARM)
    return runs.groupBy("alarm", "_run").agg(F.min("period_start").alias("began"), F.max("eval_ts").alias("ended")).drop("_run")


def incident_report(states: DataFrame, rules: DataFrame, points: DataFrame, log_lines: DataFrame, channel: str = "topic:") -> DataFrame:
    """One row per incident: overlapping or touching episodes of alarms that notify a ``channel``.

    ``points`` are those of application requests; the endpoint with most errors is the worst (ties: by name).
    """
    work_dir(states.sparkSession)
    loud = rules.filter(F.exists("actions", lambda a: a.startswith(channel))).select("alarm")
    # Alarms times periods bound these tables; the incidents are used four times.
    found = episodes(states.join(loud, "alarm", "left_semi")).checkpoint()
    incidents = merge_intervals(found.select(F.col("began").alias("started"), "ended")).checkpoint()
    alarms = join_interval(found.select("alarm", "began"), "began", incidents).groupBy("started", "ended").agg(
        F.array_sort(F.collect_set("alarm")).alias("alarms"), F.min(F.struct("began", "alarm"))["alarm"].alias("first_alarm"))

    chosen = points.filter(F.col("metric").isin("RequestLatencyMs", "ErrorCount")).select("ts", "metric", "service", "endpoint")
    by_endpoint = join_interval(chosen, "ts", incidents).groupBy("started", "service", "endpoint").agg(
        F.count_if(F.col("metric") == "RequestLatencyMs").alias("requests"), F.count_if(F.col("metric") == "ErrorCount").alias("errors"))
    worst = F.min(F.when(F.col("errors") > 0, F.struct((-F.col("errors")).alias("rank"), "service", "endpoint")))
    failed = by_endpoint.groupBy("started").agg(F.sum("requests").alias("requests"), F.sum("errors").alias("failed_requests"), worst.alias("worst"))

    errors = log_lines.filter(F.col("log_group").startswith("/app/") & F.col("message").startswith("ERROR")).select("log_group", "log_stream", "ts", "message")
    lines = join_interval(unique_lines(errors, errors.columns), "ts", incidents).groupBy("started").agg(F.count(F.lit(1)).alias("error_lines"))

    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return alarms.join(failed, "started", "left").join(lines, "started", "left").select(
        "started", "ended", "alarms", "first_alarm", count("requests"), count("failed_requests"),
        F.col("worst.service").alias("worst_service"), F.col("worst.endpoint").alias("worst_endpoint"), count("error_lines"))
