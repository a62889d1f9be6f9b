"""Access-log jobs: cleaning, request metrics, traffic reports and target health.

Application metrics are derived from served requests, one datapoint per
metric and request, in namespace ``Shop/App``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsframe.functions.ordering import top_k
from opsframe.functions.periods import period_start, ts_lit
from opsframe.functions.quantiles import exact_percentiles
from opsframe.session import work_dir

APP_NAMESPACE = "Shop/App"
PROBE_ENDPOINT = "/health"
LATE_AFTER_S = 120

# Business routes and the counter each successful request emits.
BUSINESS_COUNTERS = {
    "/orders": "OrdersCount",
    "/auth/login": "UserLoginCount",
    "/auth/signup": "UserSignupCount",
}


POINT_COLUMNS = ["request_id", "ts", "service", "endpoint", "http_status", "latency_ms"]


def unique_requests(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per request_id, keeping only ``columns`` (all by default).

    Rows sharing a request_id are whole copies, so a ``distinct`` over the
    projected columns is the same as keeping one row per id. It runs as a
    hash aggregate with a map-side partial step, where keeping the first row
    per id would need a sort-based aggregate over every column.
    """
    keep = list(dict.fromkeys(["request_id", *(columns or log.columns)]))
    return log.select(*keep).distinct()


def is_late(log: DataFrame, after_s: int = LATE_AFTER_S) -> Column:
    return (F.unix_micros("logged_at") - F.unix_micros("ts")) > F.lit(after_s * 1_000_000)


def served(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Requests other than load-balancer probes, each request_id once."""
    return unique_requests(log.filter(F.col("endpoint") != F.lit(PROBE_ENDPOINT)), columns)


def clean_requests(log: DataFrame) -> DataFrame:
    """Every request once, with its UTC day and whether its line arrived late."""
    return unique_requests(log).withColumn("day", F.to_date("ts")).withColumn("late", is_late(log))


def request_points(requests: DataFrame) -> DataFrame:
    """Datapoints of each served request: latency, an error count, or a business counter.

    Probes and requests without a status or latency emit nothing. Endpoints
    are compared as stored. No shuffle: each request maps to its points.
    """
    ok = F.col("http_status") < 400
    counter = F.lit(None).cast("string")
    for path, metric in BUSINESS_COUNTERS.items():
        counter = F.when(F.col("endpoint") == F.lit(path), F.lit(metric)).otherwise(counter)

    def point(metric: Column, endpoint: Column, unit: str, value: Column) -> Column:
        return F.struct(metric.alias("metric"), endpoint.alias("endpoint"), F.lit(unit).alias("unit"),
                        value.cast("double").alias("value"))

    points = F.array_compact(F.array(
        point(F.lit("RequestLatencyMs"), F.col("endpoint"), "Milliseconds", F.round("latency_ms", 2)),
        F.when(~ok, point(F.lit("ErrorCount"), F.col("endpoint"), "Count", F.lit(1.0))),
        F.when(ok & counter.isNotNull(), point(counter, F.lit(None).cast("string"), "Count", F.lit(1.0))),
    ))
    usable = requests.filter(
        (F.col("endpoint") != F.lit(PROBE_ENDPOINT)) & F.col("http_status").isNotNull()
        & F.col("latency_ms").isNotNull())
    return usable.select("request_id", "ts", F.lit(APP_NAMESPACE).alias("namespace"), "service",
                         F.inline(points)).select(
        "request_id", "ts", "namespace", "metric", "service", "endpoint", "unit", "value")


def app_datapoints(points: DataFrame) -> DataFrame:
    """App points in the metric-store shape: ``dims`` of Service (and Endpoint)."""
    dims = F.when(F.col("endpoint").isNull(), F.create_map(F.lit("Service"), F.col("service"))).otherwise(
        F.create_map(F.lit("Service"), F.col("service"), F.lit("Endpoint"), F.col("endpoint")))
    return points.select("ts", "namespace", "metric", dims.alias("dims"), "unit", "value")


def duplicate_ids(log: DataFrame) -> DataFrame:
    return log.groupBy("request_id").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def endpoint_latency_daily(log: DataFrame) -> DataFrame:
    """Per service, endpoint and UTC day: counts and exact latency percentiles.

    Percentiles come from a sort-based computation, so a busy endpoint-day is
    spread over many tasks instead of being buffered in one. The de-duplicated
    rows feed three passes (counts, percentile ranks, picks), so they are
    checkpointed once (narrow columns) rather than de-duplicated three times.
    """
    work_dir(log.sparkSession)
    rows = served(log, POINT_COLUMNS).select(
        "service", "endpoint", F.to_date("ts").alias("day"), "http_status", "latency_ms").checkpoint(eager=True)
    keys = ["service", "endpoint", "day"]
    counts = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("http_status") >= 400).alias("errors"),
        F.count_if(F.col("http_status").isNull()).alias("no_response"),
    )
    pct = exact_percentiles(rows, keys, "latency_ms", [50, 95, 99])
    return counts.join(pct, keys, "left").select(*keys, "requests", "errors", "no_response", "p50", "p95", "p99")


def error_hotspots(log: DataFrame, n: int = 20) -> DataFrame:
    groups = served(log, ["service", "endpoint", "http_status"]).groupBy("service", "endpoint").agg(
        F.count_if(F.col("http_status") >= 400).alias("errors"), F.count(F.lit(1)).alias("requests"))
    ranked = top_k(groups.filter(F.col("errors") > 0),
                   [F.desc("errors"), F.asc("service"), F.asc("endpoint")], n)
    return ranked.select("rank", "service", "endpoint", "errors", "requests",
                         (F.col("errors") / F.col("requests")).alias("error_share"))


def distinct_clients(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct client addresses per service and hour (HyperLogLog++)."""
    return log.groupBy("service", period_start("ts", 3600).alias("hour_start")).agg(
        F.approx_count_distinct("client_ip", rsd).alias("clients"), F.count(F.lit(1)).alias("requests"))


def top_endpoints_by_volume(log: DataFrame, n: int = 10) -> DataFrame:
    counts = served(log, ["ts", "service", "endpoint"]).groupBy(F.to_date("ts").alias("day"), "service", "endpoint").agg(
        F.count(F.lit(1)).alias("requests"))
    w = Window.partitionBy("day").orderBy(F.desc("requests"), F.asc("service"), F.asc("endpoint"))
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n).select(
        "day", "rank", "service", "endpoint", "requests")


def slow_request_share(log: DataFrame, slow_ms: float = 1000.0) -> DataFrame:
    rows = served(log, ["ts", "target_id", "latency_ms"]).filter(F.col("latency_ms").isNotNull())
    return rows.groupBy("target_id", period_start("ts", 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("latency_ms") > slow_ms).alias("slow")
    ).withColumn("slow_share", F.col("slow") / F.col("requests"))


def target_traffic_daily(log: DataFrame) -> DataFrame:
    traffic = served(log, ["ts", "target_id", "target_group", "bytes_sent", "http_status"])
    return traffic.groupBy("target_id", "target_group", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("bytes_sent"), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_if(F.col("http_status") >= 500).alias("server_errors"),
    )


# ------------------------------------------------------------ aggregates of app points

def rollup_stats(points: DataFrame, period_s: int = 60) -> DataFrame:
    """Per service, metric and period, pooled over endpoints: sum, avg, max, count."""
    return points.groupBy("service", "metric", period_start("ts", period_s).alias("period_start")).agg(
        F.sum("value").alias("sum"), F.avg("value").alias("avg"), F.max("value").alias("max"),
        F.count("value").alias("sample_count"))


def error_rate(points: DataFrame, period_s: int = 60) -> DataFrame:
    """Per service and period: 100 x ErrorCount points / RequestLatencyMs points.

    One pass of conditional counts. Without an error point the count is NULL,
    not zero, so the rate is NULL too.
    """
    per = points.groupBy("service", period_start("ts", period_s).alias("period_start")).agg(
        F.count_if(F.col("metric") == "RequestLatencyMs").alias("requests"),
        F.count_if(F.col("metric") == "ErrorCount").alias("_errors"),
    ).filter(F.col("requests") > 0)
    errors = F.when(F.col("_errors") > 0, F.col("_errors"))
    return per.select("service", "period_start", "requests", errors.alias("errors"),
                      (F.lit(100.0) * errors / F.col("requests")).alias("error_rate"))


def latency_percentiles_approx(points: DataFrame, period_s: int = 300, accuracy: int = 1000) -> DataFrame:
    """Approximate p50/p90/p99 latency per service, endpoint and period.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of the count), so a busy endpoint never holds all its values.
    """
    lat = points.filter(F.col("metric") == "RequestLatencyMs")
    pct = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    agg = lat.groupBy("service", "endpoint", period_start("ts", period_s).alias("period_start")).agg(
        pct.alias("_p"), F.count(F.lit(1)).alias("sample_count"))
    return agg.select("service", "endpoint", "period_start", F.col("_p")[0].alias("p50"),
                      F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99"), "sample_count")


# ------------------------------------------------------------ target health

def probe_states(log: DataFrame, up: int = 3, down: int = 3, ok_status: int = 200,
                 timeout_ms: float = 5000.0) -> DataFrame:
    """Health state after every probe, from runs of like results per target.

    A target turns healthy after ``up`` successes in a row and unhealthy
    after ``down`` failures, keeps its state otherwise, and is ``initial``
    until its first such run.
    """
    probes = unique_requests(log.filter(F.col("endpoint") == F.lit(PROBE_ENDPOINT)),
                             ["ts", "target_id", "target_group", "http_status", "latency_ms"])
    success = (F.col("http_status") == ok_status) & F.col("latency_ms").isNotNull() & (
        F.col("latency_ms") <= timeout_ms)
    w = Window.partitionBy("target_id").orderBy("ts", "request_id")
    flagged = probes.select("request_id", "target_id", "target_group", "ts",
                            F.coalesce(success, F.lit(False)).alias("success"))
    oks = F.count_if("success").over(w.rowsBetween(1 - up, 0))
    fails = F.count_if(~F.col("success")).over(w.rowsBetween(1 - down, 0))
    seen_up = F.count(F.lit(1)).over(w.rowsBetween(1 - up, 0))
    seen_down = F.count(F.lit(1)).over(w.rowsBetween(1 - down, 0))
    verdict = F.when((seen_up == up) & (oks == up), F.lit("healthy")).when(
        (seen_down == down) & (fails == down), F.lit("unhealthy"))
    marked = flagged.withColumn("_v", verdict)
    state = F.last("_v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return marked.withColumn("state", F.coalesce(state, F.lit("initial"))).drop("_v")


STATES = ["healthy", "unhealthy", "initial"]


def healthy_host_counts(states: DataFrame, start: dt.datetime, end: dt.datetime,
                        step_s: int = 60) -> DataFrame:
    """Targets per health state and target group at every boundary in ``(start, end]``.

    Only state changes are carried: each target adds +1 to its new state and
    -1 to its old one at the first boundary after the probe, and counts are
    running sums of those deltas over the boundary grid. Rows grow with state
    changes, not with probes times boundaries.
    """
    width = step_s * 1_000_000
    first_b = F.unix_micros(ts_lit(start)) + F.lit(width)
    last_b = F.unix_micros(ts_lit(end))
    micros = F.unix_micros("ts")
    b = micros - F.pmod(micros, F.lit(width)) + F.lit(width)
    at = states.select("target_id", "target_group", "ts", "request_id", "state",
                       F.greatest(b, first_b).alias("b")).filter(F.col("b") <= last_b)
    per_b = at.groupBy("target_id", "target_group", "b").agg(
        F.max_by("state", F.struct("ts", "request_id")).alias("state"))
    w = Window.partitionBy("target_id", "target_group").orderBy("b")
    changes = per_b.withColumn("prev", F.lag("state").over(w)).filter(
        F.col("prev").isNull() | (F.col("prev") != F.col("state")))
    deltas = changes.select("target_group", "b", F.col("state").alias("s"), F.lit(1).alias("d")).unionByName(
        changes.filter(F.col("prev").isNotNull()).select("target_group", "b", F.col("prev").alias("s"),
                                                          F.lit(-1).alias("d")))
    summed = deltas.groupBy("target_group", "b").agg(
        *[F.sum(F.when(F.col("s") == s, F.col("d")).otherwise(0)).alias(s) for s in STATES])
    n = int((end - start).total_seconds() // step_s)
    base = F.unix_micros(ts_lit(start))
    boundaries = F.sequence(base + F.lit(width), base + F.lit(n * width), F.lit(width))
    grid = states.select("target_group").distinct().select("target_group", F.explode(boundaries).alias("b"))
    running = Window.partitionBy("target_group").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.join(summed, ["target_group", "b"], "left")
    return filled.select(
        "target_group", F.timestamp_micros("b").alias("eval_ts"),
        *[F.sum(F.coalesce(F.col(s), F.lit(0))).over(running).cast("bigint").alias(s) for s in STATES])


def host_datapoints(counts: DataFrame) -> DataFrame:
    """Healthy and unhealthy targets of each group as load balancer datapoints."""
    named = F.explode(F.create_map(F.lit("HealthyHostCount"), "healthy", F.lit("UnHealthyHostCount"), "unhealthy"))
    return counts.select("target_group", F.col("eval_ts").alias("ts"), named.alias("metric", "value")).select(
        "ts", F.lit("Infra/LoadBalancer").alias("namespace"), "metric",
        F.create_map(F.lit("TargetGroup"), "target_group").alias("dims"), F.lit("Count").alias("unit"),
        F.col("value").cast("double"))


def availability_daily(log: DataFrame, target: float = 99.9) -> DataFrame:
    """Per service and UTC day: served requests, server failures, availability and error-budget use.

    A request fails when it has no response or a 5xx status. Availability is
    the percentage that did not fail; ``budget_used`` is the failure share
    divided by the share the target allows (1.0 means the day's budget is spent).
    """
    rows = served(log, ["ts", "service", "http_status"])
    failed = F.col("http_status").isNull() | (F.col("http_status") >= 500)
    per = rows.groupBy("service", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(failed).alias("failures"))
    share = F.col("failures") / F.col("requests")
    return per.select("service", "day", "requests", "failures",
                      (F.lit(100.0) * (F.lit(1.0) - share)).alias("availability"),
                      (share / F.lit((100.0 - target) / 100.0)).alias("budget_used"))
