"""Dashboard data: every panel series with its own statistic and period.

Panels are rows like alarm selectors (namespace, metric, dims, match,
stat, period_s), so series selection and statistics reuse the alarm code:
one join of points to panels and one aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.functions.periods import period_start
from opsframe.functions.quantiles import exact_percentiles
from opsframe.operators.alarms import alarm_values

PANEL_SCHEMA = ("dashboard string, panel string, label string, namespace string, metric string, "
                "dims map<string,string>, match string, stat string, period_s int")


def _svc(name: str) -> dict:
    return {"Service": name}


# Operations dashboards for the shop, its collector function and its scaling groups.
PANELS = [
    ("shop-app", "Request latency (ms)", "shop-api avg", "Shop/App", "RequestLatencyMs", _svc("shop-api"), "rollup", "Average", 300),
    ("shop-app", "Request latency (ms)", "catalog-api avg", "Shop/App", "RequestLatencyMs", _svc("catalog-api"), "rollup", "Average", 300),
    ("shop-app", "Request latency (ms)", "admin-api avg", "Shop/App", "RequestLatencyMs", _svc("admin-api"), "rollup", "Average", 300),
    ("shop-app", "Latency p99 (ms)", "shop-api p99", "Shop/App", "RequestLatencyMs", _svc("shop-api"), "rollup", "p99", 300),
    ("shop-app", "Errors", "shop-api", "Shop/App", "ErrorCount", _svc("shop-api"), "rollup", "Sum", 60),
    ("shop-app", "Errors", "catalog-api", "Shop/App", "ErrorCount", _svc("catalog-api"), "rollup", "Sum", 60),
    ("shop-app", "Business events", "OrdersCount", "Shop/App", "OrdersCount", _svc("shop-api"), "exact", "Sum", 60),
    ("shop-app", "Business events", "UserLoginCount", "Shop/App", "UserLoginCount", _svc("shop-api"), "exact", "Sum", 60),
    ("shop-app", "Business events", "UserSignupCount", "Shop/App", "UserSignupCount", _svc("shop-api"), "exact", "Sum", 60),
    ("shop-app", "Requests", "shop-api", "Shop/App", "RequestLatencyMs", _svc("shop-api"), "rollup", "SampleCount", 60),
    ("shop-app", "Requests", "catalog-api", "Shop/App", "RequestLatencyMs", _svc("catalog-api"), "rollup", "SampleCount", 60),
    ("collector", "Invocations", "Invocations", "Infra/Function", "Invocations", {"FunctionName": "posture-collector"}, "exact", "Sum", 300),
    ("collector", "Errors and throttles", "Errors", "Infra/Function", "Errors", {"FunctionName": "posture-collector"}, "exact", "Sum", 300),
    ("collector", "Errors and throttles", "Throttles", "Infra/Function", "Throttles", {"FunctionName": "posture-collector"}, "exact", "Sum", 300),
    ("collector", "Duration (ms)", "avg", "Infra/Function", "Duration", {"FunctionName": "posture-collector"}, "exact", "Average", 300),
    ("collector", "Duration (ms)", "max", "Infra/Function", "Duration", {"FunctionName": "posture-collector"}, "exact", "Maximum", 300),
    ("collector", "Duration (ms)", "p90", "Infra/Function", "Duration", {"FunctionName": "posture-collector"}, "exact", "p90", 300),
    ("collector", "Dead letters", "visible", "Infra/Queue", "ApproximateNumberOfMessagesVisible", {"QueueName": "posture-collector-dlq"}, "exact", "Maximum", 300),
    ("scaling", "CPU (%)", "asg-shop-api", "Infra/Compute", "CPUUtilization", {"AutoScalingGroupName": "asg-shop-api"}, "rollup", "Average", 300),
    ("scaling", "CPU (%)", "asg-catalog-api", "Infra/Compute", "CPUUtilization", {"AutoScalingGroupName": "asg-catalog-api"}, "rollup", "Average", 300),
    ("scaling", "Requests per target", "tg-shop-api", "Infra/LoadBalancer", "RequestCountPerTarget", {"TargetGroup": "tg-shop-api"}, "rollup", "Sum", 60),
    ("scaling", "Targets", "tg-shop-api healthy", "Infra/LoadBalancer", "HealthyHostCount", {"TargetGroup": "tg-shop-api"}, "exact", "Average", 60),
    ("scaling", "Targets", "tg-shop-api unhealthy", "Infra/LoadBalancer", "UnHealthyHostCount", {"TargetGroup": "tg-shop-api"}, "exact", "Maximum", 60),
]


def panel_table(spark: SparkSession, panels: list[tuple] = PANELS) -> DataFrame:
    return spark.createDataFrame(panels, PANEL_SCHEMA)


def dashboard_series(points: DataFrame, panels: DataFrame) -> DataFrame:
    """(dashboard, panel, label, period_start, value) for every period a series has data."""
    keyed = panels.withColumn("alarm", F.concat_ws("\u0001", "dashboard", "panel", "label"))
    values = alarm_values(points, keyed)
    return values.join(keyed.select("alarm", "dashboard", "panel", "label", "stat", "period_s"), "alarm").select("dashboard", "panel", "label", "stat", "period_s", "period_start", "value")


# Fleet panels: the period of each metric, its plain statistic, and the percentile shown beside or instead of it.
FLEET_METRICS = {
    "UnattachedVolumes": (300, "Maximum", None),
    "UnattachedVolumesTotalSizeGiB": (300, "Maximum", None),
    "UnencryptedVolumes": (300, "Maximum", None),
    "UnencryptedSnapshots": (300, "Maximum", None),
    "Duration": (300, None, 90),
    "HealthyHostCount": (60, "Average", None),
    "UnHealthyHostCount": (60, "Average", None),
    "RequestCount": (60, "Sum", None),
    "TargetResponseTime": (60, "Average", 99),
}


def fleet_series(points: DataFrame) -> DataFrame:
    """The fleet panels' values from ``points(metric, series, ts, value)``, for every period with samples."""
    periods = F.create_map(*[F.lit(x) for metric, (period, _, _) in FLEET_METRICS.items() for x in (metric, period)])
    plain = F.create_map(*[F.lit(x) for metric, (_, stat, _) in FLEET_METRICS.items() if stat for x in (metric, stat)])
    rows = points.filter(F.col("value").isNotNull() & F.col("series").isNotNull()).withColumn("period_s", F.try_element_at(periods, "metric"))
    rows = rows.filter(F.col("period_s").isNotNull()).withColumn("period_start", period_start("ts", F.col("period_s")))
    keys = ["metric", "series", "period_s", "period_start"]
    found = rows.groupBy(*keys).agg(F.sum("value").alias("Sum"), F.avg("value").alias("Average"), F.max("value").alias("Maximum"))
    stat = F.try_element_at(plain, "metric")
    value = F.when(stat == "Sum", F.col("Sum")).when(stat == "Average", F.col("Average")).when(stat == "Maximum", F.col("Maximum"))
    out = found.filter(stat.isNotNull()).select("metric", stat.alias("stat"), "series", "period_s", "period_start", value.alias("value"))
    for metric, (_, _, percentile) in FLEET_METRICS.items():
        if percentile:
            own = exact_percentiles(rows.filter(F.col("metric") == metric), keys, "value", [percentile], ["value"])
            out = out.unionByName(own.withColumn("stat", F.lit(f"p{percentile}")))
    return out
