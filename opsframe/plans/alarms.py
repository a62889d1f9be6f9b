"""Alarm jobs over ``alarm_rules``, ``metric_points`` and metrics derived from ``request_log``.

Infrastructure alarms read the published ``metric_points``; application
alarms (namespace ``Shop/App``) read the points derived from requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsframe.functions.periods import ts_lit
from opsframe.operators import alarms, incidents, login_model
from opsframe.operators import requests as rq
from opsframe.plans.requests import WEEK_END, WEEK_START
from opsframe.session import scratch_path, work_dir
from opsframe.sources.tables import read_table
from opsframe.sources.writers import write_counted

APP_NAMESPACE = rq.APP_NAMESPACE
STATE_COLUMNS = ["alarm", "period_start", "eval_ts", "value", "state"]


def _rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alarm_rules")


def _is_app(rules_ns: Column) -> Column:
    return rules_ns == F.lit(APP_NAMESPACE)


def _in_week(rows: DataFrame) -> DataFrame:
    """Rows of the evaluated week only, so that scans skip the rest of the history."""
    return rows.filter((F.col("ts") >= ts_lit(WEEK_START)) & (F.col("ts") < ts_lit(WEEK_END)))


def _infra_points(spark: SparkSession, root: str) -> DataFrame:
    return _in_week(read_table(spark, root, "metric_points"))


def _app_points(spark: SparkSession, root: str) -> DataFrame:
    requests = rq.unique_requests(_in_week(read_table(spark, root, "request_log")), rq.POINT_COLUMNS)
    return rq.app_datapoints(rq.request_points(requests))


def comparison_states(spark: SparkSession, root: str, keep: Column | None = None) -> DataFrame:
    """States of comparison rules (``>``, ``>=``, ``<``, ``<=``), optionally a subset of them."""
    rules = alarms.comparison_rules(alarms.normalize_rules(_rules(spark, root)))
    if keep is not None:
        rules = rules.filter(keep)
    infra_rules = rules.filter(F.col("namespace").isNotNull() & ~_is_app(F.col("namespace")))
    app_rules = rules.filter(_is_app(F.col("namespace")))
    values = alarms.alarm_values(_infra_points(spark, root), infra_rules).unionByName(
        alarms.alarm_values(_app_points(spark, root), app_rules))
    return alarms.evaluate(values, rules, WEEK_START, WEEK_END)


def infra_states(spark: SparkSession, root: str) -> DataFrame:
    rules = alarms.comparison_rules(_rules(spark, root))
    infra_rules = rules.filter(F.col("namespace").isNotNull() & ~_is_app(F.col("namespace")))
    values = alarms.alarm_values(_infra_points(spark, root), infra_rules)
    return alarms.evaluate(values, infra_rules, WEEK_START, WEEK_END)


def infra_alarm_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Store the infrastructure alarms' states and state changes, and return the stored states."""
    return _stored(spark, root, infra_states(spark, root))


def threshold_alarm(spark: SparkSession, root: str) -> DataFrame:
    keep = (F.col("n_periods") == 1) & F.col("stat").isin(*alarms.BASIC_STATS)
    return comparison_states(spark, root, keep)


def consecutive_breach_alarm(spark: SparkSession, root: str) -> DataFrame:
    return comparison_states(spark, root, F.col("n_periods") > 1)


def _band_rules(spark: SparkSession, root: str) -> DataFrame:
    return _rules(spark, root).filter(_is_app(F.col("namespace")) & (F.col("op") == "outside_band"))


def anomaly_band_alarm(spark: SparkSession, root: str) -> DataFrame:
    rules = _band_rules(spark, root)
    values = alarms.alarm_values(_app_points(spark, root), rules)
    return alarms.anomaly_band(values, rules, WEEK_START, WEEK_END).select(
        "alarm", "period_start", "value", "lower", "upper", "state")


def _member_states(spark: SparkSession, root: str, app_rules: DataFrame) -> DataFrame:
    """States of application comparison and band alarms."""
    # Per-period values and member states are small (alarms x periods); checkpointing them
    # lets the comparison, band and composite steps share one pass over the requests.
    work_dir(spark)
    values = alarms.alarm_values(_app_points(spark, root), app_rules).checkpoint(eager=True)
    cmp_states = alarms.evaluate(values, alarms.comparison_rules(app_rules), WEEK_START, WEEK_END)
    band_rules = app_rules.filter(F.col("op") == "outside_band")
    band_states = alarms.anomaly_band(values, band_rules, WEEK_START, WEEK_END).select(*STATE_COLUMNS)
    return cmp_states.unionByName(band_states).checkpoint(eager=True)


def app_states(spark: SparkSession, root: str) -> DataFrame:
    """States of application comparison and band alarms, plus composites over them."""
    rules = _rules(spark, root)
    members = _member_states(spark, root, rules.filter(_is_app(F.col("namespace"))))
    comp = alarms.composite(members, rules, WEEK_START, WEEK_END, 60).select(
        "alarm", F.timestamp_micros(F.unix_micros("eval_ts") - F.lit(60_000_000)).alias("period_start"),
        "eval_ts", F.lit(None).cast("double").alias("value"), "state")
    return members.unionByName(comp)


def app_alarm_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Store the application alarms' states and state changes, and return the stored states."""
    return _stored(spark, root, app_states(spark, root))


def composite_alarm(spark: SparkSession, root: str) -> DataFrame:
    """Composite alarms; only the alarms they name are evaluated."""
    rules = _rules(spark, root)
    named = rules.filter(F.col("op") == "and").select(F.explode("members").alias("alarm"))
    members = _member_states(spark, root, rules.filter(_is_app(F.col("namespace"))).join(named, "alarm", "left_semi"))
    return alarms.composite(members, rules, WEEK_START, WEEK_END, 60)


def all_states(spark: SparkSession, root: str) -> DataFrame:
    return infra_states(spark, root).unionByName(app_states(spark, root))


def alarm_transitions(spark: SparkSession, root: str) -> DataFrame:
    return alarms.transitions(all_states(spark, root), _rules(spark, root))


def alarm_status_board(spark: SparkSession, root: str) -> DataFrame:
    return alarms.status_board(all_states(spark, root), _rules(spark, root), WEEK_START, as_of=WEEK_END)


def step_adjustments(spark: SparkSession, root: str) -> DataFrame:
    return alarms.step_adjustments(infra_states(spark, root), _rules(spark, root))


def write_states(spark: SparkSession, root: str, dest: str, states: DataFrame | None = None) -> dict:
    """Write a state table (of all alarms by default) and the state changes with their actions under ``dest``."""
    n_states = write_counted(all_states(spark, root) if states is None else states, f"{dest}/states", mode="errorifexists")
    stored = spark.read.parquet(f"{dest}/states")
    n_changes = write_counted(alarms.transitions(stored, _rules(spark, root)), f"{dest}/transitions",
                              mode="errorifexists")
    return {"states": n_states, "transitions": n_changes}


def _stored(spark: SparkSession, root: str, states: DataFrame) -> DataFrame:
    dest = scratch_path(spark, "alarm-states")
    write_states(spark, root, dest, states)
    return spark.read.parquet(f"{dest}/states")


def alarm_time_in_state(spark: SparkSession, root: str) -> DataFrame:
    """How long each alarm spent in OK, ALARM and INSUFFICIENT_DATA over the traffic week."""
    return alarms.time_in_state(all_states(spark, root), WEEK_START)


def incident_report(spark: SparkSession, root: str) -> DataFrame:
    """The traffic week's incidents: overlapping alarms that notified someone, and what failed meanwhile."""
    points = rq.request_points(rq.unique_requests(_in_week(read_table(spark, root, "request_log")), rq.POINT_COLUMNS))
    return incidents.incident_report(all_states(spark, root), _rules(spark, root), points, _in_week(read_table(spark, root, "log_events")))


def login_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Expected logins to the shop and their band for every minute of the week, learned from the traffic week."""
    logins = rq.unique_requests(_in_week(read_table(spark, root, "request_log")).filter(F.col("service") == "shop-api"), rq.POINT_COLUMNS)
    return login_model.fit_login_model(login_model.minute_counts(rq.request_points(logins), WEEK_START, WEEK_END))
