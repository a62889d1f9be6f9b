"""Alarm evaluation: threshold, run-length, anomaly-band and composite alarms.

Rules arrive as a small table (see ``alarm_rules``). Every alarm gets a
dense grid of periods over the evaluation window, so a silent period is a
row with a NULL value and the missing-data policy can apply to it. States
are computed with window frames partitioned by alarm; each partition is one
alarm over a bounded window, so work spreads across alarms.

State rule: ALARM when each of the last ``n_periods`` periods breaches,
else OK. A silent period is not breaching under ``notBreaching``, breaching
under ``breaching``, repeats the previous state under ``ignore``, and under
``missing`` (or no policy) breaks the run; ``n_periods`` silent periods in a
row then give INSUFFICIENT_DATA. The state before the first period is OK.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsframe.functions.periods import period_start, periods_column, ts_lit
from opsframe.functions.quantiles import exact_percentiles
from opsframe.functions.series import dims_contain
from opsframe.session import work_dir

OK, ALARM, INSUFFICIENT = "OK", "ALARM", "INSUFFICIENT_DATA"
COMPARISON_OPS = [">", ">=", "<", "<="]
BASIC_STATS = ["Sum", "Average", "Maximum", "SampleCount"]


def normalize_rules(rules: DataFrame) -> DataFrame:
    """Defaults for unset rule fields: one period per run, exact dimension match."""
    defaults = {"n_periods": F.lit(1), "match": F.lit("exact")}
    return rules.withColumns({c: F.coalesce(F.col(c), v) for c, v in defaults.items() if c in rules.columns})


def compare(op: Column, value: Column, threshold: Column) -> Column:
    return (F.when(op == ">", value > threshold).when(op == ">=", value >= threshold)
            .when(op == "<", value < threshold).when(op == "<=", value <= threshold))


def percentile_stats(rules: DataFrame) -> list[str]:
    """Distinct ``pN`` statistics named by the rules (a handful of names)."""
    rows = rules.filter(F.col("stat").rlike(r"^p\d+(\.\d+)?$")).select("stat").distinct().collect()
    return sorted(r.stat for r in rows)


# Expression statistics and the metrics each one reads.
EXPRESSION_INPUTS = {"ErrorRatePercent": ("ErrorCount", "RequestLatencyMs")}


def expand_expressions(rules: DataFrame) -> DataFrame:
    """Expression rules become one selector row per input metric (pooled, roll-up)."""
    inputs = F.lit(None).cast("array<string>")
    for metric, names in EXPRESSION_INPUTS.items():
        inputs = F.when(F.col("metric") == metric, F.array(*[F.lit(n) for n in names])).otherwise(inputs)
    expr = rules.filter(F.col("stat") == "Expression").withColumn("metric", F.explode(inputs)).withColumn(
        "match", F.lit("rollup"))
    return rules.filter(F.col("stat") != "Expression").unionByName(expr)


def select_points(points: DataFrame, rules: DataFrame) -> DataFrame:
    """Points of each rule's series: equal dims (``exact``) or containing them (``rollup``).

    Rules join on the (namespace, metric) equi-key, so points are never paired with every rule. Equality is tested
    as containment plus equal size, without building text keys.
    """
    r = expand_expressions(normalize_rules(rules)).select(
        "alarm", "namespace", "metric", F.col("dims").alias("_sel"), "match", "stat", "period_s")
    joined = points.filter(F.col("value").isNotNull()).join(r, ["namespace", "metric"])
    contains = dims_contain(F.col("dims"), F.col("_sel"))
    chosen = F.when(F.col("match") == "rollup", contains).otherwise(
        contains & (F.size("dims") == F.size("_sel")))
    return joined.filter(chosen)


def alarm_values(points: DataFrame, rules: DataFrame) -> DataFrame:
    """(alarm, period_start, value): each rule's statistic over its pooled series.

    Sum, Average, Maximum, SampleCount and expressions come from one
    aggregate of cheap buffers. Exact percentiles are computed by sorting,
    only over the points of percentile rules.
    """
    chosen = select_points(points, rules).withColumn(
        "period_start", period_start(F.col("ts"), F.col("period_s")))
    pstats = percentile_stats(rules)
    if pstats:
        # Both the simple aggregate and the percentile sort read the selected points: keep one copy.
        work_dir(points.sparkSession)
        chosen = chosen.select("alarm", "period_start", "stat", "metric", "value").checkpoint(eager=True)
    simple = chosen.filter(~F.col("stat").isin(*pstats)) if pstats else chosen
    agg = simple.groupBy("alarm", "period_start").agg(
        F.sum("value").alias("Sum"), F.avg("value").alias("Average"), F.max("value").alias("Maximum"),
        F.count("value").cast("double").alias("SampleCount"), F.first("stat").alias("_stat"),
        F.count_if(F.col("metric") == "ErrorCount").alias("_e"),
        F.count_if(F.col("metric") == "RequestLatencyMs").alias("_n"))
    expression = F.when((F.col("_e") > 0) & (F.col("_n") > 0), F.lit(100.0) * F.col("_e") / F.col("_n"))
    value = F.when(F.col("_stat") == "Expression", expression)
    for name in BASIC_STATS:
        value = F.when(F.col("_stat") == name, F.col(name)).otherwise(value)
    out = agg.select("alarm", "period_start", value.alias("value"))
    for p in pstats:
        rows = chosen.filter(F.col("stat") == p)
        out = out.unionByName(exact_percentiles(rows, ["alarm", "period_start"], "value", [float(p[1:])], ["value"]))
    return out


def rule_grid(rules: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Every period of every rule in ``[start, end)``, generated per rule."""
    return rules.select("*", F.explode(periods_column(start, end, F.col("period_s"))).alias("period_start"))


def evaluate(values: DataFrame, rules: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """States per alarm and period from per-period values and comparison rules."""
    grid = rule_grid(normalize_rules(rules).select("alarm", "period_s", "op", "threshold", "n_periods", "missing"),
                     start, end)
    filled = grid.join(values, ["alarm", "period_start"], "left")
    silent = F.col("value").isNull()
    policy = F.coalesce(F.col("missing"), F.lit("missing"))
    breach = F.when(~silent, F.coalesce(compare(F.col("op"), F.col("value"), F.col("threshold")), F.lit(False))) \
        .otherwise(policy == "breaching")
    marked = filled.withColumn("_b", breach).withColumn("_s", silent)
    return states_from_breaches(marked)


def states_from_breaches(marked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """ALARM/OK/INSUFFICIENT_DATA from per-period breach (``_b``) and silence (``_s``) flags.

    The run of breaches ending at a period is its index minus the index of
    the last non-breaching period (a running max over the alarm's periods),
    so run lengths can differ per rule while every frame stays fixed.
    An alarm starts OK. ``keep`` names further columns to return.
    """
    w = Window.partitionBy("alarm").orderBy("period_start")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    i = F.row_number().over(w)
    indexed = marked.withColumn("_i", i)
    last_quiet = F.max(F.when(~F.col("_b"), F.col("_i"))).over(upto)
    last_heard = F.max(F.when(~F.col("_s"), F.col("_i"))).over(upto)
    runs = indexed.withColumn("_q", last_quiet).withColumn("_h", last_heard)
    runs = runs.withColumn("_run", F.when(F.col("_q").isNotNull(), F.col("_i") - F.col("_q")).otherwise(F.col("_i"))).withColumn(
        "_silent_run", F.when(F.col("_h").isNotNull(), F.col("_i") - F.col("_h")).otherwise(F.col("_i")))
    n = F.col("n_periods")
    policy = F.coalesce(F.col("missing"), F.lit("missing"))
    computed = (F.when(F.col("_run") >= n, F.lit(ALARM))
                .when((policy == "missing") & (F.col("_silent_run") >= n), F.lit(INSUFFICIENT))
                .otherwise(F.lit(OK)))
    staged = runs.withColumn("_state", F.when(F.col("_s") & (policy == "ignore"), F.lit(None)).otherwise(computed))
    carried = F.coalesce(F.last("_state", ignorenulls=True).over(upto), F.lit(OK))
    eval_ts = F.timestamp_micros(F.unix_micros("period_start") + F.col("period_s").cast("bigint") * 1_000_000)
    cols = ["alarm", "period_start", eval_ts.alias("eval_ts"), "value", carried.alias("state"), *keep]
    return staged.select(*cols)


def comparison_rules(rules: DataFrame) -> DataFrame:
    return rules.filter(F.col("op").isin(*COMPARISON_OPS))


def anomaly_band(values: DataFrame, rules: DataFrame, start: dt.datetime, end: dt.datetime,
                 history: int = 60, min_history: int = 10) -> DataFrame:
    """Band alarms: mean +/- ``band_width`` sample deviations of the previous ``history`` periods.

    A band exists only with at least ``min_history`` non-null values in that
    history. A silent period, or one without a band, is not breaching; the
    state is ALARM when the last ``n_periods`` periods breach.
    """
    grid = rule_grid(normalize_rules(rules).select("alarm", "period_s", "band_width", "n_periods", "missing"),
                     start, end)
    filled = grid.join(values, ["alarm", "period_start"], "left")
    w = Window.partitionBy("alarm").orderBy("period_start").rowsBetween(-history, -1)
    mean, sd, seen = F.avg("value").over(w), F.stddev_samp("value").over(w), F.count("value").over(w)
    banded = filled.withColumn("_mean", mean).withColumn("_sd", sd).withColumn("_seen", seen)
    has_band = F.col("_seen") >= min_history
    lower = F.when(has_band, F.col("_mean") - F.col("band_width") * F.col("_sd"))
    upper = F.when(has_band, F.col("_mean") + F.col("band_width") * F.col("_sd"))
    marked = banded.withColumn("lower", lower).withColumn("upper", upper).withColumn(
        "_b", F.coalesce((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")), F.lit(False))
    ).withColumn("_s", F.col("value").isNull()).withColumn("missing", F.lit("notBreaching"))
    return states_from_breaches(marked, keep=("lower", "upper"))


def composite(states: DataFrame, rules: DataFrame, start: dt.datetime, end: dt.datetime,
              step_s: int = 60) -> DataFrame:
    """Composite ``and`` alarms at every ``step_s`` boundary in ``(start, end]``.

    A member's state at a boundary is that of its latest period ending at or
    before it (OK before its first). Member states are mapped to the first
    boundary at or after their ``eval_ts`` and carried forward per member.
    """
    comps = rules.filter(F.col("op") == "and").select(F.col("alarm").alias("composite"),
                                                      F.explode("members").alias("member"))
    width = step_s * 1_000_000
    base = F.unix_micros(ts_lit(start))
    n = int((end - start).total_seconds() // step_s)
    grid = comps.select("composite", "member",
                        F.explode(F.sequence(base + F.lit(width), base + F.lit(n * width), F.lit(width))).alias("b"))
    micros = F.unix_micros("eval_ts")
    b = micros + F.pmod(F.lit(width) - F.pmod(micros, F.lit(width)), F.lit(width))
    mapped = states.select(F.col("alarm").alias("member"), b.alias("b"), "eval_ts", "state").groupBy(
        "member", "b").agg(F.max_by("state", "eval_ts").alias("state"))
    w = Window.partitionBy("composite", "member").orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    joined = grid.join(mapped, ["member", "b"], "left")
    carried = joined.withColumn("state", F.coalesce(F.last("state", ignorenulls=True).over(w), F.lit(OK)))
    out = carried.groupBy("composite", "b").agg(F.bool_and(F.col("state") == ALARM).alias("_all"))
    return out.select(F.col("composite").alias("alarm"), F.timestamp_micros("b").alias("eval_ts"),
                      F.when(F.col("_all"), F.lit(ALARM)).otherwise(F.lit(OK)).alias("state"))


def transitions(states: DataFrame, rules: DataFrame) -> DataFrame:
    """One event per state change and per action; the first state is compared with OK."""
    w = Window.partitionBy("alarm").orderBy("eval_ts")
    prev = F.coalesce(F.lag("state").over(w), F.lit(OK))
    changes = states.withColumn("old_state", prev).filter(F.col("old_state") != F.col("state"))
    return with_actions(changes.select("alarm", "eval_ts", "old_state", F.col("state").alias("new_state")), rules)


def with_actions(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """State changes with a row for each of their alarm's actions, or one row if it has none."""
    return changes.join(rules.select("alarm", "actions"), "alarm", "left").select(
        "alarm", "eval_ts", "old_state", "new_state",
        F.explode_outer(F.when(F.size("actions") > 0, F.col("actions"))).alias("action"))


def status_board(states: DataFrame, rules: DataFrame, since_default: dt.datetime,
                 as_of: dt.datetime | None = None, prefix: str | None = None,
                 overrides: DataFrame | None = None) -> DataFrame:
    """Each alarm's current state and since when it holds.

    ``overrides`` (alarm, eval_ts, state) are set by hand and last until the
    next evaluation: at equal times an override wins.
    """
    rows = states.select("alarm", "eval_ts", "state", F.lit(0).alias("_manual"))
    if overrides is not None:
        rows = rows.unionByName(overrides.select("alarm", "eval_ts", "state", F.lit(1).alias("_manual")))
    if as_of is not None:
        rows = rows.filter(F.col("eval_ts") <= ts_lit(as_of))
    w = Window.partitionBy("alarm").orderBy("eval_ts", "_manual")
    marked = rows.withColumn("_prev", F.coalesce(F.lag("state").over(w), F.lit(OK)))
    per = marked.groupBy("alarm").agg(
        F.max_by("state", F.struct("eval_ts", "_manual")).alias("state"),
        F.max_by(F.struct("eval_ts", "state"), F.when(F.col("_prev") != F.col("state"),
                                                     F.struct("eval_ts", "_manual"))).alias("_last_change"))
    names = rules.select("alarm")
    if prefix is not None:
        names = names.filter(F.col("alarm").startswith(prefix))
    joined = names.join(per, "alarm", "left")
    current = F.coalesce(F.col("state"), F.lit(OK))
    since = F.when(F.col("_last_change.state") == current, F.col("_last_change.eval_ts"))
    return joined.select("alarm", current.alias("state"), F.coalesce(since, ts_lit(since_default)).alias("since"))


def step_adjustments(states: DataFrame, rules: DataFrame) -> DataFrame:
    """Capacity change for each period in ALARM, from step bounds offset from the threshold.

    A step matches when ``lower < offset <= upper``; a NULL bound is open.
    """
    stepped = rules.filter(F.size("steps") > 0).select("alarm", "threshold", "steps")
    rows = states.filter(F.col("state") == ALARM).join(stepped, "alarm")
    offset = F.col("value") - F.col("threshold")
    match = F.filter("steps", lambda s: (s["lower"].isNull() | (s["lower"] < offset))
                     & (s["upper"].isNull() | (offset <= s["upper"])))
    return rows.select("alarm", "eval_ts", "value", offset.alias("offset"),
                       F.get(match, 0)["adjustment"].alias("adjustment"))


def evaluate_all(values: DataFrame, rules: DataFrame, start: dt.datetime, end: dt.datetime,
                 composite_step_s: int = 60) -> DataFrame:
    """States of every rule from per-period values: comparisons, bands, then composites.

    Output rows: alarm, period_start, eval_ts, value, state; composites have
    one row per ``composite_step_s`` boundary and a NULL value.
    """
    cmp_states = evaluate(values, comparison_rules(rules), start, end)
    band_rules = rules.filter(F.col("op") == "outside_band")
    band_states = anomaly_band(values, band_rules, start, end).select(
        "alarm", "period_start", "eval_ts", "value", "state")
    members = cmp_states.unionByName(band_states)
    comp = composite(members, rules, start, end, composite_step_s).select(
        "alarm", F.timestamp_micros(F.unix_micros("eval_ts") - F.lit(composite_step_s * 1_000_000)).alias("period_start"),
        "eval_ts", F.lit(None).cast("double").alias("value"), "state")
    return members.unionByName(comp)


def time_in_state(states: DataFrame, start: dt.datetime) -> DataFrame:
    """Seconds each alarm spent in each state since ``start``, from its evaluation rows.

    An evaluation judges the period that ends with it, so each state counts for
    the time since the alarm's previous evaluation, the first since ``start``.
    """
    w = Window.partitionBy("alarm").orderBy("eval_ts")
    since = F.coalesce(F.lag("eval_ts").over(w), ts_lit(start))
    spans = states.select("alarm", "state", (F.unix_micros("eval_ts") - F.unix_micros(since)).alias("_us"))
    return spans.groupBy("alarm", "state").agg((F.sum("_us") / F.lit(1_000_000)).alias("seconds"),
                                               F.count(F.lit(1)).alias("periods"))
