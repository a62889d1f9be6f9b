"""Alarm states kept in a stream's state store, one entry for each group of alarms that depend on each other.

A group is an alarm alone, or composite alarms with their members. Its entry holds the samples of periods that are
still open and, for each alarm, its state and run lengths, so no batch reads earlier data again. A timer wakes the
group each time the watermark closes another minute. Periods without samples are judged then too: silence needs no
row to end an alarm, or to raise one.

Open periods keep sums and counts, and the distinct values with their counts only for alarms on percentiles. The
states are those of ``opsframe.operators.alarms``, judged one period after the other.
"""

from __future__ import annotations

import json
import math
import operator
import statistics
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from opsframe.operators.alarms import ALARM, COMPARISON_OPS, INSUFFICIENT, OK

MINUTE = 60_000_000
HISTORY, LEAST_HISTORY = 60, 10
# Points that a task sums up at once.
MOST_POINTS = 1 << 20
CHANGES = "alarm string, eval_us long, old_state string, new_state string, late_points long"
PARTIALS = "group string, alarm string, start_us long, total double, samples long, largest double, errors long, served long, counts string"

_COMPARE = dict(zip(COMPARISON_OPS, (operator.gt, operator.ge, operator.lt, operator.le), strict=True))


def alarm_groups(rules: DataFrame) -> dict[str, list[dict]]:
    """The rules (a configuration table) by group; a group is named after its first alarm."""
    rows = {r.alarm: r.asDict() for r in rules.select("alarm", "stat", "period_s", "op", "threshold", "n_periods", "missing", "band_width", "members").collect()}
    group = {alarm: alarm for alarm in rows}
    for alarm, rule in rows.items():
        linked = {group[x] for x in (alarm, *(rule["members"] or [])) if x in rows}
        group = {x: min(linked) if mine in linked else mine for x, mine in group.items()}
    found: dict[str, list[dict]] = {}
    for alarm in sorted(rows):
        found.setdefault(group[alarm], []).append(rows[alarm])
    return found


def combine_points(groups: dict[str, list[dict]]):
    """Sum up a task's points by alarm and period, so that few rows travel to an alarm that many points concern."""
    of_alarm = {rule["alarm"]: name for name, rules in groups.items() for rule in rules}
    with_values = {rule["alarm"] for rules in groups.values() for rule in rules if (rule["stat"] or "").startswith("p")}
    types = {"string": pa.string(), "long": pa.int64(), "double": pa.float64()}
    schema = pa.schema([(name, types[kind]) for name, kind in map(str.split, PARTIALS.split(", "))])
    names = schema.names

    def summed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        points = pa.Table.from_batches(batches)
        value = points["value"]
        points = points.set_column(points.column_names.index("value"), "value", pc.if_else(pc.is_nan(value), None, value))
        for name, metric in (("errors", "ErrorCount"), ("served", "RequestLatencyMs")):
            points = points.append_column(name, pc.equal(points["metric"], metric).cast(pa.int64()))
        found = points.group_by(["alarm", "start_us"]).aggregate(
            [("value", "sum"), ("value", "count"), ("value", "max"), ("errors", "sum"), ("served", "sum")])
        kept = points.filter(pc.is_in(points["alarm"], pa.array(sorted(with_values), pa.string()))).filter(pc.field("value").is_valid())
        values = kept.group_by(["alarm", "start_us", "value"]).aggregate([([], "count_all")])
        counts: dict[tuple, dict[float, int]] = {}
        for alarm, start, value, n in zip(*(values[c].to_pylist() for c in ("alarm", "start_us", "value", "count_all")), strict=True):
            counts.setdefault((alarm, start), {})[value] = n
        alarms, starts = found["alarm"].to_pylist(), found["start_us"].to_pylist()
        texts = [json.dumps(counts[key]) if key in counts else None for key in zip(alarms, starts, strict=True)]
        columns = [pa.array([of_alarm[x] for x in alarms], pa.string()), pa.array(alarms, pa.string())]
        columns += [found[c].combine_chunks() for c in ("start_us", "value_sum", "value_count", "value_max", "errors_sum", "served_sum")]
        return pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], names)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A row without samples for each group: groups start with the first batch even if they never get a point.
        yield pa.RecordBatch.from_pylist([{"group": name, "samples": 0, "errors": 0, "served": 0} for name in groups], schema)
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= MOST_POINTS:
                yield summed(held)
                held, rows = [], 0
        if rows:
            yield summed(held)

    return combine


def _percentile(counts: dict[str, int], p: float) -> float:
    """Linear interpolation between the two samples around the p-th percentile."""
    ordered = sorted((float(value), n) for value, n in counts.items())
    place = (sum(n for _, n in ordered) - 1) * p / 100

    def at(rank: int) -> float:
        for value, n in ordered:
            if rank < n:
                return value
            rank -= n
        return ordered[-1][0]

    low, high = at(math.floor(place)), at(math.ceil(place))
    return low + (high - low) * (place - math.floor(place))


def _value(rule: dict, found: dict | None) -> float | None:
    """The rule's statistic of a period, None if silent."""
    if not found:
        return None
    stat = rule["stat"]
    if stat == "Expression":
        return 100 * found["errors"] / found["served"] if found["errors"] and found["served"] else None
    if stat.startswith("p"):
        return _percentile(found["counts"], float(stat[1:]))
    return {"Sum": found["total"], "Average": found["total"] / found["samples"], "Maximum": found["largest"], "SampleCount": found["samples"]}[stat]


def _judge(rule: dict, mine: dict, value: float | None) -> str:
    """The state after one more period; ``mine`` carries the run lengths, the last state and a band's recent values."""
    policy, periods = rule["missing"] or "missing", rule["n_periods"] or 1
    if rule["op"] == "outside_band":
        policy, seen = "notBreaching", [x for x in mine["recent"] if x is not None]
        breach = False
        if value is not None and len(seen) >= LEAST_HISTORY:
            breach = abs(value - statistics.fmean(seen)) > rule["band_width"] * statistics.stdev(seen)
        mine["recent"] = [*mine["recent"], value][-HISTORY:]
    elif value is None:
        breach = policy == "breaching"
    else:
        breach = _COMPARE[rule["op"]](value, rule["threshold"])
    mine["run"] = mine["run"] + 1 if breach else 0
    mine["silent"] = mine["silent"] + 1 if value is None else 0
    if value is None and policy == "ignore":
        return mine["state"]
    if mine["run"] >= periods:
        return ALARM
    return INSUFFICIENT if policy == "missing" and mine["silent"] >= periods else OK


class AlarmGroups(StatefulProcessor):
    """Judges every period of ``[start, end)`` once the watermark has passed it, and returns the state changes."""

    def __init__(self, groups: dict[str, list[dict]], start_us: int, end_us: int):
        self.groups, self.start, self.end = groups, start_us, end_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.stored = handle.getValueState("group", "entry string")

    def _load(self) -> dict:
        if self.stored.exists():
            return json.loads(self.stored.get()[0])
        return {"judged": self.start, "open": {}, "alarms": {}}

    def _wake(self, judged: int) -> None:
        if judged < self.end:
            self.handle.registerTimer((judged + MINUTE) // 1000)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        entry, late = self._load(), {}
        known = self.stored.exists()
        periods = {rule["alarm"]: (rule["period_s"] or 0) * 1_000_000 for rule in self.groups[key[0]]}
        for row in (row for frame in rows for row in frame[frame["samples"] > 0].itertuples(index=False)):
            start = int(row.start_us)
            if start + periods[row.alarm] <= entry["judged"]:
                late[row.alarm] = late.get(row.alarm, 0) + int(row.samples)
                continue
            found = entry["open"].setdefault(row.alarm, {}).setdefault(str(start), {"total": 0.0, "samples": 0, "largest": row.largest, "errors": 0, "served": 0, "counts": {}})
            found["largest"] = max(found["largest"], row.largest)
            for name in ("total", "samples", "errors", "served"):
                found[name] += getattr(row, name)
            if isinstance(row.counts, str):
                for value, n in json.loads(row.counts).items():
                    found["counts"][value] = found["counts"].get(value, 0) + n
        self.stored.update((json.dumps(entry, default=float),))
        if not known:
            self._wake(entry["judged"])
        yield self._changes([(alarm, None, None, None, n) for alarm, n in late.items()])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        entry = self._load()
        upto = min(timerValues.getCurrentWatermarkInMs() * 1000 // MINUTE * MINUTE, self.end)
        changes = self._advance(self.groups[key[0]], entry, upto)
        self.stored.update((json.dumps(entry, default=float),))
        self._wake(entry["judged"])
        yield self._changes(changes)

    def _advance(self, rules: list[dict], entry: dict, upto: int) -> list[tuple]:
        """Judge all periods that end after the last judged minute, up to ``upto``."""
        before, changes = entry["judged"], []
        minutes: dict[int, dict[str, str]] = {}  # member states by the first minute at which composites see them
        for rule in rules:
            alarm, width = rule["alarm"], (rule["period_s"] or 0) * 1_000_000
            mine = entry["alarms"].setdefault(alarm, {"state": OK, "run": 0, "silent": 0, "recent": []})
            if rule["op"] == "and":
                continue
            open_ = entry["open"].get(alarm, {})
            first = self.start + (before - self.start) // width * width  # the earliest period that ends after ``before``
            for start in range(first, upto - width + 1, width):
                state = _judge(rule, mine, _value(rule, open_.pop(str(start), None)))
                if state != mine["state"]:
                    changes.append((alarm, start + width, mine["state"], state, 0))
                    minutes.setdefault(-(-(start + width) // MINUTE) * MINUTE, {})[alarm] = state
                mine["state"] = state
        composites = [rule for rule in rules if rule["op"] == "and"]
        if composites:
            seen = entry.setdefault("seen", {})
            for minute in sorted(minutes):
                seen.update(minutes[minute])
                for rule in composites:
                    mine = entry["alarms"][rule["alarm"]]
                    state = ALARM if rule["members"] and all(seen.get(x) == ALARM for x in rule["members"]) else OK
                    if state != mine["state"]:
                        changes.append((rule["alarm"], minute, mine["state"], state, 0))
                        mine["state"] = state
        entry["judged"] = max(before, upto)
        return changes

    @staticmethod
    def _changes(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=[x.split()[0] for x in CHANGES.split(", ")])

    def close(self) -> None:
        pass
