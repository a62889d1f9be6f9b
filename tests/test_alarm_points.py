import json

import pyarrow as pa

from opsframe.streaming.alarm_state import combine_points


def test_points_of_many_batches_are_summed_into_one_row():
    """Made-up latencies of one period that come in fifty batches; one is not a number and counts for nothing."""
    groups = {"slow": [{"alarm": "slow", "stat": "p90"}, {"alarm": "sum", "stat": "Sum"}]}
    batches = [pa.RecordBatch.from_pydict({
        "alarm": ["slow", "slow", "sum"], "start_us": [60, 60, 60], "metric": ["RequestLatencyMs", "RequestLatencyMs", "ErrorCount"],
        "value": [float(n % 2), 2.5 if n else float("nan"), 1.0]}) for n in range(50)]
    rows = [row for batch in combine_points(groups)(iter(batches)) for row in batch.to_pylist()]
    first, slow, total = sorted(rows, key=lambda row: row["alarm"] or "")
    assert (first["group"], first["samples"]) == ("slow", 0)
    assert (slow["group"], slow["total"], slow["samples"], slow["largest"], slow["served"]) == ("slow", 25 + 49 * 2.5, 99, 2.5, 100)
    assert json.loads(slow["counts"]) == {"0.0": 25, "1.0": 25, "2.5": 49}
    assert (total["total"], total["samples"], total["errors"], total["counts"]) == (50, 50, 50, None)
