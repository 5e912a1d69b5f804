"""Quality checks and the gate: order of checks, boundaries and messages."""

from __future__ import annotations

import pytest

from dockwatch.operators import checks, readings
from tests.builders import plan_text, reading, records, run_of


def gate_of(spark, rows, **kw):
    return checks.quality_gate(readings.derive(records(spark, rows)), **kw)


def test_too_few_stations_raises(spark):
    report = gate_of(spark, [reading(1, bikes="2", docks="8")])
    with pytest.raises(ValueError, match="Expected at least"):
        checks.raise_on_rejection(report)


def test_99_fails_and_100_passes(spark):
    r99 = gate_of(spark, run_of(99)).collect()[0]
    r100 = gate_of(spark, run_of(100)).collect()[0]
    assert not r99["passed"] and r99["message"] == "Expected at least 100 stations; received 99."
    assert r100["passed"] and r100["message"] is None and r100["avg_occupancy_pct"] == 20.8


def test_first_failure_only(spark):
    rows = run_of(98) + [reading(500, "neg", bikes="-1", docks="5")]
    (r,) = gate_of(spark, rows).collect()
    assert r["message"] == "Expected at least 100 stations; received 99."
    assert r["empty_stations"] is None


def test_negative_then_duplicate(spark):
    neg = run_of(100) + [reading(500, "s0001", bikes="-1")]
    (r,) = gate_of(spark, neg).collect()
    assert r["message"] == "Station availability cannot be negative."
    dup = run_of(100) + [reading(500, "s0001", bikes="3", name="Other")]
    (r,) = gate_of(spark, dup).collect()
    assert r["message"] == "Duplicate station snapshots detected."


def test_duplicate_count_treats_null_ids_as_one_key(spark):
    rows = run_of(3) + [reading(10, None), reading(11, None)]
    stats = checks.run_stats(readings.derive(records(spark, rows)))
    (r,) = checks.check_duplicate_keys(stats).collect()
    assert r["duplicate_readings"] == 1


@pytest.mark.parametrize("source,passed", [
    ("2025-12-04T11:00:07.250000+00:00", True),        # 180 minutes
    ("2025-12-04T10:59:37.250000+00:00", False),       # 180.5 minutes
    (None, True),
])
def test_freshness_boundary(spark, source, passed):
    rows = [reading(1, source=source)]
    stats = checks.run_stats(readings.derive(records(spark, rows)))
    (r,) = checks.check_freshness(stats, limit=180).collect()
    assert r["passed"] is passed
    if not passed:
        assert r["message"] == "Bike-share source is stale (180 minutes old)."


def test_freshness_off_by_default_in_gate(spark):
    rows = run_of(100, source="2020-01-01T00:00:00+00:00")
    (r,) = gate_of(spark, rows).collect()
    assert r["passed"]


def test_summary_counts_raw_numbers_and_rounds_in_tenths(spark):
    rows = [reading(1, bikes="0", docks="0"), reading(2, "b", bikes="1", docks="15",
                                                      capacity="16"),
            reading(3, "c", bikes="0", docks="4", renting="false")]
    stats = checks.run_stats(readings.derive(records(spark, rows)))
    (r,) = checks.quality_summary(stats).collect()
    assert (r["stations"], r["empty_stations"], r["full_stations"]) == (3, 2, 1)
    assert r["avg_occupancy_pct"] == 2.1   # (0 + 6.2 + 0) / 3 = 2.0666...


def test_not_null_and_foreign_key(spark):
    rows = [reading(1), reading(2, None), reading(3, "zz", name=None)]
    df = records(spark, rows)
    nn = {r["column_name"]: r["null_readings"] for r in checks.check_not_null(df).collect()}
    assert nn["station_id"] == 1 and nn["station_name"] == 1 and nn["network"] == 0
    dim = spark.createDataFrame([("q7",)], "station_id string")
    fk = checks.check_foreign_key(readings.derive(df), dim).collect()
    assert [(r["station_id"], r["readings"]) for r in fk] == [("zz", 1)]


def test_non_empty(spark):
    empty = spark.createDataFrame([], "x int")
    rows = {r["feed"]: r for r in checks.check_non_empty(empty, records(spark, [reading(1)]))
            .collect()}
    assert rows["weather"]["message"] == "No weather records were extracted."
    assert rows["stations"]["passed"]
    with pytest.raises(ValueError, match="No weather"):
        checks.require_non_empty(empty, checks.MSG_NO_WEATHER)


def test_gate_plan_stays_in_the_jvm(spark):
    plan = plan_text(gate_of(spark, run_of(3)))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEval" not in plan
    assert "HashAggregate" in plan
