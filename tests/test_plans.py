"""Plan properties: no Python UDFs, no unpartitioned windows over unbounded inputs, pushed
filters and pruned columns at the scan, and merges that read only touched partitions."""

from __future__ import annotations

import re

import pytest

from dockwatch.plans import catalog
from dockwatch.plans.warehouse import Warehouse
from tests.builders import forecast_payload, forecast_rows, plan_text
from tests.conftest import scale_dir

READ_ONLY = [
    "forecast_decode", "forecast_union_locations", "station_decode", "feed_metadata",
    "weather_fact", "weather_dedup_last", "station_snapshots", "station_dimension",
    "quality_gate", "check_not_null", "check_foreign_key", "feed_gate_report",
    "network_gate_pass_rate", "stg_station_status", "city_daily_demand", "station_latest_status",
    "station_history", "live_snapshot", "live_kpis", "lowest_availability", "city_demand_series",
    "live_snapshot_by_network", "live_bikes_rollup", "repeatedly_empty", "station_hourly_profile",
    "station_state_transitions", "station_empty_streaks", "station_turnover",
    "station_anomaly_alerts", "network_daily_availability", "ebike_share_daily",
    "capacity_drift", "rain_vs_availability", "stale_source_stations",
    "station_attribute_changes", "distinct_stations_approx", "occupancy_quantiles_approx",
    "station_neighbors", "late_landings", "forecast_revisions", "run_by_run_backfill",
]

# Windows without a partition are allowed only over inputs with a proven small bound:
# the top-k rank runs over at most k rows, the backfill prefix over one row per day.
BOUNDED_GLOBAL_WINDOWS = {"lowest_availability": 1, "run_by_run_backfill": 1}


def _unpartitioned_windows(plan: str) -> int:
    n = 0
    for block in plan.split("\n\n"):
        lines = block.split("\n")
        if not re.search(r"\) Window\b", lines[0]):
            continue
        args = next(line for line in lines if line.startswith("Arguments:"))
        depth, groups = 0, 0
        for ch in args[len("Arguments:"):]:
            if ch == "[":
                if depth == 0:
                    groups += 1
                depth += 1
            elif ch == "]":
                depth -= 1
        n += groups < 3
    return n


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_stays_in_the_jvm_and_windows_are_partitioned(spark, name):
    plan = plan_text(getattr(catalog, name)(spark, scale_dir("sf0.001")))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in plan
    assert _unpartitioned_windows(plan) <= BOUNDED_GLOBAL_WINDOWS.get(name, 0)


def test_filters_and_columns_reach_the_scan(spark):
    plan = plan_text(catalog.city_demand_series(spark, scale_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[.*EqualTo\(network_id,velonor\)", plan)
    plan = plan_text(catalog.repeatedly_empty(spark, scale_dir("sf0.001")))
    assert "ReadSchema: struct<station_id:string,snapshot_at:timestamp,available_bikes:int>" \
        in plan


def test_merge_reads_only_touched_partitions(spark, tmp_path):
    from dockwatch.plans import jobs
    wh = Warehouse(spark, str(tmp_path / "wh"))
    rows = [(i, "Ghent", f"2026-{m:02d}-14T06:00:00+00:00", f"2026-{m:02d}-14T06:01:00+00:00",
             forecast_payload([f"2026-{m:02d}-14T08:00"], [20.0], [0.0], [1]))
            for i, m in enumerate((3, 6, 9), start=1)]
    jobs.weather_etl(wh, forecast_rows(spark, rows))
    incoming = jobs.weather_winners(forecast_rows(spark, rows[:1]))
    plan = plan_text(wh.touched("weather_fact", incoming))
    assert re.search(r"PartitionFilters: .*observed_month#\d+ = 2026-03-01", plan)
    assert wh.touched("weather_fact", incoming).count() == 1


def test_the_gate_shuffles_readings_once(spark):
    plan = plan_text(catalog.quality_gate(spark, scale_dir("sf0.001")))
    tree = plan.split("\n\n")[0]
    assert len(re.findall(r"\bExchange\b", tree)) == 1
