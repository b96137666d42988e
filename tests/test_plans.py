"""Physical plans: pushdown, pruning, broadcast lookups, one scan per
share report, partition pruning of the staged table, no Python UDFs."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from fareflow.operators.prepare import prepare_trips
from fareflow.plans import jobs, reports
from fareflow.sources.tables import load_trips, load_zones


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def scan_details(plan: str, table: str) -> str:
    """The detail block of the Parquet scan of one table."""
    blocks = re.findall(r"\(\d+\) Scan parquet.*?ReadSchema: [^\n]*", plan, flags=re.S)
    matching = [b for b in blocks if table in b]
    assert matching, f"no scan of {table}"
    return matching[0]


@pytest.fixture(scope="module")
def raw_prepared(spark, sf0001):
    return prepare_trips(load_trips(spark, sf0001), load_zones(spark, sf0001))


@pytest.fixture(scope="module")
def staged(spark, sf0001):
    return jobs.stage_enriched(spark, load_trips(spark, sf0001), load_zones(spark, sf0001))


def test_year_filter_and_pruning_reach_the_scan(raw_prepared):
    plan = plan_text(reports.trips_by_hour(raw_prepared))
    scan = scan_details(plan, "trip_records")
    assert "GreaterThanOrEqual(pickup_ts,2017-01-01T00:00)" in scan
    assert "LessThan(dropoff_ts,2018-01-01T00:00)" in scan
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert "fare_amount" not in read_schema and "tip_amount" not in read_schema


def test_lookups_are_broadcast(raw_prepared):
    plan = plan_text(reports.pickup_zones(raw_prepared))
    assert plan.count("BroadcastHashJoin LeftOuter") == 2
    assert "SortMergeJoin" not in plan


def test_share_reports_scan_the_trips_once(raw_prepared):
    for name in ["vendor_share", "pickup_borough_share", "dropoff_borough_share"]:
        plan = plan_text(reports.REPORTS[name](raw_prepared))
        assert plan.count("trip_records.parquet") == 1, name
        assert "Subquery" not in plan


@pytest.mark.parametrize("name", list(reports.REPORTS))
def test_no_python_in_report_plans(name, staged):
    plan = plan_text(reports.REPORTS[name](staged))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_season_reports_prune_month_folders(staged):
    plan = plan_text(reports.pickup_zones_summer(staged))
    assert re.search(r"PartitionFilters: \[.*pu_month.*\]", plan)
    plan = plan_text(reports.avg_tip(staged))
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert read_schema == "tip_amount:double"


def test_partial_aggregation_before_shuffle(staged):
    plan = plan_text(reports.pickup_zones(staged))
    tree = plan.split("\n\n")[0]
    assert "partial_count" in plan
    assert tree.count("HashAggregate") == 2
    # Tree lines run from the root down: final aggregate, shuffle, partial aggregate.
    lines = [ln.strip(" +-:") for ln in tree.splitlines()]
    order = [ln.split(" (")[0] for ln in lines if ln.startswith(("HashAggregate", "Exchange"))]
    assert order[-2:] == ["Exchange", "HashAggregate"]


def test_weekday_rankings_are_a_bounded_top_k(staged):
    plan = plan_text(reports.pickup_zones_by_weekday(staged))
    assert "TakeOrderedAndProject" in plan


def _analyses(staged):
    from fareflow.operators import quality
    from fareflow.plans import analytics

    names = ["od_matrix", "zone_hourly_demand", "monthly_borough_revenue", "approx_distinct_routes_by_month",
             "approx_fare_quantiles_by_hour", "approx_duration_quantiles_by_borough", "approx_top_routes",
             "sample_trips_by_month", "tip_rate_by_borough_hour", "avg_speed_by_hour",
             "hourly_trip_volume_by_zone_and_weekday"]
    out = {n: getattr(analytics, n)(staged) for n in names}
    out["trip_anomalies"] = quality.trip_anomalies(staged)
    return out


def test_trips_are_aggregated_by_hash(staged):
    """The aggregate that reads the trips (lowest in the plan tree) is a
    hash aggregate; a sort-based one would sort every input partition."""
    frames = {n: f(staged) for n, f in reports.REPORTS.items()}
    frames.update(_analyses(staged))
    for name, df in frames.items():
        tree = plan_text(df).split("\n\n")[0].splitlines()
        aggregates = [ln.strip(" +-:") for ln in tree if "Aggregate" in ln]
        if aggregates:
            assert aggregates[-1].startswith(("HashAggregate", "ObjectHashAggregate")), (name, aggregates[-1])
