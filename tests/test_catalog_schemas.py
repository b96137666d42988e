"""Output columns and types of the catalogue queries that have no
reference SQL (the others are compared column by column with DuckDB)."""

from __future__ import annotations

import pytest

from fareflow.plans import catalog

EXPECTED = {
    "ingest_trip_csv": (
        "path string, line_no bigint, vendor_id int, pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, "
        "passenger_count int, trip_distance double, rate_code_id int, store_and_fwd_flag string, "
        "pu_location_id int, do_location_id int, payment_type int, fare_amount double, extra double, "
        "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double"
    ),
    "ingest_zone_csv": "location_id int, borough string, zone string, service_zone string",
    "approx_distinct_routes_by_month": "pu_month int, distinct_routes bigint",
    "approx_fare_quantiles_by_hour": "pu_hour int, p50 double, p90 double, p99 double",
    "approx_duration_quantiles_by_borough": "pu_borough string, p50 bigint, p95 bigint",
    "zone_flow_components": "location_id int, component_id int",
    "zone_flow_pagerank": "location_id int, rank double",
    "tip_amount_model": "train_rows bigint, test_rows bigint, rmse double, baseline_rmse double",
    "trip_duration_model": "train_rows bigint, test_rows bigint, mae double, baseline_mae double",
    "zone_demand_clusters": "location_id int, borough string, zone string, trip_count bigint, peak_hour int, cluster int",
    "zone_demand_forecast": (
        "pu_location_id int, forecast_hour timestamp_ntz, pu_weekday string, pu_hour int, forecast_trips double"
    ),
    "zone_demand_forecast_backtest": (
        "zones bigint, hours bigint, actual_trips double, forecast_trips double, mae double, naive_mae double"
    ),
    "run_reports": "report string, elapsed_ns bigint",
    "fewest_taxis_needed": "pickup_date date, trip_count bigint, taxi_count bigint",
    "demand_change_points": "pu_location_id int, from_date date, to_date date, mean_trips double",
    "publishable_trip_counts": (
        "level int, period_start timestamp_ntz, pu_location_id int, do_location_id int, pu_borough string, do_borough string, trip_count bigint"
    ),
    "revenue_restatements": "pickup_month date, delivery_no int, trip_count bigint, total_sum double",
    "taxi_shifts": (
        "taxi_id bigint, shift_start timestamp_ntz, shift_end timestamp_ntz, ride_count bigint, occupied_seconds bigint, total_sum double"
    ),
    "fastest_zone_routes": "pu_location_id int, do_location_id int, direct_seconds double, fastest_seconds double, via array<int>",
    "zone_communities": "location_id int, community_id int",
    "distinct_routes_any_period": "from_date date, to_date date, distinct_routes bigint",
}


def _ddl(schema) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_query_columns_and_types(name, spark, sf0001):
    df = getattr(catalog, name)(spark, sf0001)
    assert _ddl(df.schema) == EXPECTED[name]
    assert df.limit(1).count() >= 0


def test_sample_keeps_the_enriched_columns(spark, sf0001):
    from fareflow.schema import ENRICHED_COLUMNS

    assert catalog.sample_trips_by_month(spark, sf0001).columns == ENRICHED_COLUMNS
