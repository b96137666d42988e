"""Named queries over a data folder: ``query(spark, data_dir) -> DataFrame``.

Each function reads the tables of the folder (``trip_records``,
``taxi_zones``, ``raw_csv_lines``, ``run_logs``), runs one report, analysis
or job and returns its result lazily, so callers decide whether to show,
collect or write it. The report functions prepare the trips inline; the
batch job in :mod:`fareflow.plans.jobs` instead stages the enriched table
once and runs every report from it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators import graph, quality
from fareflow.operators.prepare import DEFAULT_YEAR, rejected_trips
from fareflow.operators.prepare import prepare_trips as prepare_trips_op
from fareflow.plans import analytics, demand, feed, fleet, jobs, learning, publishing, reports, routes, shifts
from fareflow.session import checkpoint_root, scratch_dir
from fareflow.sources.csv_lines import parse_trip_lines, parse_zone_lines
from fareflow.sources.enriched import write_enriched
from fareflow.sources.tables import (METER_TABLE, RAW_LINES_TABLE, RUN_LOG_TABLE, TRIP_TABLE, ZONE_TABLE, load_trips, load_zones,
                                     read_lines_table, table_path)
from fareflow.streaming.rides import first_messages, whole_rides

Query = Callable[[SparkSession, str], DataFrame]


def prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched trips of a data folder (lazy; prepared on use)."""
    return prepare_trips_op(load_trips(spark, data_dir), load_zones(spark, data_dir))


def _report_query(name: str) -> Query:
    report = reports.REPORTS[name]

    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(prepared(spark, data_dir))

    query.__name__ = name
    query.__qualname__ = name
    query.__doc__ = f"{(report.__doc__ or name).strip()}\n\nOver the enriched trips of ``data_dir``."
    return query


# One query per report of the catalogue.
avg_distance = _report_query("avg_distance")
avg_total_amount = _report_query("avg_total_amount")
avg_duration = _report_query("avg_duration")
avg_efficiency = _report_query("avg_efficiency")
vendor_share = _report_query("vendor_share")
avg_passengers = _report_query("avg_passengers")
avg_tip = _report_query("avg_tip")
trips_by_hour = _report_query("trips_by_hour")
trips_by_month = _report_query("trips_by_month")
pickup_zones = _report_query("pickup_zones")
avg_borough_trips_by_weekday = _report_query("avg_borough_trips_by_weekday")
avg_distinct_distance_by_hour = _report_query("avg_distinct_distance_by_hour")
distinct_distances = _report_query("distinct_distances")
avg_tip_by_weekday_hour = _report_query("avg_tip_by_weekday_hour")
dropoff_zones_nightlife = _report_query("dropoff_zones_nightlife")
dropoff_zones = _report_query("dropoff_zones")
pickup_zones_summer = _report_query("pickup_zones_summer")
pickup_zones_winter = _report_query("pickup_zones_winter")
pickup_borough_share = _report_query("pickup_borough_share")
dropoff_borough_share = _report_query("dropoff_borough_share")
pickup_zones_by_payment = _report_query("pickup_zones_by_payment")
payments_by_hour = _report_query("payments_by_hour")
avg_distinct_total_by_hour = _report_query("avg_distinct_total_by_hour")
dropoff_zones_fall = _report_query("dropoff_zones_fall")
dropoff_zones_summer = _report_query("dropoff_zones_summer")
dropoff_zones_spring = _report_query("dropoff_zones_spring")
dropoff_zones_winter = _report_query("dropoff_zones_winter")
pickup_zones_fall = _report_query("pickup_zones_fall")
pickup_zones_spring = _report_query("pickup_zones_spring")
pickup_zones_nightlife = _report_query("pickup_zones_nightlife")
pickup_zones_by_weekday = _report_query("pickup_zones_by_weekday")
dropoff_zones_by_weekday = _report_query("dropoff_zones_by_weekday")
avg_borough_trips_by_day = _report_query("avg_borough_trips_by_day")
pickups_by_borough_hour = _report_query("pickups_by_borough_hour")
dropoffs_by_borough_hour = _report_query("dropoffs_by_borough_hour")
avg_borough_pickups_by_hour = _report_query("avg_borough_pickups_by_hour")
avg_passengers_by_borough_weekday_hour = _report_query("avg_passengers_by_borough_weekday_hour")
avg_total_by_weekday_hour = _report_query("avg_total_by_weekday_hour")
dropoff_zones_by_payment = _report_query("dropoff_zones_by_payment")
payments_by_borough = _report_query("payments_by_borough")
payment_counts = _report_query("payment_counts")
distance_range = _report_query("distance_range")
duration_range = _report_query("duration_range")
total_amount_range = _report_query("total_amount_range")
avg_daily_trips_by_weekday = _report_query("avg_daily_trips_by_weekday")
avg_daily_trips_by_month = _report_query("avg_daily_trips_by_month")
avg_distance_by_hour = _report_query("avg_distance_by_hour")
avg_distance_by_borough_hour = _report_query("avg_distance_by_borough_hour")
avg_tip_by_borough_hour = _report_query("avg_tip_by_borough_hour")
top_payment_by_borough = _report_query("top_payment_by_borough")
top_zone_by_borough_payment = _report_query("top_zone_by_borough_payment")
top_payment_by_hour = _report_query("top_payment_by_hour")
pickup_zones_for_payment = _report_query("pickup_zones_for_payment")
avg_hourly_revenue = _report_query("avg_hourly_revenue")
nightlife_vs_overall_dropoffs = _report_query("nightlife_vs_overall_dropoffs")


def prepare_trips(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Clean and enrich the trips of ``data_dir`` and write the enriched
    table once, partitioned by pickup month; returns the table as stored.

    It is kept in ``table_dir``, where a finished table of the same files is
    used again. Without ``table_dir``, the folder lies under the session's
    shared checkpoint folder and is named by the state of the input files, so
    a later call writes a new table only if a file has changed.
    """
    if table_dir is None:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
            [table_path(data_dir, TRIP_TABLE), table_path(data_dir, ZONE_TABLE)])
        state = files.agg(F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))).first()[0]
        table_dir = f"{checkpoint_root(spark)}/fareflow-enriched-{state.lower()}"
    return jobs.staged_for_run(spark, load_trips(spark, data_dir), load_zones(spark, data_dir), table_dir, DEFAULT_YEAR, resuming=True)


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw trips cleaning drops, with the reason, written as a
    quarantine table beside a staged enriched table; returns the
    quarantine table as stored."""
    out = scratch_dir(spark, "prepared")
    trips = load_trips(spark, data_dir)
    write_enriched(prepare_trips_op(trips, load_zones(spark, data_dir)), f"{out}/enriched")
    rejected_trips(trips).write.parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/rejected")


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by each cleaning rule and known defects of kept rows."""
    return quality.trip_quality_report(load_trips(spark, data_dir), load_zones(spark, data_dir))


def exact_duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip records submitted more than once, with their copy count."""
    return quality.exact_duplicates(load_trips(spark, data_dir))


def ingest_trip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trip rows from the trip files of the raw-lines table, written
    as a Parquet table; returns the table as stored."""
    path = scratch_dir(spark, "trips")
    parse_trip_lines(read_lines_table(spark, table_path(data_dir, RAW_LINES_TABLE))).write.parquet(path)
    return spark.read.parquet(path)


def ingest_zone_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed zone rows from the lookup file of the raw-lines table."""
    return parse_zone_lines(read_lines_table(spark, table_path(data_dir, RAW_LINES_TABLE)))


def _analysis_query(fn, name: str) -> Query:
    def query(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(prepared(spark, data_dir))

    query.__name__ = name
    query.__qualname__ = name
    query.__doc__ = f"{(fn.__doc__ or name).strip()}\n\nOver the enriched trips of ``data_dir``."
    return query


od_matrix = _analysis_query(analytics.od_matrix, "od_matrix")
zone_hourly_demand = _analysis_query(analytics.zone_hourly_demand, "zone_hourly_demand")
monthly_borough_revenue = _analysis_query(analytics.monthly_borough_revenue, "monthly_borough_revenue")
approx_distinct_routes_by_month = _analysis_query(
    analytics.approx_distinct_routes_by_month, "approx_distinct_routes_by_month")
approx_fare_quantiles_by_hour = _analysis_query(
    analytics.approx_fare_quantiles_by_hour, "approx_fare_quantiles_by_hour")
approx_duration_quantiles_by_borough = _analysis_query(
    analytics.approx_duration_quantiles_by_borough, "approx_duration_quantiles_by_borough")
approx_top_routes = _analysis_query(analytics.approx_top_routes, "approx_top_routes")
sample_trips_by_month = _analysis_query(analytics.sample_trips_by_month, "sample_trips_by_month")
tip_rate_by_borough_hour = _analysis_query(analytics.tip_rate_by_borough_hour, "tip_rate_by_borough_hour")
avg_speed_by_hour = _analysis_query(analytics.avg_speed_by_hour, "avg_speed_by_hour")
hourly_trip_volume_by_zone_and_weekday = _analysis_query(
    analytics.hourly_trip_volume_by_zone_and_weekday, "hourly_trip_volume_by_zone_and_weekday")
zone_fleet_balance = _analysis_query(fleet.zone_fleet_balance, "zone_fleet_balance")
trips_underway_by_hour = _analysis_query(fleet.trips_underway_by_hour, "trips_underway_by_hour")
shared_ride_savings = _analysis_query(fleet.shared_ride_savings, "shared_ride_savings")
fewest_taxis_needed = _analysis_query(fleet.fewest_taxis_needed, "fewest_taxis_needed")
demand_change_points = _analysis_query(demand.demand_change_points, "demand_change_points")
publishable_trip_counts = _analysis_query(publishing.publishable_trip_counts, "publishable_trip_counts")
fastest_zone_routes = _analysis_query(routes.fastest_zone_routes, "fastest_zone_routes")
zone_communities = _analysis_query(routes.zone_communities, "zone_communities")
trip_anomalies = _analysis_query(quality.trip_anomalies, "trip_anomalies")
tip_amount_model = _analysis_query(learning.tip_amount_model, "tip_amount_model")
trip_duration_model = _analysis_query(learning.trip_duration_model, "trip_duration_model")
zone_demand_clusters = _analysis_query(learning.zone_demand_clusters, "zone_demand_clusters")
zone_demand_forecast = _analysis_query(learning.zone_demand_forecast, "zone_demand_forecast")
zone_demand_forecast_backtest = _analysis_query(
    learning.zone_demand_forecast_backtest, "zone_demand_forecast_backtest")


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default report selection over the folder's trips into a new
    output folder under the shared checkpoint folder; returns the run log
    (``report``, ``elapsed_ns``)."""
    out = scratch_dir(spark, "reports")
    return jobs.run_reports(spark, load_trips(spark, data_dir), load_zones(spark, data_dir), out)


def summarize_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run summary of the folder's saved timing logs."""
    return jobs.summarize_runs(read_lines_table(spark, table_path(data_dir, RUN_LOG_TABLE)))


def zone_flow_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones grouped into connected components of the trip network; each
    component is named by its smallest location id."""
    comps = graph.connected_components(graph.trip_edges(prepared(spark, data_dir)))
    return comps.select(F.col("id").alias("location_id"), F.col("component").alias("component_id"))


def zone_flow_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of zones in the trip network, edges weighted by trips."""
    ranks = graph.pagerank(graph.trip_edges(prepared(spark, data_dir)))
    return ranks.select(F.col("id").alias("location_id"), "rank")


def merge_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips of the feed as last corrected: a table stored by pickup year
    and month, brought up to date delivery by delivery."""
    path = scratch_dir(spark, "feed-trips")
    feed.follow_feed(spark.read.parquet(table_path(data_dir, feed.FEED_TABLE)), load_zones(spark, data_dir), path)
    return feed.read_trips(spark, path)


def refresh_daily_zone_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, distance, tips and revenue per day, pickup zone and payment
    type, kept up to date from what each delivery of the feed changes."""
    trips, totals = scratch_dir(spark, "feed-trips"), scratch_dir(spark, "feed-totals")
    messages = spark.read.parquet(table_path(data_dir, feed.FEED_TABLE))
    feed.follow_feed(messages, load_zones(spark, data_dir), trips, totals)
    return feed.read_totals(spark, totals)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue of each pickup month as reported after each delivery of the feed."""
    return feed.revenue_restatements(spark.read.parquet(table_path(data_dir, feed.FEED_TABLE)))


def taxi_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working shifts of the taxis whose meters send start and end messages."""
    return shifts.taxi_shifts(whole_rides(first_messages(spark.read.parquet(table_path(data_dir, METER_TABLE)))))


def distinct_routes_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of different routes in every calendar week and month,
    from daily sketches that are stored once and answer for any period."""
    path = scratch_dir(spark, "route-sketches")
    routes.write_route_sketches(prepared(spark, data_dir), path)
    return routes.distinct_routes(spark, path, routes.weeks_and_months(spark, path))
