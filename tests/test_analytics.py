"""Quality accounting, copies, flows, demand series, sketches and sampling."""

from __future__ import annotations

import pytest

from row_checks import assert_same_rows, duck_views
from fareflow.operators import quality
from fareflow.operators.prepare import REJECTED_TRIPS_SQL, over_prepared_sql, prepare_trips, rejected_trips
from fareflow.plans import analytics
from fareflow.sources.tables import load_trips, load_zones


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def trips(spark, data_dir):
    return load_trips(spark, data_dir)


@pytest.fixture(scope="module")
def enriched(spark, data_dir):
    t = prepare_trips(load_trips(spark, data_dir), load_zones(spark, data_dir)).cache()
    yield t
    t.unpersist()


@pytest.fixture(scope="module")
def duck(data_dir):
    return duck_views(data_dir)


def test_quality_report_matches_sql(spark, trips, data_dir, duck):
    report = quality.trip_quality_report(trips, load_zones(spark, data_dir))
    assert report.columns == ["check", "row_count"]
    rows = {r["check"]: r["row_count"] for r in report.collect()}
    assert list(rows) == quality.QUALITY_CHECKS
    assert rows["input"] == rows["missing_time"] + rows["outside_year"] + rows["kept"]
    assert_same_rows(report.collect(), duck.execute(quality.TRIP_QUALITY_REPORT_SQL).fetchall())


def test_exact_duplicates_match_sql_and_law(trips, duck):
    dups = quality.exact_duplicates(trips)
    assert_same_rows(dups.collect(), duck.execute(quality.EXACT_DUPLICATE_TRIPS_SQL).fetchall())
    extra = sum(r["copies"] - 1 for r in dups.select("copies").collect())
    assert extra == trips.count() - trips.distinct().count()


def test_rejected_trips_partition_the_input(trips, enriched, duck):
    rejected = rejected_trips(trips)
    assert_same_rows(rejected.collect(), duck.execute(REJECTED_TRIPS_SQL).fetchall())
    kept = trips.count() - rejected.count()
    assert kept == prepare_trips(trips, trips.sparkSession.createDataFrame(
        [(1, "x", "y", None)], "location_id int, borough string, zone string, service_zone string")).count()


@pytest.mark.parametrize("name", ["od_matrix", "zone_hourly_demand", "monthly_borough_revenue", "approx_top_routes",
                                  "tip_rate_by_borough_hour", "avg_speed_by_hour",
                                  "hourly_trip_volume_by_zone_and_weekday"])
def test_analysis_matches_sql(name, enriched, duck):
    df = getattr(analytics, name)(enriched)
    expected = duck.execute(getattr(analytics, f"{name.upper()}_SQL"))
    assert df.columns == [d[0] for d in expected.description]
    assert_same_rows(df.collect(), expected.fetchall())


def test_distinct_routes_within_error(enriched, duck):
    exact = dict(duck.execute(over_prepared_sql("""
        SELECT pu_month, count(DISTINCT (pu_location_id, do_location_id)) FROM prepared
        WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL GROUP BY pu_month""")).fetchall())
    est = {r["pu_month"]: r["distinct_routes"] for r in analytics.approx_distinct_routes_by_month(enriched).collect()}
    assert set(est) == set(exact)
    for month, n in exact.items():
        assert abs(est[month] - n) <= 0.05 * n


def _rank_ok(values, got, q):
    """``got`` is one of ``values`` with a rank within 0.01 n of q n."""
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_fare_quantiles_within_rank_error(enriched):
    by_hour = {}
    for r in enriched.select("pu_hour", "total_amount").where("total_amount IS NOT NULL").collect():
        by_hour.setdefault(r[0], []).append(r[1])
    rows = analytics.approx_fare_quantiles_by_hour(enriched).collect()
    assert {r["pu_hour"] for r in rows} == set(by_hour)
    for r in rows:
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert _rank_ok(by_hour[r["pu_hour"]], r[col], q)


def test_duration_quantiles_within_rank_error(enriched):
    groups = {}
    for r in enriched.select("pu_borough", "trip_duration").collect():
        groups.setdefault(r[0], []).append(r[1])
    rows = analytics.approx_duration_quantiles_by_borough(enriched).collect()
    assert {r["pu_borough"] for r in rows} == set(groups)
    for r in rows:
        assert r["p50"] <= r["p95"]
        assert _rank_ok(groups[r["pu_borough"]], r["p50"], 0.5)
        assert _rank_ok(groups[r["pu_borough"]], r["p95"], 0.95)


def test_sample_is_reproducible_and_covers_every_month(enriched):
    a = analytics.sample_trips_by_month(enriched)
    b = analytics.sample_trips_by_month(enriched.repartition(5))
    assert_same_rows(a.collect(), b.collect())
    total = enriched.count()
    n = a.count()
    assert 0.005 * total <= n <= 0.02 * total
    months = {r[0] for r in enriched.select("pu_month").distinct().collect()}
    if total > 20_000:
        assert {r[0] for r in a.select("pu_month").distinct().collect()} == months


def test_anomaly_counts_match_sql(enriched, duck):
    df = quality.trip_anomalies(enriched)
    expected = duck.execute(quality.TRIP_ANOMALIES_SQL)
    assert df.columns == [d[0] for d in expected.description]
    rows = df.collect()
    assert [r["check"] for r in rows] == [n for n, _ in quality.ANOMALY_RULES]
    assert_same_rows(rows, expected.fetchall())
