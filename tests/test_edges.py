"""Hand-computed edge cases on tiny tables built in the test.

All trips and zones here are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from fareflow.operators.prepare import prepare_trips
from fareflow.plans import reports
from fareflow.schema import TRIP_FIELDS, TRIP_SCHEMA, ZONE_SCHEMA

D = dt.datetime


def trips_df(spark, rows):
    """Trips from dicts; unspecified columns get ordinary values."""
    base = {
        "vendor_id": 1, "pickup_ts": D(2017, 4, 5, 10, 0), "dropoff_ts": D(2017, 4, 5, 10, 10),
        "passenger_count": 1, "trip_distance": 1.0, "rate_code_id": 1, "store_and_fwd_flag": "N",
        "pu_location_id": 1, "do_location_id": 2, "payment_type": 1, "fare_amount": 5.0, "extra": 0.5,
        "mta_tax": 0.5, "tip_amount": 1.0, "tolls_amount": 0.0, "improvement_surcharge": 0.3, "total_amount": 7.3,
    }
    return spark.createDataFrame([tuple({**base, **r}[n] for n, _ in TRIP_FIELDS) for r in rows], TRIP_SCHEMA)


@pytest.fixture(scope="module")
def zones(spark):
    return spark.createDataFrame(
        [(1, "A", "Alpha", "Core"), (2, "B", "Beta", "Outer"), (3, "B", "Twin", "Outer"),
         (4, "B", "Twin", "Outer"), (5, "Unknown", "NA", None)],
        ZONE_SCHEMA,
    )


def prep(spark, zones, rows):
    return prepare_trips(trips_df(spark, rows), zones)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_cleaning_rules(spark, zones):
    t = prep(spark, zones, [
        {"pickup_ts": None},
        {"dropoff_ts": None},
        {"pickup_ts": D(2016, 12, 31, 23, 55), "dropoff_ts": D(2017, 1, 1, 0, 5)},
        {"pickup_ts": D(2017, 12, 31, 23, 55), "dropoff_ts": D(2018, 1, 1, 0, 5)},
        {"pickup_ts": D(2017, 5, 31, 23, 50), "dropoff_ts": D(2017, 6, 1, 0, 10), "total_amount": -7.3,
         "passenger_count": 0},
    ])
    r = one(t)
    assert (r["pu_month"], r["do_month"]) == (5, 6)
    assert r["total_amount"] == -7.3 and r["passenger_count"] == 0
    assert one(reports.pickup_zones_spring(t))["trip_count"] == 1
    assert one(reports.dropoff_zones_summer(t))["trip_count"] == 1
    assert reports.pickup_zones_summer(t).count() == 0


@pytest.mark.parametrize("tz", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_duration_and_calendar_ignore_session_time_zone(spark, zones, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        r = one(prep(spark, zones, [{"pickup_ts": D(2017, 3, 12, 1, 50), "dropoff_ts": D(2017, 3, 12, 3, 10)}]))
        assert r["trip_duration"] == 4800
        assert (r["pu_hour"], r["do_hour"], r["pu_weekday"], r["pu_day"]) == (1, 3, "Sunday", 12)
        # Wall-clock times inside the spring-forward gap of some zones.
        r = one(prep(spark, zones, [{"pickup_ts": D(2017, 3, 12, 2, 56, 54), "dropoff_ts": D(2017, 3, 12, 3, 16, 45)}]))
        assert r["trip_duration"] == 1191 and r["pu_hour"] == 2
        r = one(prep(spark, zones, [{"pickup_ts": D(2017, 11, 5, 1, 30), "dropoff_ts": D(2017, 11, 6, 1, 29, 59)}]))
        assert r["trip_duration"] == 86399
        r = one(prep(spark, zones, [{"pickup_ts": D(2017, 6, 2, 10, 0), "dropoff_ts": D(2017, 5, 12, 9, 0, 1)}]))
        assert r["trip_duration"] == -(21 * 86400 + 3599)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_nightlife_boundaries(spark, zones):
    inside = [D(2017, 1, 6, 0, 30), D(2017, 1, 6, 4, 59), D(2017, 1, 6, 20, 0), D(2017, 1, 7, 23, 59)]
    outside = [D(2017, 1, 6, 5, 0), D(2017, 1, 6, 19, 59), D(2017, 1, 8, 1, 0), D(2017, 1, 5, 23, 0)]
    rows = [{"pickup_ts": ts, "dropoff_ts": ts, "pu_location_id": 1} for ts in inside]
    rows += [{"pickup_ts": ts, "dropoff_ts": ts, "pu_location_id": 2} for ts in outside]
    t = prep(spark, zones, rows)
    got = {r["location_id"]: r["trip_count"] for r in reports.pickup_zones_nightlife(t).collect()}
    assert got == {1: 4}
    got = {r["location_id"]: r["trip_count"] for r in reports.dropoff_zones_nightlife(t).collect()}
    assert got == {2: 4}


def test_efficiency_skips_zero_durations(spark, zones):
    start = D(2017, 2, 1, 12, 0)
    rows = [
        {"trip_distance": 2.0, "pickup_ts": start, "dropoff_ts": start + dt.timedelta(seconds=100)},
        {"trip_distance": 5.0, "pickup_ts": start, "dropoff_ts": start},
        {"trip_distance": 1.0, "pickup_ts": start, "dropoff_ts": start - dt.timedelta(seconds=100)},
    ]
    assert one(reports.avg_efficiency(prep(spark, zones, rows)))["avg_efficiency"] == pytest.approx(0.005)


def test_distinct_means_and_plain_means(spark, zones):
    ts = D(2017, 2, 1, 12, 0)
    rows = [{"pu_location_id": 1, "trip_distance": float(d), "pickup_ts": ts, "dropoff_ts": ts} for d in (1, 1, 1, 9)]
    rows.append({"pu_location_id": 2, "trip_distance": 1.0, "pickup_ts": ts, "dropoff_ts": ts})
    t = prep(spark, zones, rows)
    assert one(reports.avg_distinct_distance_by_hour(t))["avg_distance"] == pytest.approx(11 / 3)
    assert one(reports.avg_distance_by_hour(t))["avg_distance"] == pytest.approx(2.6)
    assert reports.distinct_distances(t).count() == 3


def test_distinct_totals_and_hourly_revenue(spark, zones):
    rows = [
        {"total_amount": 10.0, "pickup_ts": D(2017, 1, 5, 9, 0), "dropoff_ts": D(2017, 1, 5, 9, 5)},
        {"total_amount": 10.0, "pickup_ts": D(2017, 2, 5, 9, 0), "dropoff_ts": D(2017, 2, 5, 9, 5)},
        {"total_amount": 40.0, "pickup_ts": D(2017, 1, 6, 9, 0), "dropoff_ts": D(2017, 1, 6, 9, 5)},
    ]
    t = prep(spark, zones, rows)
    assert one(reports.avg_distinct_total_by_hour(t))["avg_total_amount"] == pytest.approx(25.0)
    assert one(reports.avg_hourly_revenue(t))["avg_revenue"] == pytest.approx(20.0)


def test_borough_cell_means_and_daily_means(spark, zones):
    friday = D(2017, 1, 6, 10, 0)
    rows = [{"pu_location_id": 1, "pickup_ts": friday, "dropoff_ts": friday}] * 3
    rows += [{"pu_location_id": 2, "pickup_ts": friday, "dropoff_ts": friday}]
    t = prep(spark, zones, rows)
    assert one(reports.avg_borough_trips_by_weekday(t))["avg_trips"] == pytest.approx(2.0)
    assert one(reports.avg_daily_trips_by_weekday(t))["avg_trips"] == pytest.approx(4.0)
    assert one(reports.avg_borough_pickups_by_hour(t))["avg_trips"] == pytest.approx(2.0)
    assert one(reports.avg_borough_trips_by_day(t))["avg_trips"] == pytest.approx(2.0)


def test_vendor_share_with_null_vendor(spark, zones):
    t = prep(spark, zones, [{"vendor_id": v} for v in (1, 1, 1, 2, None)])
    got = {r["vendor_id"]: (r["trip_count"], r["pct"]) for r in reports.vendor_share(t).collect()}
    assert got == {1: (3, 75.0), 2: (1, 25.0), None: (0, 0.0)}


def test_unmatched_and_null_ids_in_rankings(spark, zones):
    t = prep(spark, zones, [{"pu_location_id": 99}, {"pu_location_id": None}, {"pu_location_id": 5},
                            {"pu_location_id": 3}, {"pu_location_id": 4}])
    got = {r["location_id"]: (r["borough"], r["zone"], r["zone_count"], r["trip_count"])
           for r in reports.pickup_zones(t).collect()}
    assert got[99] == (None, None, 0, 1)
    assert got[None] == (None, None, 0, 0)
    assert got[5] == ("Unknown", "NA", 1, 1)
    assert got[3] == ("B", "Twin", 1, 1) and got[4] == ("B", "Twin", 1, 1)
    shares = {r["pu_borough"]: (r["trip_count"], r["pct"]) for r in reports.pickup_borough_share(t).collect()}
    assert shares[None] == (0, 0.0)
    assert sum(p for _, p in shares.values()) == pytest.approx(100.0)


def test_repeated_lookup_id_repeats_trips(spark):
    zones = spark.createDataFrame([(1, "A", "Alpha", None), (1, "A", "Alpha", None), (2, "B", "Beta", None)], ZONE_SCHEMA)
    t = prepare_trips(trips_df(spark, [{"pu_location_id": 1, "do_location_id": 2}]), zones)
    assert t.count() == 2
    assert one(reports.pickup_zones(t))["trip_count"] == 2


def test_ties_go_to_lowest_key(spark, zones):
    rows = [{"pu_location_id": 1, "payment_type": p} for p in (2, 1, 2, 1)]
    rows += [{"pu_location_id": 3}, {"pu_location_id": 4}]
    t = prep(spark, zones, rows)
    top = {r["pu_borough"]: r["payment_type"] for r in reports.top_payment_by_borough(t).collect()}
    assert top["A"] == 1
    zone = {(r["borough"], r["payment_type"]): r["location_id"] for r in reports.top_zone_by_borough_payment(t).collect()}
    assert zone[("B", 1)] == 3
    ranked = reports.pickup_zones_by_weekday(t, limit=2).collect()
    assert [r["location_id"] for r in ranked] == [1, 3]


def test_no_trips(spark, zones):
    t = prep(spark, zones, [{"pickup_ts": None}])
    assert t.count() == 0
    for name in ["avg_distance", "avg_total_amount", "avg_duration", "avg_efficiency", "avg_passengers",
                 "avg_tip", "distance_range", "duration_range", "total_amount_range"]:
        r = one(reports.REPORTS[name](t))
        assert all(v is None for v in r)
    for name in ["pickup_zones", "trips_by_hour", "vendor_share", "avg_borough_trips_by_weekday", "payment_counts"]:
        assert reports.REPORTS[name](t).count() == 0


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_results_do_not_depend_on_ansi_mode(spark, zones, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        start = D(2017, 2, 1, 12, 0)
        t = prep(spark, zones, [{"trip_distance": 5.0, "pickup_ts": start, "dropoff_ts": start},
                                {"trip_distance": 2.0, "pickup_ts": start, "dropoff_ts": start + dt.timedelta(seconds=100)}])
        assert one(reports.avg_efficiency(t))["avg_efficiency"] == pytest.approx(0.02)
        assert one(reports.vendor_share(t))["pct"] == 100.0
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
