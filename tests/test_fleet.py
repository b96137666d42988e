"""Zone balance, trips under way, shared rides and fleet size: against SQL, by hand and by search."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from row_checks import assert_same_rows, duck_views
from fareflow.operators.prepare import prepare_trips
from fareflow.plans import fleet
from fareflow.schema import TRIP_COLUMNS
from fareflow.sources.tables import load_trips, load_zones


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fleet_queries_match_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    trips = prepare_trips(load_trips(spark, data_dir), load_zones(spark, data_dir)).cache()
    duck = duck_views(data_dir)
    for name in ["zone_fleet_balance", "trips_underway_by_hour", "shared_ride_savings"]:
        df = getattr(fleet, name)(trips)
        expected = duck.execute(getattr(fleet, f"{name.upper()}_SQL"))
        assert df.columns == [d[0] for d in expected.description]
        assert_same_rows(df.collect(), expected.fetchall())
    trips.unpersist()


def made_up_trips(spark, times, zones=(1, 2)):
    """Trips made up for the test, from pairs of minutes since midnight."""
    start = dt.datetime(2017, 3, 12)
    rows = [(start + dt.timedelta(minutes=a), start + dt.timedelta(minutes=b), *zones, i) for i, (a, b) in enumerate(times)]
    df = spark.createDataFrame(
        rows, "pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, pu_location_id int, do_location_id int, vendor_id int")
    missing = [c for c in TRIP_COLUMNS if c not in df.columns]
    return df.selectExpr("*", *[f"CAST(NULL AS double) AS {c}" for c in missing])


@pytest.mark.parametrize("times, expected", [
    ([(600, 630), (630, 675)], [(10, 1, 1.0), (11, 1, 0.25)]),
    ([(60, 300)], [(1, 1, 1.0), (2, 1, 1.0), (3, 1, 1.0), (4, 1, 1.0)]),
    ([(50, 130), (60, 120), (90, 90), (95, 80)], [(0, 1, 1 / 6), (1, 2, 2.0), (2, 1, 1 / 6)]),
    ([(5, 5)], []),
])
def test_trips_underway_by_hand(spark, times, expected):
    rows = fleet.trips_underway_by_hour(made_up_trips(spark, times)).orderBy("hour_start").collect()
    assert [(r[0].hour, r[1], pytest.approx(r[2])) for r in rows] == expected


def test_balance_since_midnight_by_hand(spark):
    leaving = made_up_trips(spark, [(480, 490)] * 3, zones=(7, None))
    arriving = made_up_trips(spark, [(590, 600)] * 5, zones=(None, 7))
    rows = fleet.zone_fleet_balance(leaving.union(arriving)).orderBy("hour").collect()
    assert [tuple(r)[2:] for r in rows] == [(8, 3, 0, -3), (10, 0, 5, 2)]


@pytest.mark.parametrize("minutes, saved", [([0, 5, 10, 15], 2), ([0, 4, 8], 1), ([0, 6], 0), ([1438, 1441], 1)])
def test_shared_rides_by_hand(spark, minutes, saved):
    trips = made_up_trips(spark, [(m, m + 9) for m in minutes])
    assert tuple(fleet.shared_ride_savings(trips.union(trips)).first()) == (1, 2, len(minutes), saved)


def fewest_by_matching(trips) -> int:
    """Trips less the most that can follow another one, found by augmenting paths."""
    def follows(a, b):
        return b[0] >= a[1] and b[2] == a[3] is not None or b[0] >= a[1] + 30

    taken = {}

    def place(a, seen) -> bool:
        for b in range(len(trips)):
            if b not in seen and follows(trips[a], trips[b]):
                seen.add(b)
                if b not in taken or place(taken[b], seen):
                    taken[b] = a
                    return True
        return False

    return len(trips) - sum(place(a, set()) for a in range(len(trips)))


def test_fewest_taxis_equal_the_best_matching(spark):
    pick = random.Random(6)
    days, parts = {}, []
    for day in range(40):
        made = [(a := pick.randrange(1380, 1440) if pick.random() < 0.1 else pick.randrange(0, 50 + 6 * day), a + pick.randrange(1, 40),
                 pick.choice([1, 2, 3, None]), pick.choice([1, 2, 3, None])) for _ in range(pick.randrange(1, 26))]
        days[dt.date(2017, 3, 1) + dt.timedelta(days=day)] = (len(set(made)), fewest_by_matching(sorted(set(made), key=str)))
        parts += [(dt.datetime(2017, 3, 1) + dt.timedelta(days=day, minutes=a), dt.datetime(2017, 3, 1) + dt.timedelta(days=day, minutes=b), p, q)
                  for a, b, p, q in made]
    df = spark.createDataFrame(parts, "pickup_ts timestamp_ntz, dropoff_ts timestamp_ntz, pu_location_id int, do_location_id int")
    trips = df.selectExpr("*", *[f"CAST(NULL AS double) AS {c}" for c in TRIP_COLUMNS if c not in df.columns])
    found = {r["pickup_date"]: (r["trip_count"], r["taxi_count"]) for r in fleet.fewest_taxis_needed(trips.union(trips)).collect()}
    assert found == days


@pytest.mark.parametrize("times, zones, taxis", [
    ([(480, 500), (529, 540)], (2, 2), 1), ([(480, 500), (529, 540)], (2, 3), 2), ([(480, 500), (530, 540)], (2, 3), 1),
    ([(480, 480)], (1, 1), None)])
def test_fewest_taxis_by_hand(spark, times, zones, taxis):
    found = fleet.fewest_taxis_needed(made_up_trips(spark, times, zones)).first()
    assert (found and found["taxi_count"]) == taxis


def test_no_more_trips_under_way_than_taxis(spark, sf0001):
    trips = prepare_trips(load_trips(spark, sf0001), load_zones(spark, sf0001))
    fewest = {r["pickup_date"]: r["taxi_count"] for r in fleet.fewest_taxis_needed(trips).collect()}
    once = trips.distinct().where("to_date(pickup_ts) = to_date(dropoff_ts)")
    for r in fleet.trips_underway_by_hour(once).collect():
        assert r["peak_trips"] <= fewest[r["hour_start"].date()]
