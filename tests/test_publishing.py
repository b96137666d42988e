"""Publishable trip counts: against SQL and the promise that no group is small."""

from __future__ import annotations

import datetime as dt

import pytest

from row_checks import assert_same_rows, duck_views
from fareflow.operators.prepare import prepare_trips
from fareflow.plans.publishing import PUBLISHABLE_TRIP_COUNTS_SQL, publishable_trip_counts
from fareflow.schema import TRIP_COLUMNS
from fareflow.sources.tables import load_trips, load_zones


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_match_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    trips = prepare_trips(load_trips(spark, data_dir), load_zones(spark, data_dir))
    found = publishable_trip_counts(trips)
    rows = found.collect()
    expected = duck_views(data_dir).execute(PUBLISHABLE_TRIP_COUNTS_SQL)
    assert found.columns == [d[0] for d in expected.description]
    assert_same_rows(rows, expected.fetchall())
    assert min(r["trip_count"] for r in rows) >= 10
    withheld = trips.distinct().count() - sum(r["trip_count"] for r in rows)
    assert 0 <= withheld < 10 * 12 * trips.select("pu_borough", "do_borough").distinct().count()


def test_each_trip_is_counted_at_the_first_level_with_a_large_enough_group(spark):
    # Made-up trips: day of May, hour, minute, zone and borough of the pickup.
    trips = [(1, 8, 0, 1, "A"), (1, 8, 9, 1, "A"), (1, 8, 9, 1, "A"), (1, 9, 0, 1, "A"), (1, 23, 0, 1, "A"), (1, 5, 0, 2, "A"), (1, 6, 0, 3, "A"),
             (2, 8, 0, 1, "A"), (3, 8, 0, 1, "A"), (2, 8, 0, None, None)]
    df = spark.createDataFrame([(dt.datetime(2017, 5, d, h, m), z, b, 9, "B") for d, h, m, z, b in trips],
                               "pickup_ts timestamp_ntz, pu_location_id int, pu_borough string, do_location_id int, do_borough string")
    df = df.selectExpr("*", *[f"CAST(NULL AS double) AS {c}" for c in TRIP_COLUMNS if c not in df.columns])
    found = publishable_trip_counts(df, smallest=2).orderBy("level").collect()
    assert [(r["level"], r["period_start"].day, r["period_start"].hour, r["pu_location_id"], r["pu_borough"], r["trip_count"]) for r in found] == [
        (1, 1, 8, 1, "A", 2), (2, 1, 0, 1, "A", 2), (3, 1, 0, None, "A", 2), (4, 1, 0, None, "A", 2)]
