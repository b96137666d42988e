"""A trip table kept current from a feed, and the totals that follow it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fareflow.plans import feed
from fareflow.sources.tables import load_zones
from row_checks import assert_same_rows, duck_views


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_table_and_totals_follow_the_feed(spark, data_root, workdir, folder):
    data_dir = f"{data_root}/{folder}"
    duck = duck_views(data_dir, ("trip_feed", "taxi_zones"))
    # The months in three deliveries, in scrambled order.
    messages = spark.read.parquet(f"{data_dir}/trip_feed.parquet").withColumn("delivery_no", F.expr("delivery_no % 3"))
    zones, trips, totals = load_zones(spark, data_dir), f"{workdir}/trips", f"{workdir}/totals"
    feed.follow_feed(messages, zones, trips, totals)
    expected = duck.execute(feed.CURRENT_TRIPS_SQL).fetchall()
    assert_same_rows(feed.read_trips(spark, trips).collect(), expected)
    assert_same_rows(feed.read_totals(spark, totals).collect(), duck.execute(feed.DAILY_ZONE_TOTALS_SQL).fetchall())
    days = feed.changed_days(spark, totals)
    # A delivery merged again changes nothing.
    before = days.count()
    feed.follow_feed(messages.where("delivery_no = 1"), zones, trips, totals)
    assert feed.changed_days(spark, totals).count() == before
    assert_same_rows(feed.read_trips(spark, trips).collect(), expected)


# Made-up messages: id, delivery, trip, revision, voided, pickup, total.
MESSAGES = [
    (1, 1, 10, 1, False, "2017-01-05 10:00:00", 5.0),
    (2, 1, 11, 2, False, "2017-01-06 10:00:00", 7.0),  # its first record comes later
    (3, 1, 12, 1, False, "2017-01-07 10:00:00", None),
    (4, 2, 10, 2, False, "2017-02-01 10:00:00", 5.5),  # moves to another month
    (5, 2, 11, 1, False, "2017-03-06 10:00:00", 1.0),
    (6, 2, 12, 2, True, None, None),
    (7, 3, 12, 1, False, "2017-01-07 10:00:00", 9.0),  # withdrawn before
    (8, 3, 13, 1, False, "2016-12-31 10:00:00", 9.0),  # outside the years
]


def made_up_feed(spark):
    values = spark.createDataFrame(
        MESSAGES, "message_id long, delivery_no int, trip_id long, revision int, voided boolean, at string, total_amount double")
    trip = {name: F.lit(None).cast(dtype) for name, dtype in feed.ENRICHED_FIELDS[:17] if name != "total_amount"}
    trip |= {"pickup_ts": F.col("at").cast("timestamp_ntz"), "dropoff_ts": F.col("at").cast("timestamp_ntz")}
    return values.withColumns(trip).drop("at")


def test_corrections_move_and_withdraw_trips(spark, workdir, sf0001):
    messages, zones = made_up_feed(spark), load_zones(spark, sf0001)
    feed.follow_feed(messages, zones, f"{workdir}/trips", f"{workdir}/totals")
    trips = feed.read_trips(spark, f"{workdir}/trips")
    assert sorted((r.trip_id, r.pu_month, r.total_amount) for r in trips.collect()) == [(10, 2, 5.5), (11, 1, 7.0)]
    totals = feed.read_totals(spark, f"{workdir}/totals").collect()
    assert sorted((str(r.pickup_date), r.trip_count, r.total_sum, r.tip_sum) for r in totals) == [
        ("2017-01-06", 1, 7.0, None), ("2017-02-01", 1, 5.5, None)]
    days = feed.changed_days(spark, f"{workdir}/totals").collect()
    assert sorted((r.delivery_no, str(r.pickup_date)) for r in days) == [
        (1, "2017-01-05"), (1, "2017-01-06"), (1, "2017-01-07"), (2, "2017-01-05"), (2, "2017-01-07"), (2, "2017-02-01")]
    # The last delivery first gives the same trips.
    for delivery in (3, 2, 1):
        feed.merge_delivery(messages.where(F.col("delivery_no") == delivery), zones, f"{workdir}/reverse", delivery)
    assert_same_rows(feed.read_trips(spark, f"{workdir}/reverse").collect(), trips.collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restatements_match_the_table_built_anew(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    found = feed.revenue_restatements(spark.read.parquet(f"{data_dir}/trip_feed.parquet"))
    expected = duck_views(data_dir, ["trip_feed"]).execute(feed.REVENUE_RESTATEMENTS_SQL)
    assert found.columns == [d[0] for d in expected.description]
    assert_same_rows(found.collect(), expected.fetchall())


def test_restatements_by_hand(spark):
    found = feed.revenue_restatements(made_up_feed(spark)).collect()
    assert sorted((str(r.pickup_month), r.delivery_no, r.trip_count, r.total_sum) for r in found) == [
        ("2017-01-01", 1, 3, 12.0), ("2017-01-01", 2, 1, 7.0), ("2017-01-01", 3, 1, 7.0), ("2017-02-01", 2, 1, 5.5), ("2017-02-01", 3, 1, 5.5)]
