"""Quiet-zone alerts: against SQL, by hand, and however the trips arrive."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from row_checks import assert_same_rows, duck_views
from fareflow.schema import TRIP_SCHEMA
from fareflow.sources.tables import load_trips
from fareflow.streaming import quiet, windows


def watch(spark, parts, base):
    """Run the job over parts that arrive one after the other, restarted for each."""
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{base}/source")
        trips = windows.trip_table_stream(spark, f"{base}/source")
        quiet.start_quiet_zone_alerts(trips, f"{base}/job", f"{base}/checkpoint", available_now=True).awaitTermination()
    return quiet.current_alerts(spark, f"{base}/job")


@pytest.mark.parametrize("folder, order", [("sf0.001", "backwards"), ("odd", "mixed")])
def test_alerts_match_sql_in_any_order_of_arrival(spark, data_root, folder, order, workdir):
    data_dir = f"{data_root}/{folder}"
    trips = load_trips(spark, data_dir)
    expected = duck_views(data_dir).execute(quiet.QUIET_ZONE_ALERTS_SQL).fetchall()
    assert expected
    if order == "mixed":
        part = F.pmod(F.xxhash64("pickup_ts", "pu_location_id"), F.lit(3))
        parts = [trips.where(part == i) for i in range(3)]
    else:
        month = F.coalesce(F.month("pickup_ts"), F.lit(0))
        parts = [trips.where(month > 8), trips.where(month.between(5, 8)), trips.where(month < 5), trips.where(month < 2)]
    assert_same_rows(watch(spark, parts, workdir).collect(), expected)


@pytest.mark.parametrize("following, alerts", [(20, []), (21, [20])])
def test_alert_by_hand(spark, workdir, following, alerts):
    # Trips made up for the test: pickups each minute from 8:00 to 8:10, then one more; another zone shows the time.
    at = dt.datetime(2017, 5, 1, 8)
    minutes = [(4, m) for m in [*range(11), following]] + [(9, 25)]
    rows = spark.createDataFrame([(z, at + dt.timedelta(minutes=m)) for z, m in minutes], "pu_location_id int, pickup_ts timestamp_ntz")
    rows = rows.withColumn("dropoff_ts", F.col("pickup_ts"))
    trips = rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in TRIP_SCHEMA.fields])
    found = watch(spark, [trips], workdir).collect()
    assert [(r["pu_location_id"], r["last_pickup_ts"].minute, r["alert_ts"].minute) for r in found] == [(4, 10, a) for a in alerts]


def test_lists_of_pickups_may_overlap_and_come_in_pieces(spark):
    # Pickups made up for the test: three zones over 30 days, each day in up to three lists that repeat some seconds.
    draw = random.Random(5)
    lists = [(zone, day, sorted(draw.sample(range(86400), draw.choice([1, 3, 40]))))
             for zone in (3, 2**31 - 1, -4) for day in range(-10, 20) if draw.random() < 0.8 for _ in range(draw.randint(1, 3))]
    lists += [(zone, day, seconds[:2]) for zone, day, seconds in lists]
    expected = set()
    for zone in {x[0] for x in lists}:
        at = sorted({day * 86400 + s for z, day, seconds in lists if z == zone for s in seconds})
        for i in range(10, len(at)):
            alert = 2 * at[i] - at[i - 10]
            if i + 1 == len(at) or at[i + 1] > alert:
                expected.add((zone, at[i] // 86400, at[i], alert))
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 2)
    try:
        found = quiet.find_alerts(spark.createDataFrame(lists, "pu_location_id int, day int, seconds array<int>")).collect()
    finally:
        spark.conf.set(setting, before)
    assert len(expected) > 20 and len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_stored_files_do_not_grow_with_the_days_of_a_batch(spark, workdir):
    # Pickups made up for the test: one a day in each of three zones.
    trips = spark.range(300).selectExpr("cast(id % 3 as int) AS pu_location_id",
                                        "cast(date_add(date'2017-01-01', cast(id div 3 as int)) as timestamp_ntz) AS pickup_ts")
    quiet.alert_updater(workdir)(trips, 0)
    assert 0 < len(list(Path(workdir, "pickups").rglob("*.parquet"))) <= 8
