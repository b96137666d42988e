"""Held-out model errors, demand clusters and the demand forecast."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fareflow.operators.prepare import prepare_trips
from fareflow.plans import learning
from fareflow.schema import TRIP_COLUMNS
from fareflow.sources.tables import load_trips, load_zones


@pytest.fixture(scope="module")
def enriched(spark, sf001):
    t = prepare_trips(load_trips(spark, sf001), load_zones(spark, sf001)).cache()
    yield t
    t.unpersist()


def test_tip_model_beats_mean(enriched):
    row = learning.tip_amount_model(enriched).first()
    card = enriched.where("payment_type = 1 AND tip_amount IS NOT NULL")
    assert row["train_rows"] == card.where("pu_month <= 10").count()
    assert row["test_rows"] == card.where("pu_month >= 11").count()
    assert row["rmse"] < row["baseline_rmse"]


def test_duration_model_beats_mean(enriched):
    row = learning.trip_duration_model(enriched).first()
    rows = enriched.where("trip_duration BETWEEN 60 AND 10800 AND trip_distance IS NOT NULL")
    assert row["train_rows"] == rows.where("pu_month <= 10").count()
    assert row["test_rows"] == rows.where("pu_month >= 11").count()
    assert row["mae"] < row["baseline_mae"]


def test_clusters_cover_every_pickup_zone(enriched):
    out = learning.zone_demand_clusters(enriched, k=4)
    zones = {r[0] for r in enriched.where("pu_location_id IS NOT NULL").select("pu_location_id").distinct().collect()}
    rows = out.collect()
    assert {r["location_id"] for r in rows} == zones
    assert {r["cluster"] for r in rows} <= set(range(4))
    counts = dict(enriched.groupBy("pu_location_id").count().collect())
    assert all(r["trip_count"] == counts[r["location_id"]] for r in rows)
    assert all(0 <= r["peak_hour"] <= 23 for r in rows)


def test_forecast_is_the_weekly_profile(spark):
    # Made-up trips: zone 7 has two pickups every Monday 08:xx for 8 weeks,
    # zone 9 one pickup on the last Sunday at 23:xx.
    last = dt.date(2017, 12, 31)  # a Sunday
    rows = []
    for w in range(8):
        monday = last - dt.timedelta(days=6 + 7 * w)
        for m in (5, 35):
            ts = dt.datetime.combine(monday, dt.time(8, m))
            rows.append((1, ts, ts + dt.timedelta(minutes=10)) + (1, 1.0, 1, "N", 7, 7, 1) + (5.0,) * 7)
    ts = dt.datetime.combine(last, dt.time(23, 10))
    rows.append((1, ts, ts + dt.timedelta(minutes=5)) + (1, 1.0, 1, "N", 9, 9, 1) + (5.0,) * 7)
    schema = ", ".join(f"{c} {t}" for c, t in zip(TRIP_COLUMNS, [
        "int", "timestamp_ntz", "timestamp_ntz", "int", "double", "int", "string", "int", "int", "int",
        "double", "double", "double", "double", "double", "double", "double"]))
    trips = spark.createDataFrame(rows, schema)
    zones = spark.createDataFrame([(7, "A", "a", None), (9, "B", "b", None)], "location_id int, borough string, zone string, service_zone string")
    fc = learning.zone_demand_forecast(prepare_trips(trips, zones), horizon_hours=14 * 24)
    got = {(r["pu_location_id"], r["forecast_hour"]): r["forecast_trips"] for r in fc.collect()}
    assert len(got) == 2 * 14 * 24
    assert got[(7, dt.datetime(2018, 1, 1, 8))] == pytest.approx(2.0)
    assert got[(7, dt.datetime(2018, 1, 8, 8))] == pytest.approx(2.0)
    assert got[(7, dt.datetime(2018, 1, 1, 9))] == 0.0
    assert got[(9, dt.datetime(2018, 1, 7, 23))] == pytest.approx(1 / 8)
    assert sum(got.values()) == pytest.approx(2 * (2.0 * 1 + 1 / 8))
    assert fc.where(F.col("pu_weekday") != F.date_format("forecast_hour", "EEEE")).count() == 0


def test_forecast_backtest_on_a_steady_zone(spark):
    # Made-up trips: zone 7 has two pickups every Monday at 08:xx for ten
    # weeks up to the last day; zone 9 appears once, inside the hold-out.
    last = dt.date(2017, 12, 31)
    rows = []
    for w in range(10):
        monday = last - dt.timedelta(days=6 + 7 * w)
        for m in (5, 35):
            ts = dt.datetime.combine(monday, dt.time(8, m))
            rows.append((1, ts, ts + dt.timedelta(minutes=10)) + (1, 1.0, 1, "N", 7, 7, 1) + (5.0,) * 7)
    ts = dt.datetime(2017, 12, 30, 15, 0)
    rows.append((1, ts, ts + dt.timedelta(minutes=5)) + (1, 1.0, 1, "N", 9, 9, 1) + (5.0,) * 7)
    schema = ", ".join(f"{c} {t}" for c, t in zip(TRIP_COLUMNS, [
        "int", "timestamp_ntz", "timestamp_ntz", "int", "double", "int", "string", "int", "int", "int",
        "double", "double", "double", "double", "double", "double", "double"]))
    zones = spark.createDataFrame([(7, "A", "a", None), (9, "B", "b", None)], "location_id int, borough string, zone string, service_zone string")
    r = learning.zone_demand_forecast_backtest(prepare_trips(spark.createDataFrame(rows, schema), zones)).first()
    assert (r["zones"], r["hours"]) == (2, 336)
    assert r["actual_trips"] == 5.0 and r["forecast_trips"] == pytest.approx(4.0)
    cells = 2 * 336
    assert r["mae"] == pytest.approx(1 / cells)
    assert r["naive_mae"] == pytest.approx(1 / cells)


def test_forecast_backtest_beats_naive_on_trips(enriched):
    r = learning.zone_demand_forecast_backtest(enriched).first()
    assert r["hours"] == 14 * 24 and r["zones"] > 0
    assert r["mae"] <= r["naive_mae"]


def test_clusters_are_tighter_than_one_group(enriched):
    import numpy as np

    counts = enriched.where("pu_location_id IS NOT NULL").groupBy("pu_location_id", "pu_hour").count().toPandas()
    table = counts.pivot(index="pu_location_id", columns="pu_hour", values="count").fillna(0)
    shares = table.div(table.sum(axis=1), axis=0)
    clusters = learning.zone_demand_clusters(enriched, k=5).toPandas().set_index("location_id")["cluster"]
    x = shares.loc[clusters.index].to_numpy()
    total = ((x - x.mean(axis=0)) ** 2).sum()
    within = sum(((x[clusters.to_numpy() == c] - x[clusters.to_numpy() == c].mean(axis=0)) ** 2).sum()
                 for c in np.unique(clusters))
    assert within < total
