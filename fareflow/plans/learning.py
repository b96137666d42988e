"""Learned analyses of the enriched trips: tip and duration models scored
on held-out months, demand-profile clusters of pickup zones, and an hourly
demand forecast per zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.calendar import hour_start, pickup_date, weekday_name
from fareflow.operators.models import holdout_errors, kmeans_clusters, numeric_features, regression_pipeline
from fareflow.session import checkpoint_root

TRAIN_MONTHS = tuple(range(1, 11))
TEST_MONTHS = (11, 12)



def _split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    return rows.where(F.col("pu_month").isin(*TRAIN_MONTHS)), rows.where(F.col("pu_month").isin(*TEST_MONTHS))


def _growth(c: str):
    """Logarithm of a size, so that absurd recorded values do not dominate a
    linear fit; negative values count as zero."""
    return F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))


def _fit_and_score(rows: DataFrame, numeric: dict, coded: dict, text: dict, label: str, loss: str):
    inputs = {**numeric_features(numeric), **coded, **text}
    feats = rows.select("pu_month", label, *[e.alias(n) for n, e in inputs.items()])
    train, test = _split(feats)
    train = train.cache()
    stats = train.agg(F.count(F.lit(1)), F.avg(label)).first()
    model = regression_pipeline(
        [c for name in numeric for c in (name, f"{name}_missing")], list(coded), label, list(text), loss=loss,
    ).fit(train)
    scored = model.transform(test)
    train.unpersist()
    return stats[0], scored, stats[1]


def _code(c: str):
    """A nullable small integer column as a category number, NULL as 0."""
    return F.coalesce(F.col(c).cast("int"), F.lit(0)).cast("double")


def tip_amount_model(t: DataFrame) -> DataFrame:
    """Predict the tip of card trips from the fare parts, distance, time
    and place; trained on months 1-10, tested on 11-12.

    One row: ``train_rows, test_rows, rmse, baseline_rmse`` where the
    baseline predicts the mean training tip. Squared loss matches the
    reported error and is solved from one pass of sufficient statistics
    (normal equations); distances and durations enter as logarithms.
    """
    rows = t.where((F.col("payment_type") == 1) & F.col("tip_amount").isNotNull()).withColumn(
        "label", F.col("tip_amount").cast("double")
    )
    numeric = {
        "fare": F.col("fare_amount"), "extra_fee": F.col("extra"), "tax": F.col("mta_tax"),
        "tolls": F.col("tolls_amount"), "surcharge": F.col("improvement_surcharge"),
        "distance": _growth("trip_distance"), "duration": _growth("trip_duration"),
        "passengers": F.col("passenger_count"),
    }
    coded = {"hour_cat": _code("pu_hour"),
             "rate_cat": F.when(F.col("rate_code_id").between(0, 99), _code("rate_code_id")).otherwise(F.lit(0.0))}
    text = {"borough_cat": F.coalesce("pu_borough", F.lit("?"))}
    train_rows, scored, mean_tip = _fit_and_score(rows, numeric, coded, text, "label", "squaredError")
    errors = holdout_errors(scored, "label", mean_tip if mean_tip is not None else 0.0)
    return errors.select(
        F.lit(train_rows).cast("bigint").alias("train_rows"), F.col("n").cast("bigint").alias("test_rows"),
        "rmse", "baseline_rmse",
    )


def trip_duration_model(t: DataFrame) -> DataFrame:
    """Predict trip duration from what is known at pickup plus the
    distance; trained on months 1-10, tested on 11-12.

    One row: ``train_rows, test_rows, mae, baseline_mae`` where the
    baseline predicts the mean training duration. Rows: durations of 60 s
    to 3 h with a known distance. A Huber loss, closer to the reported
    absolute error, keeps rare extreme trips from steering the fit.
    """
    rows = t.where(
        F.col("trip_duration").between(60, 10_800) & F.col("trip_distance").isNotNull()
    ).withColumn("label", F.col("trip_duration").cast("double"))
    dist = _growth("trip_distance")
    numeric = {"distance": dist, "distance_squared": dist * dist, "distance_cubed": dist * dist * dist,
               "passengers": F.col("passenger_count")}
    zones = {f"{side}_cat": F.coalesce(F.col(f"{side}_location_id").cast("string"), F.lit("?")) for side in ("pu", "do")}
    coded = {
        "hour_cat": _code("pu_hour"), "weekday_cat": F.dayofweek("pickup_ts").cast("double"),
        "pay_cat": F.when(F.col("payment_type").between(0, 9), _code("payment_type")).otherwise(F.lit(0.0)),
    }
    train_rows, scored, mean_dur = _fit_and_score(rows, numeric, coded, zones, "label", "huber")
    errors = holdout_errors(scored, "label", mean_dur if mean_dur is not None else 0.0)
    return errors.select(
        F.lit(train_rows).cast("bigint").alias("train_rows"), F.col("n").cast("bigint").alias("test_rows"),
        "mae", "baseline_mae",
    )


HOURS = list(range(24))


def zone_demand_clusters(t: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Cluster pickup zones by the shape of their 24-hour demand profile.

    Each zone's profile is its share of pickups in each hour of the day
    (one aggregate over the trips, stored as a row per zone), so zones cluster by when they
    are busy, not by how busy. Returns ``location_id, borough, zone,
    trip_count, peak_hour, cluster``.
    """
    checkpoint_root(t.sparkSession)
    counts = (
        t.where(F.col("pu_location_id").isNotNull())
        .groupBy("pu_location_id").agg(
            F.min("pu_borough").alias("borough"), F.min("pu_zone").alias("zone"),
            *[F.count(F.when(F.col("pu_hour") == h, F.lit(1))).alias(str(h)) for h in HOURS])
        .checkpoint()
    )
    total = sum((F.col(str(h)) for h in HOURS), F.lit(0))
    shares = counts.select(
        "pu_location_id", "borough", "zone", total.alias("trip_count"),
        *[(F.col(str(h)) / total).alias(f"h{h:02d}") for h in HOURS],
        F.array_position(F.array(*[F.col(str(h)) for h in HOURS]),
                         F.greatest(*[F.col(str(h)) for h in HOURS])).alias("_peak"),
    )
    n_zones = shares.count()
    clustered = kmeans_clusters(shares, [f"h{h:02d}" for h in HOURS], max(1, min(k, n_zones)), seed)
    return clustered.select(
        F.col("pu_location_id").alias("location_id"), "borough", "zone", "trip_count",
        (F.col("_peak") - 1).cast("int").alias("peak_hour"), F.col("cluster").cast("int").alias("cluster"),
    )


FORECAST_HORIZON_HOURS = 14 * 24


FORECAST_SCHEMA = "pu_location_id int, forecast_hour timestamp_ntz, pu_weekday string, pu_hour int, forecast_trips double"


def _pickup_demand(t: DataFrame) -> DataFrame:
    """Pickups per zone, date and hour: ``pu_location_id, d, pu_hour, n``,
    stored, so that the trips are read once."""
    checkpoint_root(t.sparkSession)
    known = t.where(F.col("pu_location_id").isNotNull())
    return known.groupBy("pu_location_id", pickup_date("pickup_ts").alias("d"), "pu_hour").agg(
        F.count(F.lit(1)).alias("n")).checkpoint()


def _profile_forecast(demand: DataFrame, first_day: dt.date, last_day: dt.date, horizon_hours: int) -> DataFrame:
    """Weekly-profile forecast of the ``horizon_hours`` after ``last_day``
    from the days ``first_day`` to ``last_day``, for every zone of ``demand``."""
    n_days = (last_day - first_day).days + 1
    # Spark numbers weekdays from 1 for Sunday; how often each occurs:
    first = first_day.isoweekday() % 7
    dates = [max(len(range((d - first) % 7, n_days, 7)), 1) for d in range(7)]
    inside = F.when(F.col("d").between(F.lit(first_day), F.lit(last_day)), F.col("n")).otherwise(0)
    slot = (F.dayofweek("d") - 1) * 24 + F.col("pu_hour")
    profile = (
        demand.select("pu_location_id", slot.alias("_slot"), inside.alias("_n"))
        .groupBy("pu_location_id").pivot("_slot", list(range(168))).agg(F.sum("_n"))
        .na.fill(0, [str(s) for s in range(168)])
        .select("pu_location_id", F.array(*[F.col(str(s)).cast("double") / dates[s // 24] for s in range(168)]).alias("_p"))
    )
    after = F.date_add(F.lit(last_day), 1)
    hours = profile.select("pu_location_id", "_p", F.explode(F.sequence(F.lit(0), F.lit(horizon_hours - 1))).alias("_k"))
    at_hour = hour_start(F.date_add(after, (F.col("_k") / 24).cast("int")), F.col("_k") % 24)
    at = hours.select("pu_location_id", at_hour.alias("forecast_hour"), "_p")
    return at.select(
        "pu_location_id", "forecast_hour", weekday_name("forecast_hour").alias("pu_weekday"),
        F.hour("forecast_hour").alias("pu_hour"),
        F.element_at("_p", ((F.dayofweek("forecast_hour") - 1) * 24 + F.hour("forecast_hour") + 1).cast("int"))
        .alias("forecast_trips"),
    )


def zone_demand_forecast(t: DataFrame, horizon_hours: int = FORECAST_HORIZON_HOURS) -> DataFrame:
    """Forecast hourly pickups per zone for the hours after the data ends.

    Seasonal weekly profile: the forecast for a zone at a future hour is
    the zone's mean pickups in the same weekday and hour over all dates of
    the data, hours without trips counting as zero. Rows:
    ``pu_location_id, forecast_hour, pu_weekday, pu_hour,
    forecast_trips`` for every pickup zone and every hour of the horizon
    (an empty slot forecasts 0).
    """
    demand = _pickup_demand(t)
    first_day, last_day = demand.agg(F.min("d"), F.max("d")).first()
    if last_day is None:
        return t.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    return _profile_forecast(demand, first_day, last_day, horizon_hours)


BACKTEST_DAYS = 14


def zone_demand_forecast_backtest(t: DataFrame, holdout_days: int = BACKTEST_DAYS) -> DataFrame:
    """How well the demand forecast would have done: forecast the last
    ``holdout_days`` of the data from the days before them and compare
    with what happened, for every zone and every hour (hours without trips
    count as zero).

    One row: ``zones, hours, actual_trips, forecast_trips, mae`` of the
    weekly-profile forecast, and ``naive_mae`` of repeating the last week
    before the hold-out (the usual seasonal baseline).
    """
    demand = _pickup_demand(t)
    first_day, last_day = demand.agg(F.min("d"), F.max("d")).first()
    if last_day is None:
        return t.sparkSession.createDataFrame(
            [], "zones bigint, hours bigint, actual_trips double, forecast_trips double, mae double, naive_mae double")
    cutoff = last_day - dt.timedelta(days=holdout_days)
    horizon, keys = holdout_days * 24, ["pu_location_id", "forecast_hour"]
    model = _profile_forecast(demand, min(first_day, cutoff), cutoff, horizon).select(*keys, F.col("forecast_trips").alias("f"))
    naive = _profile_forecast(demand, cutoff - dt.timedelta(days=6), cutoff, horizon).select(*keys, F.col("forecast_trips").alias("n"))
    actual = demand.where(F.col("d") > F.lit(cutoff)).select(
        "pu_location_id", hour_start(F.col("d"), F.col("pu_hour")).alias("forecast_hour"), F.col("n").cast("double").alias("_a"))
    cells = model.join(naive, keys).join(actual, keys, "left").withColumn("a", F.coalesce("_a", F.lit(0.0)))
    return cells.agg(
        F.countDistinct("pu_location_id").alias("zones"),
        F.countDistinct("forecast_hour").alias("hours"),
        F.sum("a").alias("actual_trips"),
        F.sum("f").alias("forecast_trips"),
        F.avg(F.abs(F.col("f") - F.col("a"))).alias("mae"),
        F.avg(F.abs(F.col("n") - F.col("a"))).alias("naive_mae"),
    )
