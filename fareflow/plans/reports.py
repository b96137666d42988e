"""The report catalogue: each report is a function of the enriched trips.

Reports come in three families:

* overall figures, time/location and fare/payment reports, with their
  established definitions kept even where a title says more than the
  computation (an "average" that is a mean over distinct values or over
  borough cells), so results stay comparable with earlier runs;
* value ranges of distance, duration and total;
* the analyses those titles describe, under their own names (trips per
  calendar day, plain means by hour, top payment type per borough, ...).

Each report has a DuckDB reference SQL constant beside it (``*_SQL``) that
states the same result over views ``trip_records`` and ``taxi_zones``;
the tests compare the two.

``REPORTS`` maps every report name to its function, in the run order of
the batch job; ``DEFAULT_RUN`` is the default selection of that job and
``SMALL_REPORTS`` the reports whose size is bounded by a fixed key space
(hours, months, weekdays, boroughs, payment types), written as one file.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.calendar import SEASON_MONTHS, in_season, is_nightlife, pickup_date
from fareflow.operators.aggregates import (
    count_by,
    desc_then_keys,
    mean_by,
    mean_of_counts,
    mean_of_distinct,
    overall_mean,
    share_of_total,
    top_per_group,
    value_range,
    zone_ranking,
)
from fareflow.operators.prepare import over_prepared_sql

WEEKDAY_ZONE_LIMIT = 100_000

# ---------------------------------------------------------------------------
# Overall figures


def avg_distance(t: DataFrame) -> DataFrame:
    """Mean trip distance."""
    return overall_mean(t, "trip_distance", "avg_distance")


AVG_DISTANCE_SQL = over_prepared_sql("SELECT avg(trip_distance) AS avg_distance FROM prepared")


def avg_total_amount(t: DataFrame) -> DataFrame:
    """Mean total paid per trip."""
    return overall_mean(t, "total_amount", "avg_total_amount")


AVG_TOTAL_AMOUNT_SQL = over_prepared_sql("SELECT avg(total_amount) AS avg_total_amount FROM prepared")


def avg_duration(t: DataFrame) -> DataFrame:
    """Mean duration in seconds, zero and negative durations included."""
    return overall_mean(t, "trip_duration", "avg_duration")


AVG_DURATION_SQL = over_prepared_sql(
    "SELECT avg(CAST(trip_duration AS DOUBLE)) AS avg_duration FROM prepared"
)


def avg_efficiency(t: DataFrame) -> DataFrame:
    """Mean of per-trip distance per second; zero durations drop out."""
    return overall_mean(t, F.try_divide(F.col("trip_distance"), F.col("trip_duration")), "avg_efficiency")


AVG_EFFICIENCY_SQL = over_prepared_sql(
    "SELECT avg(trip_distance / NULLIF(CAST(trip_duration AS DOUBLE), 0)) AS avg_efficiency FROM prepared"
)


def vendor_share(t: DataFrame) -> DataFrame:
    """Trips and percentage of all trips per vendor."""
    return share_of_total(t, "vendor_id").select("vendor_id", "trip_count", "pct")


def _share_sql(key: str) -> str:
    return over_prepared_sql(f"""
SELECT {key}, trip_count,
       CAST(trip_count AS DOUBLE) * 100.0 / NULLIF(CAST(sum(trip_count) OVER () AS DOUBLE), 0) AS pct
FROM (SELECT {key}, count({key}) AS trip_count FROM prepared GROUP BY {key})
""")


VENDOR_SHARE_SQL = _share_sql("vendor_id")


def avg_passengers(t: DataFrame) -> DataFrame:
    """Mean passengers per trip."""
    return overall_mean(t, "passenger_count", "avg_passengers")


AVG_PASSENGERS_SQL = over_prepared_sql(
    "SELECT avg(CAST(passenger_count AS DOUBLE)) AS avg_passengers FROM prepared"
)


def avg_tip(t: DataFrame) -> DataFrame:
    """Mean tip over all payment types."""
    return overall_mean(t, "tip_amount", "avg_tip")


AVG_TIP_SQL = over_prepared_sql("SELECT avg(tip_amount) AS avg_tip FROM prepared")


def trips_by_hour(t: DataFrame) -> DataFrame:
    """Trips per pickup hour."""
    return count_by(t, "pu_hour", "pu_hour")


TRIPS_BY_HOUR_SQL = over_prepared_sql(
    "SELECT pu_hour, count(pu_hour) AS trip_count FROM prepared GROUP BY pu_hour"
)


def trips_by_month(t: DataFrame) -> DataFrame:
    """Trips per pickup month."""
    return count_by(t, "pu_month", "pu_month")


TRIPS_BY_MONTH_SQL = over_prepared_sql(
    "SELECT pu_month, count(pu_month) AS trip_count FROM prepared GROUP BY pu_month"
)


# ---------------------------------------------------------------------------
# Zone rankings


def _ranking_sql(side: str, where: str = "", by: str = "") -> str:
    extra = f", {by}" if by else ""
    cond = f"WHERE {where}" if where else ""
    order_by = f", {by} ASC NULLS LAST" if by else ""
    return over_prepared_sql(f"""
SELECT {side}_borough AS borough, {side}_zone AS zone, count({side}_zone) AS zone_count,
       {side}_location_id AS location_id, count({side}_location_id) AS trip_count{extra}
FROM prepared {cond}
GROUP BY {side}_borough, {side}_zone, {side}_location_id{extra}
ORDER BY trip_count DESC, location_id ASC NULLS LAST{order_by}
""")


def _season_sql(side: str, season: str) -> str:
    months = ", ".join(str(m) for m in SEASON_MONTHS[season])
    return _ranking_sql(side, f"{side}_month IN ({months})")


def _nightlife_sql(side: str) -> str:
    return _ranking_sql(
        side, f"({side}_hour >= 20 OR {side}_hour <= 4) AND {side}_weekday IN ('Friday', 'Saturday')"
    )


def pickup_zones(t: DataFrame) -> DataFrame:
    """All pickup zones ranked by trips."""
    return zone_ranking(t, "pu")


PICKUP_ZONES_SQL = _ranking_sql("pu")


def dropoff_zones(t: DataFrame) -> DataFrame:
    """All drop-off zones ranked by trips."""
    return zone_ranking(t, "do")


DROPOFF_ZONES_SQL = _ranking_sql("do")


def pickup_zones_nightlife(t: DataFrame) -> DataFrame:
    """Pickup zones ranked by trips picked up on Friday and Saturday nights."""
    return zone_ranking(t, "pu", is_nightlife("pu"))


PICKUP_ZONES_NIGHTLIFE_SQL = _nightlife_sql("pu")


def dropoff_zones_nightlife(t: DataFrame) -> DataFrame:
    """Drop-off zones ranked by trips ending on Friday and Saturday nights."""
    return zone_ranking(t, "do", is_nightlife("do"))


DROPOFF_ZONES_NIGHTLIFE_SQL = _nightlife_sql("do")


def pickup_zones_summer(t: DataFrame) -> DataFrame:
    """Pickup zones ranked by trips picked up in June to August."""
    return zone_ranking(t, "pu", in_season("pu", "summer"))


PICKUP_ZONES_SUMMER_SQL = _season_sql("pu", "summer")


def pickup_zones_winter(t: DataFrame) -> DataFrame:
    """Pickup zones ranked by trips picked up in December, January, February."""
    return zone_ranking(t, "pu", in_season("pu", "winter"))


PICKUP_ZONES_WINTER_SQL = _season_sql("pu", "winter")


def pickup_zones_fall(t: DataFrame) -> DataFrame:
    """Pickup zones ranked by trips picked up in September to November."""
    return zone_ranking(t, "pu", in_season("pu", "fall"))


PICKUP_ZONES_FALL_SQL = _season_sql("pu", "fall")


def pickup_zones_spring(t: DataFrame) -> DataFrame:
    """Pickup zones ranked by trips picked up in March to May."""
    return zone_ranking(t, "pu", in_season("pu", "spring"))


PICKUP_ZONES_SPRING_SQL = _season_sql("pu", "spring")


def dropoff_zones_fall(t: DataFrame) -> DataFrame:
    """Drop-off zones ranked by trips dropped off in September to November."""
    return zone_ranking(t, "do", in_season("do", "fall"))


DROPOFF_ZONES_FALL_SQL = _season_sql("do", "fall")


def dropoff_zones_summer(t: DataFrame) -> DataFrame:
    """Drop-off zones ranked by trips dropped off in June to August."""
    return zone_ranking(t, "do", in_season("do", "summer"))


DROPOFF_ZONES_SUMMER_SQL = _season_sql("do", "summer")


def dropoff_zones_spring(t: DataFrame) -> DataFrame:
    """Drop-off zones ranked by trips dropped off in March to May."""
    return zone_ranking(t, "do", in_season("do", "spring"))


DROPOFF_ZONES_SPRING_SQL = _season_sql("do", "spring")


def dropoff_zones_winter(t: DataFrame) -> DataFrame:
    """Drop-off zones ranked by trips dropped off in December, January, February."""
    return zone_ranking(t, "do", in_season("do", "winter"))


DROPOFF_ZONES_WINTER_SQL = _season_sql("do", "winter")


def pickup_zones_by_payment(t: DataFrame) -> DataFrame:
    """Trips per pickup zone and payment type, ranked."""
    return zone_ranking(t, "pu", by=["payment_type"])


PICKUP_ZONES_BY_PAYMENT_SQL = _ranking_sql("pu", by="payment_type")


def dropoff_zones_by_payment(t: DataFrame) -> DataFrame:
    """Trips per drop-off zone and payment type, ranked."""
    return zone_ranking(t, "do", by=["payment_type"])


DROPOFF_ZONES_BY_PAYMENT_SQL = _ranking_sql("do", by="payment_type")


def pickup_zones_by_weekday(t: DataFrame, limit: int = WEEKDAY_ZONE_LIMIT) -> DataFrame:
    """Trips per pickup zone and pickup weekday, ranked, first ``limit`` rows."""
    return zone_ranking(t, "pu", by=["pu_weekday"], limit=limit)


PICKUP_ZONES_BY_WEEKDAY_SQL = _ranking_sql("pu", by="pu_weekday").rstrip() + f"\nLIMIT {WEEKDAY_ZONE_LIMIT}\n"


def dropoff_zones_by_weekday(t: DataFrame, limit: int = WEEKDAY_ZONE_LIMIT) -> DataFrame:
    """Trips per drop-off zone and drop-off weekday, ranked, first ``limit`` rows."""
    return zone_ranking(t, "do", by=["do_weekday"], limit=limit)


DROPOFF_ZONES_BY_WEEKDAY_SQL = _ranking_sql("do", by="do_weekday").rstrip() + f"\nLIMIT {WEEKDAY_ZONE_LIMIT}\n"


# ---------------------------------------------------------------------------
# Time and location


def avg_borough_trips_by_weekday(t: DataFrame) -> DataFrame:
    """Per weekday, the mean over pickup boroughs of their trip counts."""
    out = mean_of_counts(t, "pu_weekday", "pu_borough", "vendor_id")
    return out.select("pu_weekday", "avg_trips").orderBy(*desc_then_keys("avg_trips", ["pu_weekday"]))


AVG_BOROUGH_TRIPS_BY_WEEKDAY_SQL = over_prepared_sql("""
SELECT pu_weekday, avg(CAST(n AS DOUBLE)) AS avg_trips
FROM (SELECT pu_weekday, pu_borough, count(vendor_id) AS n FROM prepared GROUP BY pu_weekday, pu_borough)
GROUP BY pu_weekday ORDER BY avg_trips DESC, pu_weekday
""")


def avg_distinct_distance_by_hour(t: DataFrame) -> DataFrame:
    """Per hour, the mean of the distinct distances seen in each borough."""
    return mean_of_distinct(t, "pu_hour", "pu_borough", "trip_distance", "avg_distance")


AVG_DISTINCT_DISTANCE_BY_HOUR_SQL = over_prepared_sql("""
SELECT pu_hour, avg(trip_distance) AS avg_distance
FROM (SELECT DISTINCT pu_borough, pu_hour, trip_distance FROM prepared)
GROUP BY pu_hour
""")


def distinct_distances(t: DataFrame) -> DataFrame:
    """The distinct (borough, hour, distance) triples, longest first.

    The result can be nearly as large as the input: it stays distributed
    (a range-partitioned sort), never gathered into one task.
    """
    return (
        t.select("pu_borough", "pu_hour", "trip_distance").distinct()
        .orderBy(*desc_then_keys("trip_distance", ["pu_borough", "pu_hour"]))
    )


DISTINCT_DISTANCES_SQL = over_prepared_sql("""
SELECT DISTINCT pu_borough, pu_hour, trip_distance FROM prepared
ORDER BY trip_distance DESC NULLS LAST, pu_borough, pu_hour
""")


def avg_tip_by_weekday_hour(t: DataFrame) -> DataFrame:
    """Mean tip per pickup weekday and hour, best first."""
    keys = ["pu_weekday", "pu_hour"]
    return mean_by(t, keys, "tip_amount", "avg_tip").orderBy(*desc_then_keys("avg_tip", keys))


AVG_TIP_BY_WEEKDAY_HOUR_SQL = over_prepared_sql("""
SELECT pu_weekday, pu_hour, avg(tip_amount) AS avg_tip FROM prepared
GROUP BY pu_weekday, pu_hour ORDER BY avg_tip DESC NULLS LAST, pu_weekday, pu_hour
""")


def pickup_borough_share(t: DataFrame) -> DataFrame:
    """Trips and percentage of all trips per pickup borough."""
    return share_of_total(t, "pu_borough").select("pu_borough", "trip_count", "pct")


PICKUP_BOROUGH_SHARE_SQL = _share_sql("pu_borough")


def dropoff_borough_share(t: DataFrame) -> DataFrame:
    """Trips and percentage of all trips per drop-off borough."""
    return share_of_total(t, "do_borough").select("do_borough", "trip_count", "pct")


DROPOFF_BOROUGH_SHARE_SQL = _share_sql("do_borough")


def avg_borough_trips_by_day(t: DataFrame) -> DataFrame:
    """Per day of month, the mean over (borough, month) cells of their trip
    counts, by day."""
    out = mean_of_counts(t, "pu_day", ["pu_borough", "pu_month"], "vendor_id")
    return out.select("avg_trips", "pu_day").orderBy(F.col("pu_day").asc_nulls_last())


AVG_BOROUGH_TRIPS_BY_DAY_SQL = over_prepared_sql("""
SELECT avg(CAST(n AS DOUBLE)) AS avg_trips, pu_day
FROM (SELECT pu_borough, pu_day, pu_month, count(vendor_id) AS n FROM prepared
      GROUP BY pu_borough, pu_day, pu_month)
GROUP BY pu_day ORDER BY pu_day
""")


def pickups_by_borough_hour(t: DataFrame) -> DataFrame:
    """Trips per pickup borough and hour, busiest first."""
    keys = ["pu_borough", "pu_hour"]
    return count_by(t, keys, "pu_location_id").orderBy(*desc_then_keys("trip_count", keys))


PICKUPS_BY_BOROUGH_HOUR_SQL = over_prepared_sql("""
SELECT pu_borough, pu_hour, count(pu_location_id) AS trip_count FROM prepared
GROUP BY pu_borough, pu_hour ORDER BY trip_count DESC, pu_borough, pu_hour
""")


def dropoffs_by_borough_hour(t: DataFrame) -> DataFrame:
    """Trips per drop-off borough and drop-off hour, busiest first."""
    keys = ["do_borough", "do_hour"]
    return count_by(t, keys, "do_location_id").orderBy(*desc_then_keys("trip_count", keys))


DROPOFFS_BY_BOROUGH_HOUR_SQL = over_prepared_sql("""
SELECT do_borough, do_hour, count(do_location_id) AS trip_count FROM prepared
GROUP BY do_borough, do_hour ORDER BY trip_count DESC, do_borough, do_hour
""")


def avg_borough_pickups_by_hour(t: DataFrame) -> DataFrame:
    """Per pickup hour, the mean over boroughs of their pickup counts."""
    out = mean_of_counts(t, "pu_hour", "pu_borough", "pu_location_id")
    return out.select("pu_hour", "avg_trips").orderBy(*desc_then_keys("avg_trips", ["pu_hour"]))


AVG_BOROUGH_PICKUPS_BY_HOUR_SQL = over_prepared_sql("""
SELECT pu_hour, avg(CAST(n AS DOUBLE)) AS avg_trips
FROM (SELECT pu_hour, pu_borough, count(pu_location_id) AS n FROM prepared GROUP BY pu_hour, pu_borough)
GROUP BY pu_hour ORDER BY avg_trips DESC, pu_hour
""")


def avg_passengers_by_borough_weekday_hour(t: DataFrame) -> DataFrame:
    """Mean passengers per pickup borough, weekday and hour, highest first."""
    keys = ["pu_borough", "pu_weekday", "pu_hour"]
    return mean_by(t, keys, "passenger_count", "avg_passengers").orderBy(*desc_then_keys("avg_passengers", keys))


AVG_PASSENGERS_BY_BOROUGH_WEEKDAY_HOUR_SQL = over_prepared_sql("""
SELECT pu_borough, pu_weekday, pu_hour, avg(CAST(passenger_count AS DOUBLE)) AS avg_passengers
FROM prepared GROUP BY pu_borough, pu_weekday, pu_hour
ORDER BY avg_passengers DESC NULLS LAST, pu_borough, pu_weekday, pu_hour
""")


# ---------------------------------------------------------------------------
# Fare and payment


def payments_by_hour(t: DataFrame) -> DataFrame:
    """Trips per payment type and pickup hour."""
    return count_by(t, ["payment_type", "pu_hour"], "payment_type")


PAYMENTS_BY_HOUR_SQL = over_prepared_sql("""
SELECT payment_type, pu_hour, count(payment_type) AS trip_count FROM prepared
GROUP BY payment_type, pu_hour
""")


def avg_distinct_total_by_hour(t: DataFrame) -> DataFrame:
    """Per pickup hour, the mean of the distinct totals seen on each day of
    month (months merged)."""
    return mean_of_distinct(t, "pu_hour", "pu_day", "total_amount", "avg_total_amount")


AVG_DISTINCT_TOTAL_BY_HOUR_SQL = over_prepared_sql("""
SELECT pu_hour, avg(total_amount) AS avg_total_amount
FROM (SELECT DISTINCT pu_hour, pu_day, total_amount FROM prepared)
GROUP BY pu_hour
""")


def avg_total_by_weekday_hour(t: DataFrame) -> DataFrame:
    """Mean total paid per pickup weekday and hour, highest first."""
    keys = ["pu_weekday", "pu_hour"]
    return mean_by(t, keys, "total_amount", "avg_total_amount").orderBy(*desc_then_keys("avg_total_amount", keys))


AVG_TOTAL_BY_WEEKDAY_HOUR_SQL = over_prepared_sql("""
SELECT pu_weekday, pu_hour, avg(total_amount) AS avg_total_amount FROM prepared
GROUP BY pu_weekday, pu_hour ORDER BY avg_total_amount DESC NULLS LAST, pu_weekday, pu_hour
""")


def payments_by_borough(t: DataFrame) -> DataFrame:
    """Trips per pickup borough and payment type, most frequent first."""
    keys = ["pu_borough", "payment_type"]
    return count_by(t, keys, "payment_type").orderBy(*desc_then_keys("trip_count", keys))


PAYMENTS_BY_BOROUGH_SQL = over_prepared_sql("""
SELECT pu_borough, payment_type, count(payment_type) AS trip_count FROM prepared
GROUP BY pu_borough, payment_type ORDER BY trip_count DESC, pu_borough, payment_type
""")


def payment_counts(t: DataFrame) -> DataFrame:
    """Trips per payment type."""
    return count_by(t, "payment_type", "payment_type")


PAYMENT_COUNTS_SQL = over_prepared_sql(
    "SELECT payment_type, count(payment_type) AS trip_count FROM prepared GROUP BY payment_type"
)


# ---------------------------------------------------------------------------
# Value ranges


def distance_range(t: DataFrame) -> DataFrame:
    """Longest and shortest trip distance."""
    return value_range(t, "trip_distance", "max_distance", "min_distance")


DISTANCE_RANGE_SQL = over_prepared_sql(
    "SELECT max(trip_distance) AS max_distance, min(trip_distance) AS min_distance FROM prepared"
)


def duration_range(t: DataFrame) -> DataFrame:
    """Longest and shortest trip duration in seconds."""
    return value_range(t, "trip_duration", "max_duration", "min_duration")


DURATION_RANGE_SQL = over_prepared_sql(
    "SELECT max(trip_duration) AS max_duration, min(trip_duration) AS min_duration FROM prepared"
)


def total_amount_range(t: DataFrame) -> DataFrame:
    """Highest and lowest total paid."""
    return value_range(t, "total_amount", "max_total_amount", "min_total_amount")


TOTAL_AMOUNT_RANGE_SQL = over_prepared_sql(
    "SELECT max(total_amount) AS max_total_amount, min(total_amount) AS min_total_amount FROM prepared"
)


# ---------------------------------------------------------------------------
# The analyses the titles describe


def avg_daily_trips_by_weekday(t: DataFrame) -> DataFrame:
    """Trips per pickup date, averaged over the dates of each weekday."""
    dated = t.withColumn("_pickup_date", pickup_date("pickup_ts"))
    return mean_of_counts(dated, "pu_weekday", "_pickup_date", None).select("pu_weekday", "avg_trips")


AVG_DAILY_TRIPS_BY_WEEKDAY_SQL = over_prepared_sql("""
SELECT pu_weekday, avg(CAST(n AS DOUBLE)) AS avg_trips
FROM (SELECT pu_weekday, CAST(pickup_ts AS DATE) AS d, count(*) AS n FROM prepared GROUP BY pu_weekday, d)
GROUP BY pu_weekday
""")


def avg_daily_trips_by_month(t: DataFrame) -> DataFrame:
    """Trips per pickup date, averaged over the dates of each month."""
    dated = t.withColumn("_pickup_date", pickup_date("pickup_ts"))
    return mean_of_counts(dated, "pu_month", "_pickup_date", None).select("pu_month", "avg_trips")


AVG_DAILY_TRIPS_BY_MONTH_SQL = over_prepared_sql("""
SELECT pu_month, avg(CAST(n AS DOUBLE)) AS avg_trips
FROM (SELECT pu_month, CAST(pickup_ts AS DATE) AS d, count(*) AS n FROM prepared GROUP BY pu_month, d)
GROUP BY pu_month
""")


def avg_distance_by_hour(t: DataFrame) -> DataFrame:
    """Mean distance per pickup hour over all trips."""
    return mean_by(t, "pu_hour", "trip_distance", "avg_distance")


AVG_DISTANCE_BY_HOUR_SQL = over_prepared_sql(
    "SELECT pu_hour, avg(trip_distance) AS avg_distance FROM prepared GROUP BY pu_hour"
)


def avg_distance_by_borough_hour(t: DataFrame) -> DataFrame:
    """Mean distance per pickup borough and hour."""
    return mean_by(t, ["pu_borough", "pu_hour"], "trip_distance", "avg_distance")


AVG_DISTANCE_BY_BOROUGH_HOUR_SQL = over_prepared_sql(
    "SELECT pu_borough, pu_hour, avg(trip_distance) AS avg_distance FROM prepared GROUP BY pu_borough, pu_hour"
)


def avg_tip_by_borough_hour(t: DataFrame) -> DataFrame:
    """Mean tip per pickup borough and hour."""
    return mean_by(t, ["pu_borough", "pu_hour"], "tip_amount", "avg_tip")


AVG_TIP_BY_BOROUGH_HOUR_SQL = over_prepared_sql(
    "SELECT pu_borough, pu_hour, avg(tip_amount) AS avg_tip FROM prepared GROUP BY pu_borough, pu_hour"
)


def top_payment_by_borough(t: DataFrame) -> DataFrame:
    """The most used payment type of each pickup borough."""
    counts = (
        t.where(F.col("payment_type").isNotNull())
        .groupBy("pu_borough", "payment_type").agg(F.count(F.lit(1)).alias("trip_count"))
    )
    return top_per_group(counts, "pu_borough", "trip_count", "payment_type").select(
        "pu_borough", "payment_type", "trip_count"
    )


TOP_PAYMENT_BY_BOROUGH_SQL = over_prepared_sql("""
SELECT pu_borough, payment_type, trip_count FROM (
  SELECT pu_borough, payment_type, trip_count,
         row_number() OVER (PARTITION BY pu_borough ORDER BY trip_count DESC, payment_type) AS r
  FROM (SELECT pu_borough, payment_type, count(*) AS trip_count FROM prepared
        WHERE payment_type IS NOT NULL GROUP BY pu_borough, payment_type))
WHERE r = 1
""")


def top_payment_by_hour(t: DataFrame) -> DataFrame:
    """The most used payment type of each pickup hour."""
    counts = (
        t.where(F.col("payment_type").isNotNull())
        .groupBy("pu_hour", "payment_type").agg(F.count(F.lit(1)).alias("trip_count"))
    )
    return top_per_group(counts, "pu_hour", "trip_count", "payment_type").select(
        "pu_hour", "payment_type", "trip_count"
    )


TOP_PAYMENT_BY_HOUR_SQL = over_prepared_sql("""
SELECT pu_hour, payment_type, trip_count FROM (
  SELECT pu_hour, payment_type, trip_count,
         row_number() OVER (PARTITION BY pu_hour ORDER BY trip_count DESC, payment_type) AS r
  FROM (SELECT pu_hour, payment_type, count(*) AS trip_count FROM prepared
        WHERE payment_type IS NOT NULL GROUP BY pu_hour, payment_type))
WHERE r = 1
""")


def top_zone_by_borough_payment(t: DataFrame) -> DataFrame:
    """The busiest pickup zone of each pickup borough and payment type."""
    # Count with the zone name as a grouping key (a hash aggregate over the
    # trips), then fold names per id on the grouped rows: a string min over
    # raw trips would force a sort-based aggregate.
    by_name = (
        t.where(F.col("payment_type").isNotNull() & F.col("pu_location_id").isNotNull())
        .groupBy("pu_borough", "payment_type", "pu_location_id", "pu_zone")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    counts = by_name.groupBy("pu_borough", "payment_type", "pu_location_id").agg(
        F.sum("_n").alias("trip_count"), F.min("pu_zone").alias("zone")
    )
    top = top_per_group(counts, ["pu_borough", "payment_type"], "trip_count", "pu_location_id")
    return top.select(
        F.col("pu_borough").alias("borough"), "payment_type",
        F.col("pu_location_id").alias("location_id"), "zone", "trip_count",
    )


TOP_ZONE_BY_BOROUGH_PAYMENT_SQL = over_prepared_sql("""
SELECT pu_borough AS borough, payment_type, pu_location_id AS location_id, zone, trip_count FROM (
  SELECT *, row_number() OVER (PARTITION BY pu_borough, payment_type
                               ORDER BY trip_count DESC, pu_location_id) AS r
  FROM (SELECT pu_borough, payment_type, pu_location_id, min(pu_zone) AS zone, count(*) AS trip_count
        FROM prepared WHERE payment_type IS NOT NULL AND pu_location_id IS NOT NULL
        GROUP BY pu_borough, payment_type, pu_location_id))
WHERE r = 1
""")


def pickup_zones_for_payment(t: DataFrame, borough: str = "Central", payment_type: int = 1) -> DataFrame:
    """Pickup zone ranking for one borough and one payment type."""
    cond = (F.col("pu_borough") == F.lit(borough)) & (F.col("payment_type") == F.lit(payment_type))
    return zone_ranking(t, "pu", cond)


PICKUP_ZONES_FOR_PAYMENT_SQL = _ranking_sql("pu", "pu_borough = 'Central' AND payment_type = 1")


def avg_hourly_revenue(t: DataFrame) -> DataFrame:
    """Total paid per (date, hour), averaged over the dates per hour."""
    per_date_hour = (
        t.groupBy(pickup_date("pickup_ts").alias("_pickup_date"), "pu_hour")
        .agg(F.sum("total_amount").alias("_revenue"))
    )
    return per_date_hour.groupBy("pu_hour").agg(F.avg("_revenue").alias("avg_revenue"))


AVG_HOURLY_REVENUE_SQL = over_prepared_sql("""
SELECT pu_hour, avg(revenue) AS avg_revenue
FROM (SELECT CAST(pickup_ts AS DATE) AS d, pu_hour, sum(total_amount) AS revenue FROM prepared GROUP BY d, pu_hour)
GROUP BY pu_hour
""")


def nightlife_vs_overall_dropoffs(t: DataFrame) -> DataFrame:
    """Drop-off zones with all trips, weekend-night trips and their share.

    One aggregate computes both counts in a single pass.
    """
    night = is_nightlife("do")
    out = t.groupBy("do_borough", "do_zone", "do_location_id").agg(
        F.count("do_location_id").alias("trip_count"),
        F.count(F.when(night, F.col("do_location_id"))).alias("nightlife_count"),
    )
    return out.select(
        F.col("do_borough").alias("borough"), F.col("do_zone").alias("zone"),
        F.col("do_location_id").alias("location_id"), "trip_count", "nightlife_count",
        F.try_divide(F.col("nightlife_count") * F.lit(100.0), F.col("trip_count")).alias("nightlife_pct"),
    )


NIGHTLIFE_VS_OVERALL_DROPOFFS_SQL = over_prepared_sql("""
SELECT do_borough AS borough, do_zone AS zone, do_location_id AS location_id,
       count(do_location_id) AS trip_count,
       count(CASE WHEN (do_hour >= 20 OR do_hour <= 4) AND do_weekday IN ('Friday', 'Saturday')
                  THEN do_location_id END) AS nightlife_count,
       CAST(count(CASE WHEN (do_hour >= 20 OR do_hour <= 4) AND do_weekday IN ('Friday', 'Saturday')
                  THEN do_location_id END) AS DOUBLE) * 100.0
         / NULLIF(CAST(count(do_location_id) AS DOUBLE), 0) AS nightlife_pct
FROM prepared GROUP BY do_borough, do_zone, do_location_id
""")


# ---------------------------------------------------------------------------
# Registry

ReportFn = Callable[[DataFrame], DataFrame]

# The core reports, in the batch job's run order.
REPORTS: dict[str, ReportFn] = {
    "avg_distance": avg_distance,
    "avg_total_amount": avg_total_amount,
    "avg_duration": avg_duration,
    "avg_efficiency": avg_efficiency,
    "vendor_share": vendor_share,
    "avg_passengers": avg_passengers,
    "avg_tip": avg_tip,
    "trips_by_hour": trips_by_hour,
    "trips_by_month": trips_by_month,
    "pickup_zones": pickup_zones,
    "avg_borough_trips_by_weekday": avg_borough_trips_by_weekday,
    "avg_distinct_distance_by_hour": avg_distinct_distance_by_hour,
    "distinct_distances": distinct_distances,
    "avg_tip_by_weekday_hour": avg_tip_by_weekday_hour,
    "dropoff_zones_nightlife": dropoff_zones_nightlife,
    "dropoff_zones": dropoff_zones,
    "pickup_zones_summer": pickup_zones_summer,
    "pickup_zones_winter": pickup_zones_winter,
    "pickup_borough_share": pickup_borough_share,
    "dropoff_borough_share": dropoff_borough_share,
    "pickup_zones_by_payment": pickup_zones_by_payment,
    "payments_by_hour": payments_by_hour,
    "avg_distinct_total_by_hour": avg_distinct_total_by_hour,
    "dropoff_zones_fall": dropoff_zones_fall,
    "dropoff_zones_summer": dropoff_zones_summer,
    "dropoff_zones_spring": dropoff_zones_spring,
    "dropoff_zones_winter": dropoff_zones_winter,
    "pickup_zones_fall": pickup_zones_fall,
    "pickup_zones_spring": pickup_zones_spring,
    "pickup_zones_nightlife": pickup_zones_nightlife,
    "pickup_zones_by_weekday": pickup_zones_by_weekday,
    "dropoff_zones_by_weekday": dropoff_zones_by_weekday,
    "avg_borough_trips_by_day": avg_borough_trips_by_day,
    "pickups_by_borough_hour": pickups_by_borough_hour,
    "dropoffs_by_borough_hour": dropoffs_by_borough_hour,
    "avg_borough_pickups_by_hour": avg_borough_pickups_by_hour,
    "avg_passengers_by_borough_weekday_hour": avg_passengers_by_borough_weekday_hour,
    "avg_total_by_weekday_hour": avg_total_by_weekday_hour,
    "dropoff_zones_by_payment": dropoff_zones_by_payment,
    "payments_by_borough": payments_by_borough,
    "payment_counts": payment_counts,
    "distance_range": distance_range,
    "duration_range": duration_range,
    "total_amount_range": total_amount_range,
    # What the titles describe.
    "avg_daily_trips_by_weekday": avg_daily_trips_by_weekday,
    "avg_daily_trips_by_month": avg_daily_trips_by_month,
    "avg_distance_by_hour": avg_distance_by_hour,
    "avg_distance_by_borough_hour": avg_distance_by_borough_hour,
    "avg_tip_by_borough_hour": avg_tip_by_borough_hour,
    "top_payment_by_borough": top_payment_by_borough,
    "top_zone_by_borough_payment": top_zone_by_borough_payment,
    "top_payment_by_hour": top_payment_by_hour,
    "pickup_zones_for_payment": pickup_zones_for_payment,
    "avg_hourly_revenue": avg_hourly_revenue,
    "nightlife_vs_overall_dropoffs": nightlife_vs_overall_dropoffs,
}

# Default selection of the batch job: the 41 core reports and the three
# value ranges.
DEFAULT_RUN: list[str] = [
    "avg_distance", "avg_total_amount", "avg_duration", "avg_efficiency", "vendor_share",
    "avg_passengers", "avg_tip", "trips_by_hour", "trips_by_month", "pickup_zones",
    "avg_borough_trips_by_weekday", "avg_distinct_distance_by_hour", "distinct_distances",
    "avg_tip_by_weekday_hour", "dropoff_zones_nightlife", "dropoff_zones", "pickup_zones_summer",
    "pickup_zones_winter", "pickup_borough_share", "dropoff_borough_share",
    "pickup_zones_by_payment", "payments_by_hour", "avg_distinct_total_by_hour",
    "dropoff_zones_fall", "dropoff_zones_summer", "dropoff_zones_spring", "dropoff_zones_winter",
    "pickup_zones_fall", "pickup_zones_spring", "pickup_zones_nightlife", "pickup_zones_by_weekday",
    "dropoff_zones_by_weekday", "avg_borough_trips_by_day", "pickups_by_borough_hour",
    "dropoffs_by_borough_hour", "avg_borough_pickups_by_hour",
    "avg_passengers_by_borough_weekday_hour", "avg_total_by_weekday_hour",
    "dropoff_zones_by_payment", "payments_by_borough", "payment_counts", "distance_range",
    "duration_range", "total_amount_range",
]

# Reports whose row count is bounded by a fixed key space.
SMALL_REPORTS: frozenset[str] = frozenset({
    "avg_distance", "avg_total_amount", "avg_duration", "avg_efficiency", "vendor_share",
    "avg_passengers", "avg_tip", "trips_by_hour", "trips_by_month", "avg_borough_trips_by_weekday",
    "avg_distinct_distance_by_hour", "avg_tip_by_weekday_hour", "pickup_borough_share",
    "dropoff_borough_share", "payments_by_hour", "avg_distinct_total_by_hour",
    "avg_borough_trips_by_day", "pickups_by_borough_hour", "dropoffs_by_borough_hour",
    "avg_borough_pickups_by_hour", "avg_passengers_by_borough_weekday_hour",
    "avg_total_by_weekday_hour", "payments_by_borough", "payment_counts", "distance_range",
    "duration_range", "total_amount_range", "avg_daily_trips_by_weekday", "avg_daily_trips_by_month",
    "avg_distance_by_hour", "avg_distance_by_borough_hour", "avg_tip_by_borough_hour",
    "top_payment_by_borough", "top_payment_by_hour", "avg_hourly_revenue",
})

# Reference SQL of every report, by report name.
REPORT_SQL: dict[str, str] = {
    name: globals()[f"{name.upper()}_SQL"] for name in REPORTS
}
