"""Analyses over the enriched trips beyond the report catalogue: flows
between zones, demand series, revenue, sketches and sampling.

All of them are single-pass grouped aggregates (partial aggregation before
the shuffle) except where noted. Sketch-based estimates use Spark's
mergeable sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna
for quantiles), whose per-group state has a fixed size no matter how many
trips a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.calendar import pickup_date
from fareflow.operators.prepare import over_prepared_sql
from fareflow.schema import ENRICHED_COLUMNS

# Relative standard deviation of the distinct-route estimate (the allowed
# error is several times larger).
ROUTE_COUNT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
TOP_ROUTES = 20


def od_matrix(t: DataFrame) -> DataFrame:
    """Trips, mean distance, duration and total per (pickup zone, drop-off
    zone) pair, with both zones' lookup values."""
    keys = ["pu_location_id", "do_location_id", "pu_borough", "pu_zone", "do_borough", "do_zone"]
    return t.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("trip_duration").alias("avg_duration"),
        F.avg("total_amount").alias("avg_total_amount"),
    )


OD_MATRIX_SQL = over_prepared_sql("""
SELECT pu_location_id, do_location_id, pu_borough, pu_zone, do_borough, do_zone,
       count(*) AS trip_count, avg(trip_distance) AS avg_distance,
       avg(CAST(trip_duration AS DOUBLE)) AS avg_duration, avg(total_amount) AS avg_total_amount
FROM prepared
GROUP BY pu_location_id, do_location_id, pu_borough, pu_zone, do_borough, do_zone
""")


def zone_hourly_demand(t: DataFrame) -> DataFrame:
    """Pickups per (zone, date, hour) with at least one trip."""
    return t.groupBy(
        "pu_location_id", pickup_date("pickup_ts").alias("pickup_date"), "pu_hour"
    ).agg(F.count(F.lit(1)).alias("trip_count"))


ZONE_HOURLY_DEMAND_SQL = over_prepared_sql("""
SELECT pu_location_id, CAST(pickup_ts AS DATE) AS pickup_date, pu_hour, count(*) AS trip_count
FROM prepared GROUP BY pu_location_id, pickup_date, pu_hour
""")


def monthly_borough_revenue(t: DataFrame) -> DataFrame:
    """Trips and money collected per pickup borough and month."""
    return t.groupBy("pu_borough", "pu_month").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("fare_amount").alias("fare_sum"),
        F.sum("tip_amount").alias("tip_sum"),
        F.sum("tolls_amount").alias("tolls_sum"),
        F.sum("total_amount").alias("total_sum"),
    )


MONTHLY_BOROUGH_REVENUE_SQL = over_prepared_sql("""
SELECT pu_borough, pu_month, count(*) AS trip_count, sum(fare_amount) AS fare_sum,
       sum(tip_amount) AS tip_sum, sum(tolls_amount) AS tolls_sum, sum(total_amount) AS total_sum
FROM prepared GROUP BY pu_borough, pu_month
""")


def route_code():
    """Both zone ids packed into one long, a one-to-one code of the pair."""
    pu = F.col("pu_location_id").cast("long")
    do = F.col("do_location_id").cast("long")
    return F.shiftleft(pu, 32).bitwiseOR(do.bitwiseAND(F.lit(0xFFFFFFFF)))


def with_route(t: DataFrame) -> DataFrame:
    return t.where(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())


def approx_distinct_routes_by_month(t: DataFrame, rsd: float = ROUTE_COUNT_RSD) -> DataFrame:
    """Estimated distinct (pickup zone, drop-off zone) pairs per pickup
    month (HyperLogLog++)."""
    return with_route(t).groupBy("pu_month").agg(
        F.approx_count_distinct(route_code(), rsd).alias("distinct_routes")
    )


def approx_fare_quantiles_by_hour(t: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median, 90th and 99th percentile of the total per hour."""
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        t.where(F.col("total_amount").isNotNull())
        .groupBy("pu_hour").agg(q.alias("_q"))
        .select("pu_hour", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def approx_duration_quantiles_by_borough(t: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median and 95th percentile of duration per pickup borough."""
    q = F.percentile_approx("trip_duration", [0.5, 0.95], accuracy)
    return (
        t.where(F.col("trip_duration").isNotNull())
        .groupBy("pu_borough").agg(q.alias("_q"))
        .select("pu_borough", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def approx_top_routes(t: DataFrame, k: int = TOP_ROUTES) -> DataFrame:
    """The ``k`` most travelled (pickup zone, drop-off zone) pairs.

    The pair space is bounded by the square of the zone count, so the
    counts are exact: a partial aggregate per task, a shuffle of at most
    one row per pair and task, then a bounded top-k. An exact count is
    within any error bound an estimate would have to meet.
    """
    counts = with_route(t).groupBy("pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("est_count")
    )
    return counts.orderBy(
        F.col("est_count").desc(), F.col("pu_location_id").asc(), F.col("do_location_id").asc()
    ).limit(k)


APPROX_TOP_ROUTES_SQL = over_prepared_sql(f"""
SELECT pu_location_id, do_location_id, count(*) AS est_count FROM prepared
WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY pu_location_id, do_location_id
ORDER BY est_count DESC, pu_location_id, do_location_id LIMIT {TOP_ROUTES}
""")


def sample_trips_by_month(t: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible sample of about ``fraction`` of the trips of every
    pickup month.

    Each trip is kept when a seeded 64-bit hash of its values falls below
    the fraction, so the choice depends only on the row and the seed: the
    same sample comes back whatever the partitioning, task retries or
    cluster size. Every month is sampled at the same rate, so each month
    is represented in proportion. Exact copies of a trip share one
    decision.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be between 0 and 1")
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in ENRICHED_COLUMNS]), F.lit(buckets))
    return t.where(h < F.lit(int(round(fraction * buckets))))


def tip_rate_by_borough_hour(t: DataFrame) -> DataFrame:
    """How generously card riders tip, per pickup borough and hour.

    Card trips with a positive fare only (cash tips are not recorded and
    voided trips carry negated amounts). ``avg_tip_pct`` is the mean of
    per-trip tip / fare * 100; ``pooled_tip_pct`` is total tips over total
    fares * 100, which weighs long trips more.
    """
    card = t.where(
        (F.col("payment_type") == 1) & (F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull()
    )
    return card.groupBy("pu_borough", "pu_hour").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg(F.col("tip_amount") / F.col("fare_amount") * F.lit(100.0)).alias("avg_tip_pct"),
        (F.sum("tip_amount") / F.sum("fare_amount") * F.lit(100.0)).alias("pooled_tip_pct"),
    )


TIP_RATE_BY_BOROUGH_HOUR_SQL = over_prepared_sql("""
SELECT pu_borough, pu_hour, count(*) AS trip_count,
       avg(tip_amount / fare_amount * 100.0) AS avg_tip_pct,
       sum(tip_amount) / sum(fare_amount) * 100.0 AS pooled_tip_pct
FROM prepared
WHERE payment_type = 1 AND fare_amount > 0 AND tip_amount IS NOT NULL
GROUP BY pu_borough, pu_hour
""")

# Trips counted for speeds: at least a minute and a tenth of a mile, at
# most 3 hours and 100 miles (longer records are meter or entry errors).
SPEED_MIN_SECONDS, SPEED_MAX_SECONDS = 60, 3 * 3600
SPEED_MIN_MILES, SPEED_MAX_MILES = 0.1, 100.0


def avg_speed_by_hour(t: DataFrame) -> DataFrame:
    """Typical travel speed per pickup hour, in miles per hour.

    Over plausible trips only (see the bounds above); ``avg_mph`` is the
    mean of per-trip speeds and ``pooled_mph`` total miles over total
    hours, the speed of the hour's traffic as a whole.
    """
    ok = (
        F.col("trip_duration").between(SPEED_MIN_SECONDS, SPEED_MAX_SECONDS)
        & F.col("trip_distance").between(SPEED_MIN_MILES, SPEED_MAX_MILES)
    )
    return t.where(ok).groupBy("pu_hour").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.avg(F.col("trip_distance") / (F.col("trip_duration") / F.lit(3600.0))).alias("avg_mph"),
        (F.sum("trip_distance") / (F.sum("trip_duration") / F.lit(3600.0))).alias("pooled_mph"),
    )


AVG_SPEED_BY_HOUR_SQL = over_prepared_sql(f"""
SELECT pu_hour, count(*) AS trip_count,
       avg(trip_distance / (trip_duration / 3600.0)) AS avg_mph,
       sum(trip_distance) / (sum(trip_duration) / 3600.0) AS pooled_mph
FROM prepared
WHERE trip_duration BETWEEN {SPEED_MIN_SECONDS} AND {SPEED_MAX_SECONDS}
  AND trip_distance BETWEEN {SPEED_MIN_MILES} AND {SPEED_MAX_MILES}
GROUP BY pu_hour
""")


def hourly_trip_volume_by_zone_and_weekday(t: DataFrame) -> DataFrame:
    """Mean pickups per hour for each pickup zone, weekday and hour of day,
    counting hours without trips as zero.

    The mean divides a slot's trips by the number of calendar dates of that
    weekday between the first and last pickup date of the data (so a quiet
    Monday counts), not by the dates that had trips. Every zone with a pickup
    has all hours of every weekday in the span, also those without any trip.
    """
    known = t.where(F.col("pu_location_id").isNotNull())
    day = pickup_date("pickup_ts")
    slots = known.groupBy("pu_location_id", ((F.dayofweek(day) - 1) * 24 + F.col("pu_hour")).alias("slot")).agg(
        F.count(F.lit(1)).alias("n"), F.min(day).alias("lo"), F.max(day).alias("hi"))
    # One row per zone: trips of each weekday and hour, and the dates seen.
    filled = F.map_from_entries(F.collect_list(F.struct("slot", "n")))
    zones = slots.groupBy("pu_location_id").agg(F.min("lo").alias("_lo"), F.max("hi").alias("_hi"), filled.alias("_of")).withColumn(
        "_n", F.transform(F.sequence(F.lit(0), F.lit(167)), lambda slot: F.coalesce(F.try_element_at("_of", slot), F.lit(0)))).drop("_of")
    span = Window.partitionBy(F.lit(1))
    dated = zones.withColumn("_first", F.min("_lo").over(span)).withColumn("_last", F.max("_hi").over(span))
    # Dates of weekday d from first to last, by whole weeks.
    since = F.pmod(F.col("_d") - F.dayofweek("_first"), F.lit(7))
    dates = F.floor((F.datediff("_last", "_first") - since) / 7) + 1
    return dated.select("*", F.posexplode("_n").alias("_slot", "trip_count")).withColumn(
        "_d", (F.col("_slot") / 24).cast("int") + 1).withColumn("_dates", dates).where("_dates > 0").select(
        "pu_location_id", F.date_format(F.date_add("_first", since.cast("int")), "EEEE").alias("pu_weekday"),
        (F.col("_slot") % 24).alias("pu_hour"), "trip_count", (F.col("trip_count") / F.col("_dates")).alias("avg_hourly_trips"))


HOURLY_TRIP_VOLUME_BY_ZONE_AND_WEEKDAY_SQL = over_prepared_sql("""
SELECT z.pu_location_id, d.pu_weekday, h.pu_hour, coalesce(c.trip_count, 0) AS trip_count,
       CAST(coalesce(c.trip_count, 0) AS DOUBLE) / d.dates AS avg_hourly_trips
FROM (SELECT DISTINCT pu_location_id FROM prepared WHERE pu_location_id IS NOT NULL) z
CROSS JOIN (SELECT dayname(d) AS pu_weekday, count(*) AS dates
      FROM (SELECT unnest(generate_series(min(CAST(pickup_ts AS DATE)), max(CAST(pickup_ts AS DATE)),
                                          INTERVAL 1 DAY)) AS d
            FROM prepared WHERE pu_location_id IS NOT NULL)
      GROUP BY 1) d
CROSS JOIN (SELECT CAST(unnest(range(24)) AS INTEGER) AS pu_hour) h
LEFT JOIN (SELECT pu_location_id, pu_weekday, pu_hour, count(*) AS trip_count FROM prepared GROUP BY ALL) c
  ON c.pu_location_id = z.pu_location_id AND c.pu_weekday = d.pu_weekday AND c.pu_hour = h.pu_hour
""")
