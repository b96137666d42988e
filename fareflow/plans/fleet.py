"""Where the taxis are and how full: balance per zone, trips under way at the
same time, trips that two parties could share, and the smallest fleet that
could drive them all.

Trips are counted per hour or per second before anything is ordered, so the
windows below run over at most one row per second of the year and group,
however many trips there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.calendar import duration_seconds, hour_start, pickup_date, seconds_of_day
from fareflow.operators.prepare import over_prepared_sql
from fareflow.schema import TRIP_COLUMNS

# Parties that leave at most this many seconds apart can share a taxi.
SHARING_SECONDS = 300
# A free taxi can start anywhere this many seconds after its last drop-off.
TRANSFER_SECONDS = 1800


def zone_fleet_balance(t: DataFrame) -> DataFrame:
    """Departures and arrivals per zone, day and hour, and the zone's arrivals
    minus departures since midnight.

    Each end of a trip counts on its own time; an end without a zone id is
    left out. Hours without any event have no row.
    """
    ends = F.array(*[
        F.struct(F.col(zone).alias("location_id"), F.to_date(ts).alias("day"), F.hour(ts).alias("hour"), F.lit(leaves).alias("leaves"))
        for zone, ts, leaves in [("pu_location_id", "pickup_ts", True), ("do_location_id", "dropoff_ts", False)]
    ])
    hours = t.select(F.inline(ends)).where("location_id IS NOT NULL").groupBy("location_id", "day", "hour").agg(
        F.count_if("leaves").alias("departures"), F.count_if(~F.col("leaves")).alias("arrivals"))
    since_midnight = Window.partitionBy("location_id", "day").orderBy("hour")
    return hours.withColumn("balance", F.sum(F.col("arrivals") - F.col("departures")).over(since_midnight))


ZONE_FLEET_BALANCE_SQL = over_prepared_sql("""
, events AS (
  SELECT pu_location_id AS location_id, CAST(pickup_ts AS DATE) AS day, pu_hour AS hour, 1 AS departed, 0 AS arrived FROM prepared
  UNION ALL
  SELECT do_location_id, CAST(dropoff_ts AS DATE), do_hour, 0, 1 FROM prepared)
SELECT h.location_id, h.day, h.hour,
       CAST(sum(e.departed) FILTER (e.hour = h.hour) AS BIGINT) AS departures,
       CAST(sum(e.arrived) FILTER (e.hour = h.hour) AS BIGINT) AS arrivals,
       CAST(sum(e.arrived - e.departed) AS BIGINT) AS balance
FROM (SELECT DISTINCT location_id, day, hour FROM events) h
JOIN events e ON e.location_id = h.location_id AND e.day = h.day AND e.hour <= h.hour
GROUP BY h.location_id, h.day, h.hour
""")


def _hour_number(ts: str) -> Column:
    return F.unix_date(F.to_date(ts)) * 24 + F.hour(ts)


def trips_underway_by_hour(t: DataFrame) -> DataFrame:
    """Peak and mean number of trips under way at the same time, for each
    clock hour in which any is.

    A trip is under way from its pickup up to its drop-off; trips that end at
    or before their pickup never are. Every second's change is summed first;
    running sums then go over the seconds of one hour, and over the hours.
    """
    changes = F.array(*[
        F.struct(_hour_number(ts).alias("hour"), (F.minute(ts) * 60 + F.second(ts)).alias("second"), F.lit(change).alias("change"))
        for ts, change in [("pickup_ts", 1), ("dropoff_ts", -1)]
    ])
    seconds = t.where(duration_seconds() > 0).select(F.inline(changes)).groupBy("hour", "second").agg(F.sum("change").alias("change"))
    within = seconds.withColumn("level", F.sum("change").over(Window.partitionBy("hour").orderBy("second")))
    hours = within.groupBy("hour").agg(
        F.max("level").alias("highest"), F.min("second").alias("first"), F.sum("change").alias("net"),
        F.sum(F.col("change") * (3600 - F.col("second"))).alias("busy"))
    # One row per hour from here on, so a single ordered window is small.
    order = Window.orderBy("hour")
    before = F.sum("net").over(order) - F.col("net")
    known = hours.withColumn("before", before).withColumn("until", F.coalesce(F.lead("hour").over(order) - 1, "hour")).select(
        "hour", (F.col("before") + F.col("net")).alias("after"),
        # What was under way before counts only if it lasts into the hour.
        (F.col("before") + F.when(F.col("first") > 0, F.greatest("highest", F.lit(0))).otherwise(F.col("highest"))).alias("peak"),
        (F.col("before") + F.col("busy") / 3600).alias("mean"), F.explode(F.sequence("hour", "until")).alias("at"))
    own = F.col("at") == F.col("hour")
    return known.select(
        hour_start(F.date_from_unix_date(F.floor(F.col("at") / 24).cast("int")), F.col("at") % 24).alias("hour_start"),
        F.when(own, F.col("peak")).otherwise(F.col("after")).alias("peak_trips"),
        F.when(own, F.col("mean")).otherwise(F.col("after").cast("double")).alias("mean_trips"),
    ).where("peak_trips > 0")


TRIPS_UNDERWAY_BY_HOUR_SQL = over_prepared_sql("""
, changes AS (
  SELECT pickup_ts AS ts, 1 AS change FROM prepared WHERE dropoff_ts > pickup_ts
  UNION ALL SELECT dropoff_ts, -1 FROM prepared WHERE dropoff_ts > pickup_ts),
levels AS (
  SELECT ts, lead(ts) OVER (ORDER BY ts) AS until, sum(sum(change)) OVER (ORDER BY ts) AS trips FROM changes GROUP BY ts),
pieces AS (
  SELECT ts, until, trips, unnest(generate_series(date_trunc('hour', ts), until - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) AS hour_start
  FROM levels WHERE trips > 0)
SELECT hour_start, CAST(max(trips) AS BIGINT) AS peak_trips,
       CAST(sum(trips * date_diff('second', greatest(ts, hour_start), least(until, hour_start + INTERVAL 1 HOUR))) AS DOUBLE) / 3600 AS mean_trips
FROM pieces GROUP BY hour_start
""")


def shared_ride_savings(t: DataFrame, apart: int = SHARING_SECONDS) -> DataFrame:
    """Trips per route (pickup zone, drop-off zone), and how many could be
    saved if two parties leaving at most ``apart`` seconds apart shared a taxi.

    Exact copies of a trip count once, and each trip shares with one other at
    most. Trips whose neighbours in time are close enough form a run; pairing
    neighbours along a run leaves at most one trip over, so a run of n trips
    saves half of n, rounded down, and no other pairing saves more.
    """
    route = ["pu_location_id", "do_location_id"]
    trips = t.where("pu_location_id IS NOT NULL AND do_location_id IS NOT NULL").select(*TRIP_COLUMNS).distinct()
    seconds = trips.groupBy(*route, "pickup_ts").agg(F.count(F.lit(1)).alias("n"))
    in_time = Window.partitionBy(*route).orderBy("pickup_ts")
    gap = duration_seconds(F.lag("pickup_ts").over(in_time), F.col("pickup_ts"))
    runs = seconds.withColumn("starts", F.when(gap <= apart, 0).otherwise(1)).withColumn("run", F.sum("starts").over(in_time))
    return runs.groupBy(*route, "run").agg(F.sum("n").alias("n")).groupBy(*route).agg(
        F.sum("n").alias("trip_count"), F.sum(F.floor(F.col("n") / 2)).alias("saved_trips"))


SHARED_RIDE_SAVINGS_SQL = over_prepared_sql(f"""
, trips AS (SELECT DISTINCT * FROM prepared WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL),
marked AS (
  SELECT *, coalesce(date_diff('second', lag(pickup_ts) OVER w, pickup_ts) > {SHARING_SECONDS}, true) AS starts
  FROM trips WINDOW w AS (PARTITION BY pu_location_id, do_location_id ORDER BY pickup_ts)),
runs AS (
  SELECT *, count(*) FILTER (starts) OVER (
    PARTITION BY pu_location_id, do_location_id ORDER BY pickup_ts ROWS UNBOUNDED PRECEDING) AS run
  FROM marked)
SELECT pu_location_id, do_location_id, CAST(sum(n) AS BIGINT) AS trip_count, CAST(sum(n // 2) AS BIGINT) AS saved_trips
FROM (SELECT pu_location_id, do_location_id, run, count(*) AS n FROM runs GROUP BY ALL)
GROUP BY pu_location_id, do_location_id
""")


def fewest_taxis_needed(t: DataFrame, transfer: int = TRANSFER_SECONDS) -> DataFrame:
    """The smallest number of taxis that could drive all trips of each pickup
    date, each date planned by itself.

    After a drop-off, a taxi can take any trip that starts in the same zone,
    and from ``transfer`` seconds on one in any zone. Exact copies of a trip
    count once; trips that end at or before their pickup are left out.

    It is best to give a trip the taxi with the fewest other uses: one that
    became free in the same zone last, or else one that can go anywhere. The
    first kind never crosses zones, so each zone of a date is settled by
    itself, from counts per second. What remains are trips that need a taxi
    from elsewhere and taxis free to go elsewhere; the most trips that were
    ever ahead of such taxis is the fleet. So a date and zone take at most
    172,800 counts, however many trips there are.
    """
    trips = t.where(duration_seconds() > 0).select(*TRIP_COLUMNS).distinct()
    start = seconds_of_day("pickup_ts").cast("long")
    ends = F.array(
        F.struct(F.col("pu_location_id").alias("zone"), start.alias("second"), F.lit(1).alias("leaves")),
        F.struct(F.col("do_location_id").alias("zone"), (start + duration_seconds()).alias("second"), F.lit(0).alias("leaves")))
    counts = (
        trips.select(pickup_date().alias("day"), F.inline(ends)).where("second < 86400")
        .groupBy("day", "zone", "second").agg(F.sum("leaves").alias("departures"), F.sum(1 - F.col("leaves")).alias("arrivals")))
    in_order = counts.repartition("day", "zone").sortWithinPartitions("day", "zone", "second")
    left = in_order.mapInArrow(_beyond_the_zone(transfer), "day date, second long, trips long, missing long")
    seconds = left.groupBy("day", "second").agg(F.sum("trips").alias("trips"), F.sum("missing").alias("missing"))
    so_far = F.sum("missing").over(Window.partitionBy("day").orderBy("second"))
    return seconds.withColumn("taxis", so_far).groupBy(F.col("day").alias("pickup_date")).agg(
        F.sum("trips").alias("trip_count"), F.max("taxis").alias("taxi_count"))


def _beyond_the_zone(transfer: int):
    """For counts in order of date, zone and second: how many trips start at a
    second without a taxi from their own zone (``missing``), less the taxis
    that become free to go anywhere at that second."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, free = None, []  # free: [second, taxis] that arrived in the zone, latest last
        for batch in batches:
            days, seconds, trips, missing = [], [], [], []

            def add(day, second, started, lacking):
                days.append(day)
                seconds.append(second)
                trips.append(started)
                missing.append(lacking)

            for day, zone, second, departures, arrivals in zip(*(c.to_pylist() for c in batch.columns)):
                if group != (day, zone):
                    group, free = (day, zone), []
                # Every arrival may go anywhere later, unless the zone needs it first.
                if arrivals:
                    add(day, second + transfer, 0, -arrivals)
                    free.append([second, arrivals])
                lacking = departures
                while zone is not None and lacking and free and second - free[-1][0] < transfer:
                    used = min(lacking, free[-1][1])
                    add(day, free[-1][0] + transfer, 0, used)
                    lacking -= used
                    free[-1][1] -= used
                    if not free[-1][1]:
                        free.pop()
                if departures:
                    add(day, second, departures, lacking)
            yield pa.RecordBatch.from_arrays(
                [pa.array(days, pa.date32()), *(pa.array(c, pa.int64()) for c in (seconds, trips, missing))],
                ["day", "second", "trips", "missing"])

    return run
