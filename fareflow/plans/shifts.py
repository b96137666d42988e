"""Working shifts of taxis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.functions.calendar import duration_seconds
from fareflow.streaming.rides import WHOLE_RIDES_SQL

# A pause of at least this many seconds ends a shift.
PAUSE_SECONDS = 4 * 3600


def taxi_shifts(rides: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """Length, rides, occupied time and takings of each shift of each taxi.

    A shift goes on until a ride starts at least ``pause`` seconds after the
    latest drop-off of all earlier rides. Time in which rides overlap is
    occupied once. Rides that end at or before their pickup are left out. The
    only rows gathered in one place are the rides of one taxi.
    """
    before = Window.partitionBy("taxi_id").orderBy("pickup_ts", "dropoff_ts", "ride_id").rowsBetween(Window.unboundedPreceding, -1)
    up_to_now = before.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_order = rides.where(duration_seconds() > 0).withColumn("free_since", F.max("dropoff_ts").over(before))
    starts = F.col("free_since").isNull() | (duration_seconds("free_since", "pickup_ts") >= pause)
    occupied = duration_seconds(F.greatest("free_since", "pickup_ts"), F.greatest("free_since", "dropoff_ts"))
    marked = in_order.withColumn("starts", starts.cast("int")).withColumn("occupied", occupied)
    return marked.withColumn("shift", F.sum("starts").over(up_to_now)).groupBy("taxi_id", "shift").agg(
        F.min("pickup_ts").alias("shift_start"), F.max("dropoff_ts").alias("shift_end"), F.count(F.lit(1)).alias("ride_count"),
        F.sum("occupied").alias("occupied_seconds"), F.sum("total_amount").alias("total_sum")).drop("shift")


TAXI_SHIFTS_SQL = f"""
WITH rides AS ({WHOLE_RIDES_SQL}),
pauses AS (
  SELECT *, max(dropoff_ts) OVER (PARTITION BY taxi_id ORDER BY pickup_ts, dropoff_ts, ride_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS free_since
  FROM rides WHERE dropoff_ts > pickup_ts),
shifts AS (
  SELECT *, count(*) FILTER (free_since IS NULL OR pickup_ts >= free_since + INTERVAL {PAUSE_SECONDS} SECOND)
    OVER (PARTITION BY taxi_id ORDER BY pickup_ts, dropoff_ts, ride_id) AS shift
  FROM pauses)
SELECT taxi_id, min(pickup_ts) AS shift_start, max(dropoff_ts) AS shift_end, count(*) AS ride_count,
       CAST(sum(CASE WHEN free_since >= dropoff_ts THEN 0
                     ELSE date_diff('second', greatest(pickup_ts, coalesce(free_since, pickup_ts)), dropoff_ts) END) AS BIGINT) AS occupied_seconds,
       sum(total_amount) AS total_sum
FROM shifts GROUP BY taxi_id, shift
"""
