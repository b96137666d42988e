"""Warnings when a zone has had no pickup for unusually long, as trips stream in.

A zone's pickups set its pace: once it has had eleven, the next is expected
within the time that the last ten took. If none comes by then, and trips
elsewhere show that the time has passed, that is an alert. A trip that
arrives late may disprove an alert, or change the pace and so raise one.

After every micro-batch the job works out again the days of a zone that its
new pickups can change: their own, the one before (its last pickup may now
have a successor) and those of the next ten pickups. Two tables, each written
by batch so that a replayed batch replaces only its own part, hold all that a
restarted job needs:

* ``pickups``: for each zone and day, the seconds at which pickups of the batch started;
* ``alerts``: for each zone and day worked out again, its alerts; the latest
  row of a zone and day counts.

A zone and second is kept once a batch however many trips start in it, and a
zone's day is one list of seconds: only lists are shuffled and sorted by Spark,
never single pickups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareflow.functions.calendar import seconds_of_day
from fareflow.operators.prepare import kept_condition, over_prepared_sql
from fareflow.sources.files import path_exists
from fareflow.streaming.windows import BATCH_COLUMN, changelog_writer, latest_rows

# The time that this many pickups took is how long the next may take.
PACE_PICKUPS = 10
DAY_SECONDS = 86400

_PICKUPS = "pu_location_id int, day int, seconds array<int>"
_ALERTS = "pu_location_id int, day int, alerts array<struct<last_pickup:long,alert:long>>, latest long"


def _timestamp(second: Column) -> Column:
    day, rest = F.date_from_unix_date(F.floor(second / DAY_SECONDS).cast("int")), F.pmod(second, F.lit(DAY_SECONDS)).cast("int")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.floor(rest / 3600).cast("int"),
                                F.floor(rest / 60).cast("int") % 60, rest % 60)


def pickups_by_day(trips: DataFrame) -> DataFrame:
    """``(pu_location_id, day, seconds)``: the different seconds of the day at
    which a zone had a pickup; days are counted from 1970."""
    day = F.unix_date(F.to_date("pickup_ts")).alias("day")
    seconds = trips.where("pu_location_id IS NOT NULL").select("pu_location_id", day, seconds_of_day("pickup_ts").cast("int").alias("second"))
    return seconds.distinct().groupBy("pu_location_id", "day").agg(F.collect_list("second").alias("seconds"))


def find_alerts(pickups: DataFrame, pace: int = PACE_PICKUPS) -> DataFrame:
    """``(pu_location_id, day, last_pickup, alert)`` from lists of pickup
    seconds: the pickups after which the next came too late or has not come
    yet. A zone's day may have several lists, which may overlap."""
    in_order = pickups.select("pu_location_id", "day", "seconds").repartition("pu_location_id").sortWithinPartitions("pu_location_id", "day")
    return in_order.mapInArrow(_too_long_without_pickup(pace), "pu_location_id int, day int, last_pickup long, alert long")


def _too_long_without_pickup(pace: int):
    """For lists in order of zone and day. Holds back the latest day, which may
    have more lists, the pickup before it, whose successor is not certain yet,
    and the ``pace`` pickups before that."""
    span = 1 << 40  # more seconds than any calendar has

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        zone, second, done = np.empty(0, np.int32), np.empty(0, np.int64), 0
        for batch in chain(batches, [None]):
            if batch is not None:
                zones, days, lists = batch.columns
                sizes = lists.value_lengths().to_numpy()
                zone = np.concatenate([zone, np.repeat(zones.to_numpy(), sizes)])
                second = np.concatenate([second, np.repeat(days.to_numpy().astype(np.int64) * DAY_SECONDS, sizes) + lists.flatten().to_numpy()])
            if not len(zone):
                continue
            # Sort by zone and second, each pair once; zones are numbered as they come.
            first = np.flatnonzero(np.append(True, zone[1:] != zone[:-1]))
            number = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(zone))))
            pairs = np.unique(number * span + second + span // 2)
            zone, second = zone[first][pairs // span], pairs % span - span // 2

            alert = np.zeros(len(zone), np.int64)
            alert[pace:] = 2 * second[pace:] - second[:-pace]
            timed = np.zeros(len(zone), bool)
            timed[pace:] = zone[pace:] == zone[:-pace]
            in_time = np.append((zone[1:] == zone[:-1]) & (second[1:] <= alert[:-1]), False)
            end = len(zone)
            if batch is not None:
                latest_day = (zone == zone[-1]) & (second >= second[-1] // DAY_SECONDS * DAY_SECONDS)
                end = max(done, int(np.argmax(latest_day)) - 1)
            found = done + np.flatnonzero((timed & ~in_time)[done:end])
            yield pa.RecordBatch.from_arrays(
                [pa.array(zone[found], pa.int32()), pa.array(second[found] // DAY_SECONDS, pa.int32()), pa.array(second[found]), pa.array(alert[found])],
                ["pu_location_id", "day", "last_pickup", "alert"])
            kept = max(0, end - pace)
            zone, second, done = zone[kept:], second[kept:], end - kept

    return run


def alert_updater(job_dir: str, pace: int = PACE_PICKUPS) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of the job."""
    pickups_path, alerts_path = f"{job_dir}/pickups", f"{job_dir}/alerts"
    write_pickups, write_alerts = changelog_writer(pickups_path), changelog_writer(alerts_path)

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_pickups(pickups_by_day(batch), batch_id)
        if not path_exists(spark, f"{pickups_path}/{BATCH_COLUMN}={batch_id}"):
            return  # a batch without pickups changes nothing
        stored = spark.read.schema(f"{_PICKUPS}, {BATCH_COLUMN} long").parquet(pickups_path).where(F.col(BATCH_COLUMN) <= batch_id)
        own = stored.where(F.col(BATCH_COLUMN) == batch_id)
        latest = own.agg(F.max(F.col("day").cast("long") * DAY_SECONDS + F.array_max("seconds"))).first()[0]

        # One row per zone and day from here to the choice of days.
        days = own.select("pu_location_id", "day", F.lit(True).alias("new")).distinct()
        if path_exists(spark, alerts_path):
            before = spark.read.schema(f"{_ALERTS}, {BATCH_COLUMN} long").parquet(alerts_path).where(F.col(BATCH_COLUMN) < batch_id)
            days = days.union(before.select("pu_location_id", "day", F.lit(False)))
        in_order = Window.partitionBy("pu_location_id").orderBy("day")
        chosen = (
            days.groupBy("pu_location_id", "day").agg(F.bool_or("new").alias("new"))
            .withColumn("changes", F.max("new").over(in_order.rowsBetween(-pace, 1)))
            # To work out a day takes the pickups before it and the next one.
            .withColumn("needed", F.max("changes").over(in_order.rowsBetween(-1, pace)))
            .where("needed").select("pu_location_id", "day", "changes"))
        first, last = chosen.agg(F.min("day"), F.max("day")).first()
        rows = stored.where(F.col("day").between(first, last)).join(chosen, ["pu_location_id", "day"], "left_semi")
        changed = (
            chosen.where("changes").join(find_alerts(rows, pace), ["pu_location_id", "day"], "left")
            .groupBy("pu_location_id", "day")
            .agg(F.collect_list(F.when(F.col("alert").isNotNull(), F.struct("last_pickup", "alert"))).alias("alerts")))
        write_alerts(changed.withColumn("latest", F.lit(latest).cast("long")), batch_id)

    return update


def start_quiet_zone_alerts(trips: DataFrame, job_dir: str, checkpoint_dir: str, available_now: bool = False,
                            processing_time: str = "1 minute") -> StreamingQuery:
    """Start watching a stream of raw trips, cleaned as in batch."""
    writer = (
        trips.where(kept_condition()).select("pu_location_id", "pickup_ts").writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(alert_updater(job_dir))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def current_alerts(spark: SparkSession, job_dir: str) -> DataFrame:
    """The alerts that stand as of the trips seen so far: ``pu_location_id,
    last_pickup_ts, alert_ts``. One whose time no trip has reached is not raised yet."""
    if not path_exists(spark, f"{job_dir}/alerts"):
        return spark.createDataFrame([], "pu_location_id int, last_pickup_ts timestamp_ntz, alert_ts timestamp_ntz")
    now = spark.read.schema(f"{_ALERTS}, {BATCH_COLUMN} long").parquet(f"{job_dir}/alerts").agg(F.max("latest")).first()[0]
    days = latest_rows(spark, f"{job_dir}/alerts", ["pu_location_id", "day"])
    return days.select("pu_location_id", F.inline("alerts")).where(F.col("alert") <= now).select(
        "pu_location_id", _timestamp(F.col("last_pickup")).alias("last_pickup_ts"), _timestamp(F.col("alert")).alias("alert_ts"))


# Reference SQL of the final alerts, over views ``trip_records`` and ``taxi_zones``.
QUIET_ZONE_ALERTS_SQL = over_prepared_sql(f"""
, pickups AS (SELECT DISTINCT pu_location_id, pickup_ts FROM prepared WHERE pu_location_id IS NOT NULL),
expected AS (
  SELECT pu_location_id, pickup_ts AS last_pickup_ts, lead(pickup_ts) OVER w AS next,
         pickup_ts + (pickup_ts - lag(pickup_ts, {PACE_PICKUPS}) OVER w) AS alert_ts
  FROM pickups WINDOW w AS (PARTITION BY pu_location_id ORDER BY pickup_ts))
SELECT pu_location_id, last_pickup_ts, alert_ts FROM expected
WHERE alert_ts <= (SELECT max(pickup_ts) FROM prepared) AND (next IS NULL OR next > alert_ts)
""")
