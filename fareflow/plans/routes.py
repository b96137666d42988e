"""Routes between zones: how fast they are, which zones belong together, and how
many different ones are travelled in any period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions.calendar import pickup_date
from fareflow.operators import graph
from fareflow.plans.analytics import route_code, with_route
from fareflow.session import stored

# A leg's time counts once it has this many trips.
TIMED_TRIPS = 5
# Sketches have 2^14 registers: estimates are within about 2 % of the truth.
SKETCH_BITS = 14


def fastest_zone_routes(t: DataFrame, timed_trips: int = TIMED_TRIPS) -> DataFrame:
    """The quickest way from each zone to each other one, also through others.

    A leg between two zones takes the median duration of its trips, those
    without any duration aside. ``via`` lists the zones passed on the way;
    ``direct_seconds`` is NULL where fewer than ``timed_trips`` trips go
    directly. The trips are read once; paths are then searched among the legs,
    at most zones squared.
    """
    legs = stored(
        t.where("trip_duration > 0 AND pu_location_id != do_location_id")
        .groupBy(F.col("pu_location_id").alias("src"), F.col("do_location_id").alias("dst"))
        .agg(F.median("trip_duration").alias("cost"), F.count(F.lit(1)).alias("trips"))
        .where(F.col("trips") >= timed_trips).select("src", "dst", "cost"), "legs")
    direct = legs.withColumnRenamed("cost", "direct_seconds")
    return graph.shortest_paths(legs).join(direct, ["src", "dst"], "left").select(
        F.col("src").alias("pu_location_id"), F.col("dst").alias("do_location_id"), "direct_seconds",
        F.col("cost").alias("fastest_seconds"), F.slice("path", 2, F.size("path") - 2).alias("via"))


def zone_communities(t: DataFrame) -> DataFrame:
    """Zones that mostly exchange trips with each other: ``location_id`` and
    ``community_id``, the smallest zone id of the community."""
    found = graph.communities(graph.trip_edges(t))
    return found.select(F.col("id").alias("location_id"), F.col("community").alias("community_id"))


def write_route_sketches(t: DataFrame, path: str) -> None:
    """Store a sketch of the routes travelled on each pickup date: a row per
    date, of a few kilobytes however many trips it has."""
    with_route(t).groupBy(pickup_date().alias("day")).agg(F.hll_sketch_agg(route_code(), SKETCH_BITS).alias("routes")).write.parquet(path)


def distinct_routes(spark: SparkSession, path: str, periods: DataFrame) -> DataFrame:
    """Estimated number of different routes in each period of rows
    ``(from_date, to_date)``, both dates included, from stored sketches alone.

    Sketches of several dates merge into that of all their trips, so a route
    travelled on many dates counts once. A period without trips has 0.
    """
    days = periods.select("from_date", "to_date", F.explode(F.sequence("from_date", "to_date")).alias("day"))
    merged = days.join(spark.read.parquet(path), "day", "left").groupBy("from_date", "to_date").agg(
        F.hll_union_agg("routes").alias("routes"))
    return merged.select("from_date", "to_date", F.coalesce(F.hll_sketch_estimate("routes"), F.lit(0)).cast("long").alias("distinct_routes"))


def weeks_and_months(spark: SparkSession, path: str) -> DataFrame:
    """The calendar weeks and months that stored sketches touch, as periods."""
    first, last = spark.read.parquet(path).agg(F.min("day"), F.max("day")).first()
    if first is None:
        return spark.createDataFrame([], "from_date date, to_date date")
    day = spark.range(0, (last - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("day"))
    week, month = F.trunc("day", "week").alias("from_date"), F.trunc("day", "month").alias("from_date")
    return day.select(week, F.date_add(week, 6).alias("to_date")).union(day.select(month, F.last_day("day"))).distinct()
