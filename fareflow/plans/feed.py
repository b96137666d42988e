"""A trip table kept current from a feed, and daily totals that follow it.

Feed messages carry a whole trip under its ``trip_id``. A later message may
correct the trip (a higher ``revision``), withdraw it (``voided``) or repeat
it. :func:`merge_delivery` brings the stored table up to date with one
delivery and keeps what it changed; :func:`refresh_totals` applies only those
changes to the stored totals, so no report has to read all trips again.

At scale: a delivery reads the keys of the stored trips once, and rewrites
only the pickup months in which it changed a trip. The totals work is
proportional to the delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.functions.calendar import in_year
from fareflow.operators.prepare import enrich, lookup_fits_broadcast
from fareflow.schema import ENRICHED_COLUMNS, ENRICHED_FIELDS, TRIP_COLUMNS
from fareflow.session import scratch_dir
from fareflow.sources.parts import last_update, log_table, new_folder, part_name, read_log, read_parts, replace_parts

FEED_YEARS = (2017, 2018)
FEED_TABLE = "trip_feed"
MONTH = ("pu_year", "pu_month")
DAY = ("pickup_date",)

# Stored form of a trip. Withdrawn and unusable trips keep a row without trip
# columns in year 0, month 0: an older message that arrives later must not
# bring them back.
STORED_TRIPS = T.StructType([
    T.StructField("trip_id", T.LongType()),
    T.StructField("revision", T.IntegerType()),
    T.StructField("message_id", T.LongType()),
    T.StructField("pu_year", T.IntegerType()),
    *[T.StructField(name, dtype) for name, dtype in ENRICHED_FIELDS],
])

# What the totals need to know of a trip before and after a change.
TOTALLED = ["pickup_ts", "pu_location_id", "payment_type", "trip_distance", "tip_amount", "total_amount"]

# Sums are stored as decimals: adding and later taking away a trip leaves no
# rounding error behind.
# ``distance_sum_of`` and the like count the values in a sum.
MONEY = T.DecimalType(28, 6)
SUMS = {"distance_sum": "trip_distance", "tip_sum": "tip_amount", "total_sum": "total_amount"}
TOTALS_KEY = ["pickup_date", "pu_location_id", "payment_type"]
TOTALS_VALUES = {"trip_count": T.LongType()} | {
    name: dtype for s in SUMS for name, dtype in ((s, MONEY), (f"{s}_of", T.LongType()))}
STORED_TOTALS = T.StructType([
    T.StructField("pickup_date", T.DateType()),
    T.StructField("pu_location_id", T.IntegerType()),
    T.StructField("payment_type", T.IntegerType()),
    *[T.StructField(name, dtype) for name, dtype in TOTALS_VALUES.items()],
])


def newest_messages(messages: DataFrame) -> DataFrame:
    """One message per trip: the highest revision, then the highest message id."""
    columns = ["revision", "message_id", "voided", *TRIP_COLUMNS]
    newest = F.max_by(F.struct(*columns), F.struct("revision", "message_id"))
    return messages.groupBy("trip_id").agg(newest.alias("m")).select("trip_id", "m.*")


def usable(years: tuple[int, ...] = FEED_YEARS) -> Column:
    """True when a message puts its trip in the table: not voided, and both
    times present and in one of the years."""
    def in_years(ts: str) -> Column:
        found = F.lit(False)
        for year in years:
            found = found | in_year(ts, year)
        return found

    return F.coalesce(~F.col("voided") & in_years("pickup_ts") & in_years("dropoff_ts"), F.lit(False))


def merge_delivery(messages: DataFrame, zones: DataFrame, path: str, delivery: int,
                   years: tuple[int, ...] = FEED_YEARS, broadcast: bool | None = None) -> None:
    """Bring the trip table at ``path`` up to date with the messages of one delivery.

    The result does not depend on the order of deliveries, and merging one
    again changes nothing. The changes are kept in ``path/_changes``, for
    tables that follow this one.
    """
    spark = messages.sparkSession
    log = read_log(spark, path)
    number = last_update(log) + 1
    folder = new_folder(number)
    stored = read_parts(spark, path, STORED_TRIPS, MONTH, log)
    before = stored.select(
        "trip_id", F.struct("revision", "message_id").alias("had"), part_name(MONTH).alias("old_part"),
        F.struct(*TOTALLED).alias("before"))
    keep = usable(years)
    news = newest_messages(messages).select(
        "trip_id", "revision", "message_id",
        F.when(keep, F.year("pickup_ts")).otherwise(0).alias("pu_year"),
        F.when(keep, F.month("pickup_ts")).otherwise(0).alias("new_month"),
        *[F.when(keep, F.col(c)).alias(c) for c in TRIP_COLUMNS])
    changes_path = f"{path}/_changes/{folder}"
    newer = news.join(before, "trip_id", "left").where("had is null or struct(revision, message_id) > had").drop("had")
    newer.write.parquet(changes_path)

    changes = spark.read.schema(newer.schema).parquet(changes_path)
    new_part = F.concat_ws("/", "pu_year", "new_month")
    parts = [r[0] for r in changes.select(F.explode(F.array_compact(F.array("old_part", new_part)))).distinct().collect()]
    replaced = changes.where("old_part is not null").select("trip_id")
    kept = stored.where(part_name(MONTH).isin(parts)).join(replaced, "trip_id", "left_anti")
    new = enrich(changes.drop("old_part", "before"), zones, broadcast).withColumn("pu_month", F.col("new_month"))
    rows = kept.select(*STORED_TRIPS.names).unionByName(new.select(*STORED_TRIPS.names))
    replace_parts(rows, path, MONTH, parts, number, delivery, folder)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """The current trips: ``trip_id``, ``pu_year`` and the enriched columns."""
    stored = read_parts(spark, path, STORED_TRIPS, MONTH)
    return stored.where("pu_year > 0").select("trip_id", "pu_year", *ENRICHED_COLUMNS)


# Reference SQL of the current trips, over views ``trip_feed`` and ``taxi_zones``.
CURRENT_TRIPS_SQL = f"""
WITH newest AS (
  SELECT * FROM trip_feed
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY revision DESC, message_id DESC) = 1)
SELECT t.trip_id, CAST(year(t.pickup_ts) AS INTEGER) AS pu_year,
  {", ".join("t." + c for c in TRIP_COLUMNS)},
  pz.borough AS pu_borough, pz.zone AS pu_zone, dz.borough AS do_borough, dz.zone AS do_zone,
  {", ".join(f"CAST({part}(t.{ts}) AS {kind}) AS {side}_{name}" for side, ts in (("pu", "pickup_ts"), ("do", "dropoff_ts"))
             for name, part, kind in (("month", "month", "INTEGER"), ("day", "day", "INTEGER"), ("weekday", "dayname", "VARCHAR"),
                                      ("hour", "hour", "INTEGER"), ("minute", "minute", "INTEGER")))},
  CAST(date_diff('second', t.pickup_ts, t.dropoff_ts) AS BIGINT) AS trip_duration
FROM newest t
LEFT JOIN taxi_zones pz ON t.pu_location_id = pz.location_id
LEFT JOIN taxi_zones dz ON t.do_location_id = dz.location_id
WHERE NOT t.voided AND year(t.pickup_ts) IN (2017, 2018) AND year(t.dropoff_ts) IN (2017, 2018)
"""

# Reference SQL of the daily totals, computed afresh from all messages.
DAILY_ZONE_TOTALS_SQL = f"""
WITH trips AS ({CURRENT_TRIPS_SQL})
SELECT CAST(pickup_ts AS DATE) AS pickup_date, pu_location_id, payment_type, count(*) AS trip_count,
       round(sum(trip_distance), 2) AS distance_sum, round(sum(tip_amount), 2) AS tip_sum,
       round(sum(total_amount), 2) AS total_sum
FROM trips GROUP BY ALL
"""


def _totals_of(trip: str, sign: int) -> list[Column]:
    """Key and contribution of the trips in column ``trip``, added or taken away."""
    def field(name: str) -> Column:
        return F.col(f"{trip}.{name}")

    sums = []
    for name, source in SUMS.items():
        sums.append((field(source).cast(MONEY) * sign).cast(MONEY).alias(name))
        sums.append((field(source).isNotNull().cast("long") * sign).alias(f"{name}_of"))
    return [F.to_date(field("pickup_ts")).alias("pickup_date"), field("pu_location_id").alias("pu_location_id"),
            field("payment_type").alias("payment_type"), F.lit(sign).cast("long").alias("trip_count"), *sums]


def refresh_totals(spark: SparkSession, trips_path: str, path: str) -> None:
    """Apply to the totals at ``path`` every update of the trip table that
    they lack, one by one; a stopped refresh goes on where it was."""
    done = last_update(read_log(spark, path))
    updates = {(u["number"], u["label"], u["folder"]) for u in read_log(spark, trips_path) if u["number"] > done}
    for number, delivery, folder in sorted(updates):
        _apply_changes(spark, f"{trips_path}/_changes/{folder}", path, number, delivery)


def _apply_changes(spark: SparkSession, changes_path: str, path: str, number: int, delivery: int) -> None:
    changes = spark.read.parquet(changes_path).withColumn("after", F.struct(*TOTALLED))
    delta = (changes.where("after.pickup_ts is not null").select(*_totals_of("after", 1))
             .unionAll(changes.where("before.pickup_ts is not null").select(*_totals_of("before", -1))))
    stored = read_parts(spark, path, STORED_TOTALS, DAY)
    touched = stored.join(delta.select("pickup_date").distinct(), "pickup_date", "left_semi").select(*STORED_TOTALS.names)
    both = touched.withColumn("old", F.lit(True)).unionAll(delta.withColumn("old", F.lit(False)))

    def total(name: str, of: Column) -> Column:
        return F.coalesce(F.sum(of), F.lit(0)).cast(TOTALS_VALUES[name]).alias(name)

    groups = both.groupBy(*TOTALS_KEY).agg(
        *[total(v, F.col(v)) for v in TOTALS_VALUES],
        F.struct(*[total(v, F.when(F.col("old"), F.col(v))) for v in TOTALS_VALUES]).alias("was"))
    # One row per zone and payment type of the touched days: small, and used twice.
    groups_path = scratch_dir(spark, "daily-totals")
    groups.write.parquet(groups_path)
    groups = spark.read.schema(groups.schema).parquet(groups_path)
    days = [r[0] for r in groups.where(F.struct(*TOTALS_VALUES) != F.col("was")).select(part_name(DAY)).distinct().collect()]
    rows = groups.where(part_name(DAY).isin(days) & (F.col("trip_count") > 0)).select(*STORED_TOTALS.names)
    replace_parts(rows.coalesce(1), path, (), days, number, delivery, new_folder(number))


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """Trips and sums per pickup date, pickup zone and payment type; a sum is
    NULL when none of its values is known."""
    sums = [F.when(F.col(f"{s}_of") > 0, F.round(s, 2).cast("double")).alias(s) for s in SUMS]
    return read_parts(spark, path, STORED_TOTALS, DAY).select(*TOTALS_KEY, "trip_count", *sums)


def changed_days(spark: SparkSession, path: str) -> DataFrame:
    """The dates whose totals each delivery changed: ``delivery_no``, ``pickup_date``."""
    days = log_table(spark, path).where("part is not null")
    return days.select(F.col("label").cast("int").alias("delivery_no"), F.col("part").cast("date").alias("pickup_date")).distinct()


def follow_feed(feed: DataFrame, zones: DataFrame, trips_path: str, totals_path: str | None = None) -> None:
    """Merge the deliveries of ``feed`` in ascending order into the trip table,
    and bring the totals, if given, up to date after each."""
    broadcast = lookup_fits_broadcast(zones)
    deliveries = sorted(r[0] for r in feed.select("delivery_no").distinct().collect())
    for delivery in deliveries:
        merge_delivery(feed.where(F.col("delivery_no") == delivery), zones, trips_path, delivery, broadcast=broadcast)
        if totals_path:
            refresh_totals(feed.sparkSession, trips_path, totals_path)


def revenue_restatements(messages: DataFrame, years: tuple[int, ...] = FEED_YEARS) -> DataFrame:
    """Trips and revenue of each pickup month as reported after each delivery.

    The trip table as it stood after a delivery is not built again. Each trip's
    current message changes with few deliveries; such a change adds the trip to
    a month, takes it out of one, or both, and the changes of a month add up to
    its totals. So the messages are read once, whatever the number of
    deliveries. A month without trips after a delivery has no row for it.
    """
    version = F.struct(
        "revision", "message_id", usable(years).alias("counts"), F.trunc("pickup_ts", "month").alias("pickup_month"),
        F.col("total_amount").cast(MONEY).alias("total"))
    by_delivery = messages.groupBy("trip_id", "delivery_no").agg(F.max(version).alias("newest"))
    so_far = Window.partitionBy("trip_id").orderBy("delivery_no")
    current = by_delivery.withColumn("now", F.max("newest").over(so_far)).withColumn("before", F.lag("now").over(so_far))
    changed = current.where("before IS NULL OR now.message_id != before.message_id")
    changes = changed.select("delivery_no", F.inline(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("now").alias("trip")), F.struct(F.lit(-1).alias("sign"), F.col("before").alias("trip")))))
    steps = changes.where("trip.counts").groupBy("trip.pickup_month", "delivery_no").agg(
        F.sum("sign").alias("trips"), F.sum(F.col("sign") * F.col("trip.total")).alias("total"),
        F.sum(F.when(F.col("trip.total").isNotNull(), F.col("sign"))).alias("totalled"))

    # From here on, there is at most a row per month and delivery.
    deliveries = F.array(*[F.lit(d) for d in sorted(r[0] for r in messages.select("delivery_no").distinct().collect())]).cast("array<int>")
    order = Window.partitionBy("pickup_month").orderBy("delivery_no")
    totals = steps.select(
        "pickup_month", F.col("delivery_no").alias("since"), F.lead("delivery_no").over(order).alias("until"),
        *[F.sum(c).over(order).alias(c) for c in ("trips", "total", "totalled")])
    standing = F.filter(deliveries, lambda d: (d >= F.col("since")) & (F.col("until").isNull() | (d < F.col("until"))))
    return totals.where("trips > 0").select(
        "pickup_month", F.explode(standing).alias("delivery_no"), F.col("trips").alias("trip_count"),
        F.when(F.col("totalled") > 0, F.col("total").cast("double")).alias("total_sum"))


# Reference SQL: the trip table built anew for each delivery.
REVENUE_RESTATEMENTS_SQL = """
WITH deliveries AS (SELECT DISTINCT delivery_no FROM trip_feed),
newest AS (
  SELECT d.delivery_no AS as_of, m.* FROM deliveries d JOIN trip_feed m ON m.delivery_no <= d.delivery_no
  QUALIFY row_number() OVER (PARTITION BY d.delivery_no, m.trip_id ORDER BY m.revision DESC, m.message_id DESC) = 1)
SELECT CAST(date_trunc('month', pickup_ts) AS DATE) AS pickup_month, as_of AS delivery_no, count(*) AS trip_count, sum(total_amount) AS total_sum
FROM newest
WHERE NOT voided AND year(pickup_ts) IN (2017, 2018) AND year(dropoff_ts) IN (2017, 2018)
GROUP BY ALL
"""
