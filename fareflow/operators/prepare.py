"""Cleaning and enrichment of raw trips into the enriched trip table.

``prepare_trips`` is the whole pipeline: drop trips without both
timestamps, keep trips whose pickup and drop-off both fall in the year,
attach pickup and drop-off zones by left joins on the lookup, derive both
calendars and the duration. Nothing is deduplicated and outliers stay, so
every report sees the trips as submitted.

Scale notes. The two lookups are equi-joins against a table that holds one
row per zone. It is broadcast only after its row count is checked against
``broadcast_max_rows``; beyond that bound Spark falls back to a shuffled
join, where adaptive skew handling splits the hot pickup zones. The year
filter is a timestamp range so it reaches the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.functions.calendar import calendar_columns, duration_seconds, in_year
from fareflow.schema import ENRICHED_COLUMNS, TRIP_COLUMNS, check_side

DEFAULT_YEAR = 2017

# A zone lookup is a few hundred rows; anything up to this many rows is
# shipped whole to every task instead of shuffling the trips.
BROADCAST_MAX_ROWS = 200_000


def drop_untimed(trips: DataFrame) -> DataFrame:
    """Drop trips missing either timestamp; other NULLs stay."""
    return trips.where(F.col("pickup_ts").isNotNull() & F.col("dropoff_ts").isNotNull())


def within_year(trips: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Keep trips whose pickup and drop-off both fall in ``year``."""
    return trips.where(in_year("pickup_ts", year) & in_year("dropoff_ts", year))


def kept_condition(year: int = DEFAULT_YEAR) -> Column:
    """The cleaning rule as one predicate: both times present and in the year."""
    return (
        F.col("pickup_ts").isNotNull() & F.col("dropoff_ts").isNotNull()
        & in_year("pickup_ts", year) & in_year("dropoff_ts", year)
    )


def rejection_reason(year: int = DEFAULT_YEAR) -> Column:
    """Why cleaning drops a trip: ``missing_time``, ``outside_year``, or
    NULL when the trip is kept."""
    missing = F.col("pickup_ts").isNull() | F.col("dropoff_ts").isNull()
    outside = ~(in_year("pickup_ts", year) & in_year("dropoff_ts", year))
    return F.when(missing, F.lit("missing_time")).when(outside, F.lit("outside_year"))


def lookup_fits_broadcast(zones: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when the lookup has at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check stays cheap even if
    it is pointed at a large table by mistake.
    """
    return zones.limit(max_rows + 1).count() <= max_rows


def zone_role(zones: DataFrame, side: str) -> DataFrame:
    """The lookup renamed for one trip side: join key, borough and zone."""
    check_side(side)
    return zones.select(
        F.col("location_id").alias(f"_{side}_lookup_id"),
        F.col("borough").alias(f"{side}_borough"),
        F.col("zone").alias(f"{side}_zone"),
    )


def with_zone(trips: DataFrame, zones: DataFrame, side: str, broadcast: bool | None = None) -> DataFrame:
    """Left-join the lookup on the side's location id.

    Unmatched or NULL ids keep the trip with NULL borough and zone; a
    repeated lookup id repeats the trip. ``broadcast=None`` checks the
    lookup's size first.
    """
    role = zone_role(zones, side)
    if broadcast is None:
        broadcast = lookup_fits_broadcast(zones)
    if broadcast:
        role = F.broadcast(role)
    key = f"_{side}_lookup_id"
    joined = trips.join(role, trips[f"{side}_location_id"] == role[key], "left")
    return joined.drop(key)


def with_calendar(trips: DataFrame, side: str) -> DataFrame:
    """Add month, day, weekday, hour and minute of one side."""
    return trips.withColumns(calendar_columns(side))


def with_duration(trips: DataFrame) -> DataFrame:
    """Add ``trip_duration``: drop-off minus pickup in whole seconds."""
    return trips.withColumn("trip_duration", duration_seconds("pickup_ts", "dropoff_ts"))


def enrich(trips: DataFrame, zones: DataFrame, broadcast: bool | None = None) -> DataFrame:
    """Add both zones, both calendars and the duration; other columns stay."""
    if broadcast is None:
        broadcast = lookup_fits_broadcast(zones)
    return (
        trips.transform(with_zone, zones, "pu", broadcast)
        .transform(with_zone, zones, "do", broadcast)
        .withColumns({**calendar_columns("pu"), **calendar_columns("do")})
        .transform(with_duration)
    )


def prepare_trips(trips: DataFrame, zones: DataFrame, year: int = DEFAULT_YEAR,
                  broadcast: bool | None = None) -> DataFrame:
    """The enriched trip table (32 columns) from raw trips and the lookup."""
    return (
        trips.select(*TRIP_COLUMNS)
        .transform(drop_untimed)
        .transform(within_year, year)
        .transform(enrich, zones, broadcast)
        .select(*ENRICHED_COLUMNS)
    )


def rejected_trips(trips: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The raw trips cleaning drops, with the reason, repeats kept.

    Together with the kept trips these are exactly the input, with no trip
    in both.
    """
    reason = rejection_reason(year)
    return (
        trips.select(*TRIP_COLUMNS)
        .where(~F.coalesce(kept_condition(year), F.lit(False)))
        .withColumn("reason", reason)
    )


# DuckDB SQL for the enriched table, over views ``trip_records`` and
# ``taxi_zones``; the reports' reference SQL reads it as ``prepared``.
PREPARED_TRIPS_SQL = """
SELECT
  t.vendor_id, t.pickup_ts, t.dropoff_ts, t.passenger_count, t.trip_distance,
  t.rate_code_id, t.store_and_fwd_flag, t.pu_location_id, t.do_location_id,
  t.payment_type, t.fare_amount, t.extra, t.mta_tax, t.tip_amount,
  t.tolls_amount, t.improvement_surcharge, t.total_amount,
  pz.borough AS pu_borough, pz.zone AS pu_zone,
  dz.borough AS do_borough, dz.zone AS do_zone,
  CAST(month(t.pickup_ts) AS INTEGER) AS pu_month,
  CAST(day(t.pickup_ts) AS INTEGER) AS pu_day,
  dayname(t.pickup_ts) AS pu_weekday,
  CAST(hour(t.pickup_ts) AS INTEGER) AS pu_hour,
  CAST(minute(t.pickup_ts) AS INTEGER) AS pu_minute,
  CAST(month(t.dropoff_ts) AS INTEGER) AS do_month,
  CAST(day(t.dropoff_ts) AS INTEGER) AS do_day,
  dayname(t.dropoff_ts) AS do_weekday,
  CAST(hour(t.dropoff_ts) AS INTEGER) AS do_hour,
  CAST(minute(t.dropoff_ts) AS INTEGER) AS do_minute,
  CAST(date_diff('second', t.pickup_ts, t.dropoff_ts) AS BIGINT) AS trip_duration
FROM trip_records t
LEFT JOIN taxi_zones pz ON t.pu_location_id = pz.location_id
LEFT JOIN taxi_zones dz ON t.do_location_id = dz.location_id
WHERE t.pickup_ts IS NOT NULL AND t.dropoff_ts IS NOT NULL
  AND year(t.pickup_ts) = 2017 AND year(t.dropoff_ts) = 2017
"""


def over_prepared_sql(select_sql: str) -> str:
    """Reference SQL that reads the enriched table as ``prepared``."""
    return f"WITH prepared AS ({PREPARED_TRIPS_SQL})\n{select_sql.strip()}\n"


# Reference SQL of the quarantine of dropped trips.
REJECTED_TRIPS_SQL = """
SELECT *, CASE WHEN pickup_ts IS NULL OR dropoff_ts IS NULL THEN 'missing_time'
               ELSE 'outside_year' END AS reason
FROM trip_records
WHERE NOT (pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
           AND year(pickup_ts) = 2017 AND year(dropoff_ts) = 2017)
"""
