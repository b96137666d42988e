"""Data-quality accounting of the cleaning rules, anomaly counts of kept
trips, and exact-copy detection.

``trip_quality_report`` reads the raw trips once. Rows are first grouped by
all 17 columns (a partial aggregate collapses adjacent copies before the
shuffle), so the copy count comes out of the same pass as the rule
counts; the lookup match is then evaluated once per distinct row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.calendar import duration_seconds
from fareflow.operators.prepare import (
    DEFAULT_YEAR,
    kept_condition,
    lookup_fits_broadcast,
    over_prepared_sql,
    rejection_reason,
)
from fareflow.schema import TRIP_COLUMNS

# The checks of the quality report, in report order.
QUALITY_CHECKS = [
    "input", "missing_time", "outside_year", "kept", "zero_duration",
    "negative_duration", "unmatched_pickup", "unmatched_dropoff", "repeated",
]


def exact_duplicates(trips: DataFrame) -> DataFrame:
    """Trip records that occur more than once, with their number of copies.

    Copies agree on all 17 columns, NULL equal to NULL. Each group of two
    or more rows gives one row: the values and ``copies``.
    """
    return (
        trips.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def _matched_ids(zones: DataFrame, side: str, broadcast: bool) -> DataFrame:
    ids = zones.select(F.col("location_id").alias(f"_{side}_known")).distinct()
    return F.broadcast(ids) if broadcast else ids


def trip_quality_report(trips: DataFrame, zones: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """How many raw trips each cleaning rule removes and how many kept trips
    carry known defects: one row per check (``check``, ``row_count``)."""
    broadcast = lookup_fits_broadcast(zones)
    rows = trips.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    for side in ("pu", "do"):
        known = _matched_ids(zones, side, broadcast)
        rows = rows.join(known, rows[f"{side}_location_id"] == known[f"_{side}_known"], "left")
    reason = rejection_reason(year)
    kept = F.coalesce(kept_condition(year), F.lit(False))
    duration = duration_seconds("pickup_ts", "dropoff_ts")
    n = F.col("_n")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, n).otherwise(F.lit(0))), F.lit(0)).cast("bigint")

    counts = rows.agg(
        total(F.lit(True)).alias("input"),
        total(reason == "missing_time").alias("missing_time"),
        total(reason == "outside_year").alias("outside_year"),
        total(kept).alias("kept"),
        total(kept & (duration == 0)).alias("zero_duration"),
        total(kept & (duration < 0)).alias("negative_duration"),
        total(kept & F.col("_pu_known").isNull()).alias("unmatched_pickup"),
        total(kept & F.col("_do_known").isNull()).alias("unmatched_dropoff"),
        total(kept & (n > 1)).alias("_kept_rows_in_copies"),
        F.coalesce(F.sum(F.when(kept & (n > 1), F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint").alias("_copy_groups"),
    ).withColumn("repeated", F.col("_kept_rows_in_copies") - F.col("_copy_groups"))
    return counts.unpivot([], QUALITY_CHECKS, "check", "row_count")


# Reference SQL of the quality report.
TRIP_QUALITY_REPORT_SQL = """
WITH t AS (
  SELECT *, pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
            AND year(pickup_ts) = 2017 AND year(dropoff_ts) = 2017 AS kept,
         date_diff('second', pickup_ts, dropoff_ts) AS dur
  FROM trip_records),
k AS (SELECT * FROM t WHERE kept)
SELECT 'input' AS "check", count(*) AS row_count FROM t
UNION ALL SELECT 'missing_time', count(*) FROM t WHERE pickup_ts IS NULL OR dropoff_ts IS NULL
UNION ALL SELECT 'outside_year', count(*) FROM t
  WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND NOT kept
UNION ALL SELECT 'kept', count(*) FROM k
UNION ALL SELECT 'zero_duration', count(*) FROM k WHERE dur = 0
UNION ALL SELECT 'negative_duration', count(*) FROM k WHERE dur < 0
UNION ALL SELECT 'unmatched_pickup', count(*) FROM k
  WHERE pu_location_id IS NULL OR pu_location_id NOT IN (SELECT location_id FROM taxi_zones)
UNION ALL SELECT 'unmatched_dropoff', count(*) FROM k
  WHERE do_location_id IS NULL OR do_location_id NOT IN (SELECT location_id FROM taxi_zones)
UNION ALL SELECT 'repeated', (SELECT count(*) FROM k)
  - (SELECT count(*) FROM (SELECT DISTINCT vendor_id, pickup_ts, dropoff_ts, passenger_count,
       trip_distance, rate_code_id, store_and_fwd_flag, pu_location_id, do_location_id,
       payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount FROM k))
"""

# Reference SQL of the exact-copy groups.
EXACT_DUPLICATE_TRIPS_SQL = """
SELECT vendor_id, pickup_ts, dropoff_ts, passenger_count, trip_distance, rate_code_id,
       store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, count(*) AS copies
FROM trip_records
GROUP BY ALL
HAVING count(*) > 1
"""


# Anomaly checks over kept (prepared) trips, in report order: what each
# check flags, as a predicate on the enriched columns.
ANOMALY_RULES: list[tuple[str, str]] = [
    ("voided_amounts", "total_amount < 0"),
    ("total_not_sum_of_parts",
     "abs(round(100 * (total_amount - (fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge)))) > 1"),
    ("zero_distance", "trip_distance = 0"),
    ("distance_over_100_miles", "trip_distance > 100"),
    ("duration_over_1_day", "trip_duration > 86400"),
    ("zero_passengers", "passenger_count = 0"),
    ("unknown_pickup_zone", "pu_borough = 'Unknown'"),
    ("unknown_dropoff_zone", "do_borough = 'Unknown'"),
]


def trip_anomalies(t: DataFrame) -> DataFrame:
    """How many kept trips carry each known anomaly, and their share of
    all kept trips: one row per check (``check``, ``row_count``, ``pct``).

    One pass: every check is a conditional count in a single aggregate. A
    NULL in a checked column does not count as an anomaly, nor does a total
    one cent off the sum of its parts: parts may have been rounded.
    """
    counts = t.agg(
        F.count(F.lit(1)).alias("_kept"),
        *[F.count(F.when(F.expr(rule), F.lit(1))).alias(name) for name, rule in ANOMALY_RULES],
    )
    names = [name for name, _ in ANOMALY_RULES]
    long = counts.unpivot(["_kept"], names, "check", "row_count")
    return long.select(
        "check", "row_count",
        F.try_divide(F.col("row_count") * F.lit(100.0), F.col("_kept")).alias("pct"),
    )


def _anomaly_sql() -> str:
    parts = [
        f"SELECT '{name}' AS \"check\", count(*) FILTER (WHERE {rule}) AS row_count, "
        f"CAST(count(*) FILTER (WHERE {rule}) AS DOUBLE) * 100.0 / NULLIF(count(*), 0) AS pct FROM prepared"
        for name, rule in ANOMALY_RULES
    ]
    return over_prepared_sql("\nUNION ALL\n".join(parts))


# Reference SQL of the anomaly counts.
TRIP_ANOMALIES_SQL = _anomaly_sql()
