"""Column names and types of the trip input, the zone lookup and the
enriched trip table.

Trip files bind their 17 columns by position, whatever their header says,
so the order below is part of the input format.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 trip columns, in file order.
TRIP_FIELDS: list[tuple[str, T.DataType]] = [
    ("vendor_id", T.IntegerType()),
    ("pickup_ts", T.TimestampNTZType()),
    ("dropoff_ts", T.TimestampNTZType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("rate_code_id", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("pu_location_id", T.IntegerType()),
    ("do_location_id", T.IntegerType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
]
TRIP_COLUMNS: list[str] = [name for name, _ in TRIP_FIELDS]
TRIP_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRIP_FIELDS])

AMOUNT_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "improvement_surcharge", "total_amount",
]

# The zone lookup, in file order.
ZONE_FIELDS: list[tuple[str, T.DataType]] = [
    ("location_id", T.IntegerType()),
    ("borough", T.StringType()),
    ("zone", T.StringType()),
    ("service_zone", T.StringType()),
]
ZONE_COLUMNS: list[str] = [name for name, _ in ZONE_FIELDS]
ZONE_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ZONE_FIELDS])

# Calendar fields derived for each side of a trip ("pu" and "do").
CALENDAR_FIELDS: list[tuple[str, T.DataType]] = [
    ("month", T.IntegerType()),
    ("day", T.IntegerType()),
    ("weekday", T.StringType()),
    ("hour", T.IntegerType()),
    ("minute", T.IntegerType()),
]

# The enriched table every report reads: trips, both zone roles, both
# calendars and the duration in seconds.
ENRICHED_FIELDS: list[tuple[str, T.DataType]] = (
    TRIP_FIELDS
    + [
        ("pu_borough", T.StringType()),
        ("pu_zone", T.StringType()),
        ("do_borough", T.StringType()),
        ("do_zone", T.StringType()),
    ]
    + [(f"pu_{n}", t) for n, t in CALENDAR_FIELDS]
    + [(f"do_{n}", t) for n, t in CALENDAR_FIELDS]
    + [("trip_duration", T.LongType())]
)
ENRICHED_COLUMNS: list[str] = [name for name, _ in ENRICHED_FIELDS]
ENRICHED_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ENRICHED_FIELDS])

SIDES = ("pu", "do")


def check_side(side: str) -> str:
    """Validate a trip side: ``"pu"`` for pickup or ``"do"`` for drop-off."""
    if side not in SIDES:
        raise ValueError(f"side must be 'pu' or 'do', not {side!r}")
    return side
