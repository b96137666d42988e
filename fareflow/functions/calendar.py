"""Calendar and time column expressions.

All timestamps are wall-clock ``TIMESTAMP_NTZ`` values, so every field
below is independent of the session time zone: a trip from 01:50 to 03:10
on a daylight-saving night lasts 4,800 seconds everywhere.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareflow.schema import check_side

# Months of each season, on the side's own calendar; winter is December,
# January and February of the same year.
SEASON_MONTHS: dict[str, tuple[int, ...]] = {
    "spring": (3, 4, 5),
    "summer": (6, 7, 8),
    "fall": (9, 10, 11),
    "winter": (12, 1, 2),
}

# Weekend nights: Friday and Saturday, from 20:00 to 04:59 on the same
# calendar day (so Friday 00:30 counts and Sunday 01:00 does not).
NIGHTLIFE_DAYS = ("Friday", "Saturday")
NIGHTLIFE_DAY_HOURS = (5, 19)  # hours outside this range are night


def ntz_literal(value: str | _dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal, parsed without any time zone."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp_ntz")


def year_bounds(year: int) -> tuple[Column, Column]:
    """Half-open ``[start, end)`` bounds of a calendar year.

    A range rather than ``year(ts) = y`` so the filter reaches the Parquet
    scan and can skip row groups by their min/max statistics.
    """
    return ntz_literal(f"{year:04d}-01-01 00:00:00"), ntz_literal(f"{year + 1:04d}-01-01 00:00:00")


def in_year(ts: Column | str, year: int) -> Column:
    """True when the timestamp falls in the calendar year."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    lo, hi = year_bounds(year)
    return (ts >= lo) & (ts < hi)


def weekday_name(ts: Column | str) -> Column:
    """Full English weekday name, such as ``Friday``."""
    return F.date_format(ts, "EEEE")


def calendar_columns(side: str) -> dict[str, Column]:
    """Month, day of month, weekday name, hour and minute of one side."""
    check_side(side)
    ts = F.col("pickup_ts" if side == "pu" else "dropoff_ts")
    return {
        f"{side}_month": F.month(ts),
        f"{side}_day": F.dayofmonth(ts),
        f"{side}_weekday": weekday_name(ts),
        f"{side}_hour": F.hour(ts),
        f"{side}_minute": F.minute(ts),
    }


def seconds_of_day(ts: Column | str) -> Column:
    """Seconds since midnight of a wall-clock timestamp (whole seconds)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def duration_seconds(start: Column | str = "pickup_ts", end: Column | str = "dropoff_ts") -> Column:
    """Whole seconds from ``start`` to ``end``; zero or negative when the
    clock runs backwards.

    Built from calendar fields (days between the dates, then seconds of
    day) rather than ``timestamp_diff``, which resolves wall-clock times
    in the session time zone and shifts times that fall in a
    daylight-saving gap.
    """
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    days = F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    return days * F.lit(86400) + (seconds_of_day(end) - seconds_of_day(start)).cast("long")


def hour_start(day: Column, hour: Column) -> Column:
    """The wall-clock timestamp ``hour``:00:00 of a date, with no time-zone
    resolution (hour arithmetic on timestamps would shift hours that
    fall in a daylight-saving gap)."""
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour, F.lit(0), F.lit(0))


def in_season(side: str, season: str) -> Column:
    """True when the side's month belongs to the season."""
    check_side(side)
    if season not in SEASON_MONTHS:
        raise ValueError(f"unknown season {season!r}; expected one of {sorted(SEASON_MONTHS)}")
    return F.col(f"{side}_month").isin(*SEASON_MONTHS[season])


def is_nightlife(side: str) -> Column:
    """True on Friday and Saturday nights (hour 20 to 23 or 0 to 4) on the
    side's own clock."""
    check_side(side)
    lo, hi = NIGHTLIFE_DAY_HOURS
    return (~F.col(f"{side}_hour").between(lo, hi)) & F.col(f"{side}_weekday").isin(*NIGHTLIFE_DAYS)


def pickup_date(ts: Column | str = "pickup_ts") -> Column:
    """Calendar date of a wall-clock timestamp."""
    return F.to_date(ts)
