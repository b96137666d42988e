"""Periods of steady demand: the dates on which a zone's demand shifted for good."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.functions.calendar import pickup_date
from fareflow.operators.prepare import DEFAULT_YEAR

# A period is at least this many days long.
SHORTEST_PERIOD = 28


def best_periods(y: np.ndarray, shortest: int = SHORTEST_PERIOD) -> list[int]:
    """First days (from 0) of the periods into which a daily series falls.

    The best split has the lowest sum of squared differences from the periods'
    means, plus a charge for every period after the first. The charge grows
    with the series' own noise, measured as the change from week to week, so
    that ordinary ups and downs cause no split. Of equally good splits, the one
    with fewer periods holds, then the one with earlier changes.
    """
    n = len(y)
    sums, squares = (np.concatenate(([0.0], np.cumsum(v, dtype=float))) for v in (y, y * y))
    first, end = np.arange(n + 1)[:, None], np.arange(n + 1)[None]
    length = end - first
    with np.errstate(divide="ignore", invalid="ignore"):
        cost = squares[None] - squares[:, None] - (sums[None] - sums[:, None]) ** 2 / length
    cost = np.where(length >= shortest, np.maximum(cost, 0), np.inf)
    noise = max(float(np.mean((y[7:] - y[:-7]) ** 2.0)) / 2, float(np.mean(y)))
    charge, rounding = 3 * math.log(n) * noise, 1e-9 * (1 + squares[-1])

    # best[k][i]: the lowest cost of days i onwards in k + 1 periods.
    best, total = [cost[:, n]], [cost[0, n]]
    for k in range(1, n // shortest):
        best.append((cost + best[-1]).min(axis=1))
        total.append(best[-1][0] + k * charge)
    k = next(i for i, c in enumerate(total) if c <= min(total) + rounding)
    starts = [0]
    while k:
        rest = cost[starts[-1]] + best[k - 1]
        starts.append(int(np.flatnonzero(rest <= rest.min() + rounding)[0]))
        k -= 1
    return starts


def demand_change_points(t: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """The periods of steady demand of each pickup zone: first and last day and
    mean pickups a day; see :func:`best_periods`.

    Every zone with a trip has periods that cover the whole year; days without
    a pickup count as 0. Trips are counted per zone and day first, so a zone is
    at most 366 rows.
    """
    start = dt.date(year, 1, 1)
    n = (dt.date(year + 1, 1, 1) - start).days

    def split(days: pd.DataFrame) -> pd.DataFrame:
        y = np.zeros(n, np.int64)
        y[days["day"]] = days["trips"]
        starts = best_periods(y)
        ends = [*starts[1:], n]
        return pd.DataFrame({
            "pu_location_id": days["pu_location_id"].iloc[0],
            "from_date": [start + dt.timedelta(days=a) for a in starts],
            "to_date": [start + dt.timedelta(days=b - 1) for b in ends],
            "mean_trips": [float(y[a:b].mean()) for a, b in zip(starts, ends)],
        })

    days = t.where("pu_location_id IS NOT NULL").groupBy(
        "pu_location_id", F.datediff(pickup_date(), F.lit(start)).alias("day")).agg(F.count(F.lit(1)).alias("trips"))
    return days.groupBy("pu_location_id").applyInPandas(
        split, "pu_location_id int, from_date date, to_date date, mean_trips double")
