"""Periods of steady demand against a search through all splits, and by hand."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from fareflow.plans.demand import best_periods, demand_change_points


def all_splits(n: int, shortest: int, start: int = 0):
    yield [start]
    for change in range(start + shortest, n - shortest + 1):
        for rest in all_splits(n, shortest, change):
            yield [start, *rest]


@pytest.mark.parametrize("seed", range(6))
def test_best_periods_equal_a_search_through_all_splits(seed):
    pick = np.random.default_rng(seed)
    y = np.concatenate([pick.poisson(level, 10) for level in pick.choice([2, 9, 30], 4)])
    noise = max(np.mean((y[7:] - y[:-7]) ** 2) / 2, np.mean(y))

    def cost(starts):
        spread = sum(((y[a:b] - y[a:b].mean()) ** 2).sum() for a, b in zip(starts, [*starts[1:], len(y)]))
        return round(spread + 3 * math.log(len(y)) * noise * (len(starts) - 1), 6)

    assert best_periods(y, 6) == min(all_splits(len(y), 6), key=lambda s: (cost(s), len(s), s))


def test_periods_cover_the_year(spark):
    start, level = dt.datetime(2017, 1, 1), {0: 3, 100: 40, 300: 12}
    rows, n = [], 0
    for day in range(365):
        n = level.get(day, n)
        rows += [(7, start + dt.timedelta(days=day, minutes=i)) for i in range(n)]
    rows += [(8, start), (None, start)]
    found = demand_change_points(spark.createDataFrame(rows, "pu_location_id int, pickup_ts timestamp_ntz")).collect()
    days = [(start + dt.timedelta(days=d)).date() for d in (0, 99, 100, 299, 300, 364)]
    assert sorted(tuple(r) for r in found) == [
        (7, days[0], days[1], 3.0), (7, days[2], days[3], 40.0), (7, days[4], days[5], 12.0), (8, days[0], days[5], 1 / 365)]
