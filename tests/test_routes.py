"""Fastest routes, communities of zones and mergeable route counts."""

from __future__ import annotations

import datetime as dt
import random
from itertools import permutations, product

import pytest
from pyspark.sql import functions as F

from fareflow.operators import graph
from fareflow.operators.prepare import prepare_trips
from fareflow.plans import routes
from fareflow.sources.tables import load_trips, load_zones


def test_shortest_paths_equal_a_search_through_all_ways(spark):
    pick = random.Random(1)
    cost = {(a, b): pick.randrange(1, 30) for a, b in permutations(range(7), 2) if pick.random() < 0.35}
    edges = spark.createDataFrame([(a, b, c) for (a, b), c in cost.items()], "src int, dst int, cost int")
    ways = {}
    for n in range(2, 8):
        for path in permutations(range(7), n):
            if all(step in cost for step in zip(path, path[1:])):
                way = (sum(cost[s] for s in zip(path, path[1:])), n, list(path))
                ways[path[0], path[-1]] = min(ways.get((path[0], path[-1]), way), way)
    found = {(r["src"], r["dst"]): (r["cost"], len(r["path"]), r["path"]) for r in graph.shortest_paths(edges).collect()}
    assert found == ways
    chain = spark.range(40).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"), F.lit(2).alias("cost"))
    assert graph.shortest_paths(chain).where("src = 0 AND dst = 40").first()["cost"] == 80


def test_fastest_route_goes_through_another_zone(spark):
    # Trips made up for the test: from, to and seconds, each leg five times; the last leg is too rare to count.
    legs = [(1, 2, 100), (2, 3, 100), (1, 3, 500), (3, 3, 1), (3, 1, 50)]
    rows = [(a, b, s + d) for a, b, s in legs for d in (-9, 0, 0, 3, 90_000)] + [(2, 1, 5)] * 4 + [(2, 1, 0)]
    found = routes.fastest_zone_routes(spark.createDataFrame(rows, "pu_location_id int, do_location_id int, trip_duration long"))
    assert sorted(map(tuple, found.collect())) == [
        (1, 2, 100, 100, []), (1, 3, 500, 200, [2]), (2, 1, None, 150, [3]), (2, 3, 100, 100, []), (3, 1, 50, 50, []), (3, 2, None, 150, [1])]


def modularity(edges, group) -> float:
    total = sum(w for *_, w in edges)
    inside = sum(w for a, b, w in edges if group[a] == group[b]) / total
    ends = {}
    for a, b, w in edges:
        for node in (a, b):
            ends[group[node]] = ends.get(group[node], 0) + w
    return inside - sum((k / (2 * total)) ** 2 for k in ends.values())


def test_communities_are_dense_groups_and_no_single_move_improves_them(spark):
    pick = random.Random(4)
    edges = [(a, b, pick.randrange(20, 40) if a % 3 == b % 3 else pick.randrange(0, 4)) for a, b in product(range(1, 19), repeat=2)]
    edges = [e for e in edges if e[2]] + [(90, 90, 5)]
    group = {r["id"]: r["community"] for r in graph.communities(spark.createDataFrame(edges, "src int, dst int, weight long")).collect()}
    assert group == {n: n % 3 or 3 for n in range(1, 19)} | {90: 90}
    best = modularity(edges, group)
    for node in group:
        for other in set(group.values()):
            assert modularity(edges, {**group, node: other}) <= best + 1e-9


def test_communities_of_trips_beat_single_zones(spark, sf0001):
    edges = graph.trip_edges(prepare_trips(load_trips(spark, sf0001), load_zones(spark, sf0001)))
    group = {r["id"]: r["community"] for r in graph.communities(edges).collect()}
    rows = [tuple(r) for r in edges.collect()]
    assert set(group) == {n for a, b, _ in rows for n in (a, b)}
    assert modularity(rows, group) > max(0.0, modularity(rows, {n: n for n in group}))
    assert all(group[c] == c for c in set(group.values()))


def test_route_counts_of_any_period_come_from_daily_sketches(spark, sf0001, workdir):
    trips = prepare_trips(load_trips(spark, sf0001), load_zones(spark, sf0001)).cache()
    routes.write_route_sketches(trips, f"{workdir}/sketches")
    day = dt.date(2017, 1, 1)
    spans = [(day, day), (day, day + dt.timedelta(days=90)), (day, day + dt.timedelta(days=364)), (dt.date(2016, 1, 1), dt.date(2016, 2, 1))]
    found = routes.distinct_routes(spark, f"{workdir}/sketches", spark.createDataFrame(spans, "from_date date, to_date date")).collect()
    assert len(found) == 4
    for r in found:
        inside = trips.where(F.to_date("pickup_ts").between(F.lit(r["from_date"]), F.lit(r["to_date"])))
        exact = inside.where("pu_location_id IS NOT NULL AND do_location_id IS NOT NULL").select("pu_location_id", "do_location_id").distinct().count()
        assert r["distinct_routes"] == pytest.approx(exact, rel=0.03)
    assert routes.weeks_and_months(spark, f"{workdir}/sketches").count() == 53 + 12
    trips.unpersist()
