"""Graph analyses of the zone-to-zone trip network, as iterative DataFrame
jobs.

The trip table is reduced once to a weighted edge list (one row per zone
pair, a partial aggregate before the shuffle); the iterations then run on
that small edge list and the node table, with equi-joins and grouped
aggregates only. Iterates are written to the session's shared checkpoint
folder every round or every few rounds, which cuts the lineage (plans stay
small) and lets a lost executor go on from the last one.

* Connected components: every node has a label, at first itself. In each
  round an edge offers the label of one end to the other end and also to the
  node that the other end's label names; then every node takes the label of
  its label. So whole groups join at once and chains shrink by half: a path of
  10,000 nodes settles in about 15 rounds.
* Shortest paths: known paths are joined end to end, so each round doubles the
  number of edges that a path may have.
* Communities: modularity by local moves. In each round, half of the nodes may
  join the neighbouring community to which they have the most edge weight beyond
  what chance would give; the halves change, so neighbours don't swap places.
* PageRank: power iteration of ``x = (1-d)/N + d P'x`` where ``P'`` is the
  transition matrix without the dangling rows. Redistributing dangling
  mass uniformly only rescales this solution, so the ranks are ``x``
  normalised to sum 1, and no global sum is needed inside the loop.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.session import checkpoint_root, stored

DAMPING = 0.85
PAGERANK_TOLERANCE = 1e-13
PAGERANK_MAX_ROUNDS = 400
CHECKPOINT_EVERY = 8
COMPONENT_MAX_ROUNDS = 200


def trip_edges(t: DataFrame, src: str = "pu_location_id", dst: str = "do_location_id") -> DataFrame:
    """Directed weighted edges ``(src, dst, weight)``: trips from zone to
    zone, for trips with both ids known; self-loops included."""
    return (
        t.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
        .groupBy(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def edge_nodes(edges: DataFrame) -> DataFrame:
    """Every node that is an end of an edge, once: ``id``."""
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def connected_components(edges: DataFrame, max_rounds: int = COMPONENT_MAX_ROUNDS) -> DataFrame:
    """``(id, component)``: the smallest node id of each node's connected
    component, treating edges as undirected."""
    edges = stored(edges, "edges")
    pairs = edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    links = pairs.union(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    links = stored(links, "links")
    labels = stored(edge_nodes(edges).select("id", F.col("id").alias("label")), "labels")
    for _ in range(max_rounds):
        near = labels.select(F.col("id").alias("src"), "label")
        far = labels.select(F.col("id").alias("dst"), F.col("label").alias("named"))
        offers = links.join(near, "src").join(far, "dst").select(F.explode(F.array("dst", "named")).alias("id"), "label")
        hooked = labels.union(offers).groupBy("id").agg(F.min("label").alias("label"))
        parent = hooked.select(F.col("id").alias("pid"), F.col("label").alias("plabel"))
        jumped = stored(
            hooked.join(parent, hooked.label == parent.pid, "left")
            .select("id", F.least("label", F.coalesce("plabel", "label")).alias("label")), "labels")
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "id").where(F.col("label") != F.col("old"))
        labels = jumped
        if changed.isEmpty():
            return labels.select("id", F.col("label").alias("component"))
    raise RuntimeError(f"components did not settle within {max_rounds} rounds")


def pagerank(edges: DataFrame, damping: float = DAMPING, tolerance: float = PAGERANK_TOLERANCE,
             max_rounds: int = PAGERANK_MAX_ROUNDS, checkpoint_every: int = CHECKPOINT_EVERY) -> DataFrame:
    """``(id, rank)``: PageRank of the weighted directed graph, teleport
    probability ``1 - damping`` and dangling mass spread uniformly; the
    ranks sum to 1."""
    checkpoint_root(edges.sparkSession)
    edges = edges.checkpoint()
    nodes = edge_nodes(edges).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(None).cast("double").alias("rank"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    trans = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("_w")).alias("p"))
        .checkpoint()
    )
    base = (1.0 - damping) / n
    x = nodes.select("id", F.lit(1.0 / n).alias("x"))
    rounds = 0
    while rounds < max_rounds:
        prev = x
        for _ in range(checkpoint_every):
            spread = (
                x.join(trans, x.id == trans.src)
                .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("x") * F.col("p")).alias("_in"))
            )
            x = nodes.join(spread, "id", "left").select(
                "id", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("x")
            )
            rounds += 1
        x = x.checkpoint()
        delta = (
            x.join(prev.withColumnRenamed("x", "_prev"), "id")
            .agg(F.sum(F.abs(F.col("x") - F.col("_prev")))).first()[0]
        )
        # The iteration contracts by ``damping`` per round, so the distance
        # to the fixed point is at most delta * d^k / (1 - d^k).
        d_k = damping ** checkpoint_every
        if delta is not None and delta * d_k / (1.0 - d_k) < tolerance:
            break
    else:
        raise RuntimeError(f"PageRank did not settle within {max_rounds} rounds")
    total = x.agg(F.sum("x")).first()[0]
    if not total or not math.isfinite(total):
        raise RuntimeError("PageRank iteration diverged")
    return x.select("id", (F.col("x") / F.lit(total)).alias("rank"))


def shortest_paths(edges: DataFrame, max_rounds: int = 20) -> DataFrame:
    """``(src, dst, cost, path)``: the cheapest way between every two different
    nodes of directed edges ``(src, dst, cost)`` that are connected at all.

    ``path`` lists the nodes on the way, both ends included. Costs must not be
    negative; of equally cheap ways, the one with fewer nodes holds, then the
    first by its nodes. The result has up to nodes squared rows.
    """
    way = F.struct("cost", F.size("path").alias("nodes"), "path")

    def cheapest(ways: DataFrame) -> DataFrame:
        return ways.where("src != dst").groupBy("src", "dst").agg(F.min(way).alias("way")).select("src", "dst", "way.cost", "way.path")

    steps = edges.select("src", "dst", F.col("cost").cast("double").alias("cost"), F.array("src", "dst").alias("path"))
    known = stored(cheapest(steps), "paths")
    for _ in range(max_rounds):
        onward = known.select(F.col("src").alias("middle"), F.col("dst").alias("end"), F.col("cost").alias("rest"), F.col("path").alias("further"))
        longer = known.join(onward, known["dst"] == onward["middle"]).select(
            "src", F.col("end").alias("dst"), (F.col("cost") + F.col("rest")).alias("cost"),
            F.concat("path", F.slice("further", 2, F.size("further"))).alias("path"))
        better = stored(cheapest(known.unionByName(longer)), "paths")
        settled = better.exceptAll(known).isEmpty()
        known = better
        if settled:
            return known
    raise RuntimeError(f"paths did not settle within {max_rounds} rounds")


def communities(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """``(id, community)``: nodes in groups that have more edge weight inside
    than chance would give, directions aside; a group is named by its smallest node.

    At the end no node gains by moving to a neighbouring group. With ``m`` the
    weight of all edges, a node of weight ``k`` is drawn to a group by its edge
    weight to it, less ``k`` times the group's weight over ``2 m``.
    """
    both = edges.select("src", "dst", "weight").union(edges.select("dst", "src", "weight"))
    links = stored(both.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("weight")), "links")
    groups = stored(links.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("k")).withColumn("community", F.col("id")), "groups")
    twice = groups.agg(F.sum("k")).first()[0] or 1.0
    still = 0
    for turn in range(max_rounds):
        totals = groups.groupBy("community").agg(F.sum("k").alias("total"))
        near = groups.select(F.col("id").alias("dst"), "community")
        # A node is compared with its own group as if it had left it.
        pulls = (
            links.where("src != dst").join(near, "dst").groupBy(F.col("src").alias("id"), "community").agg(F.sum("weight").alias("to"))
            .unionByName(groups.select("id", "community", F.lit(0.0).alias("to")))
            .groupBy("id", "community").agg(F.sum("to").alias("to")))
        own = groups.select("id", "k", F.col("community").alias("now"))
        stays = F.col("community") == F.col("now")
        gain = F.col("to") - F.col("k") * (F.col("total") - F.when(stays, F.col("k")).otherwise(0.0)) / twice
        # Staying is worth a trifle, so that rounding moves nobody.
        drawn = pulls.join(totals, "community").join(own, "id").withColumn("gain", gain + F.when(stays, 1e-9 * twice).otherwise(0.0))
        best = drawn.groupBy("id", "k", "now").agg(F.max_by("community", F.struct("gain", -F.col("community"))).alias("best"))
        may_move = F.pmod(F.xxhash64("id", F.lit(turn // 2)), F.lit(2)) == turn % 2
        moved = stored(best.select("id", "k", F.when(may_move, F.col("best")).otherwise(F.col("now")).alias("community"), "now"), "groups")
        still = still + 1 if moved.where("community != now").isEmpty() else 0
        groups = moved.drop("now")
        if still == 2 and turn % 2:  # both halves had their turn
            break
    names = groups.groupBy("community").agg(F.min("id").alias("name"))
    return groups.join(names, "community").select("id", F.col("name").alias("community"))
