"""Iterative graph jobs on DataFrames: connected components and PageRank.

Each iteration is a join plus an aggregation over the edge table; the
driver only reads one number per iteration to decide whether to stop.
Each iteration reads the previous one's table twice, so its plan would
double per iteration; lineage is therefore cut after every iteration by
writing the table to the session's shared folder, and a lost executor
recomputes at most one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.runtime import saved


def link_components(links: DataFrame, src: str, dst: str) -> DataFrame:
    """(node, component) for every node that has a link: the smallest node reachable from it.

    Alternates two steps until nothing changes: every node points its larger
    neighbours to its smallest one, then its smaller neighbours and itself.
    The number of rounds grows with the logarithm of the longest chain, and
    the table never exceeds one row per link.
    """
    edges = (links.select(F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v"))
             .filter("u != v").distinct())
    edges = saved(edges, "links")
    state = _summary(edges)
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter("v > u").join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(lowest).distinct())
        edges = saved(small, "links")
        before, state = state, _summary(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())


def _summary(edges: DataFrame) -> tuple:
    # Two sums of hashes and the count: equal for equal tables, whatever the row order.
    h = lambda seed: F.sum(F.xxhash64(F.lit(seed), "u", "v").cast("decimal(20,0)"))
    return tuple(edges.select(F.count(F.lit(1)), h(1), h(2)).first())


def connected_components(memberships: DataFrame, node: str, group: str, order: str) -> DataFrame:
    """Components of nodes linked through shared groups, labelled by their smallest ``order`` value.

    ``memberships`` holds (node, group, order) rows: a node belongs to a group
    (e.g. a user uses an address) and ``order`` ranks nodes for the label.
    Each group links its members to its smallest one, so no pair of other
    members is ever formed.  Returns ``node, label`` where label is the
    ``(order, node)`` struct of the component's smallest node.
    """
    ranked = memberships.groupBy(node).agg(F.min(order).alias("_o")).select(
        node, F.struct(F.col("_o").alias("o"), F.col(node).alias("n")).alias("_id"))
    members = saved(memberships.select(node, group).distinct().join(ranked, node), "members")
    first = members.groupBy(group).agg(F.min("_id").alias("_first"))
    linked = link_components(members.join(first, group), "_id", "_first")
    return (members.select(node, "_id").distinct().join(linked, F.col("_id") == F.col("node"), "left")
            .select(members[node], F.coalesce("component", "_id").alias("label")))


def pagerank(edges: DataFrame, src: str, dst: str, weight: str, damping: float = 0.85,
             tolerance: float = 1e-9, max_iterations: int = 1000) -> DataFrame:
    """Stationary PageRank of a weighted directed graph; scores sum to 1.

    Each step a node passes ``damping`` of its score to its successors in
    proportion to edge weight; nodes without successors spread theirs evenly
    over all nodes; every node also gets ``(1 - damping) / n``.  Stops when the
    summed absolute change falls below ``tolerance``.
    """
    edges = saved(edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"), F.col(weight).alias("weight")), "transitions")
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    nodes = edges.select(F.col("src").alias("name")).union(edges.select(F.col("dst").alias("name"))).distinct()
    nodes = nodes.join(out_weight.select(F.col("src").alias("name"), "_out"), "name", "left")
    # Steps move numbers in place of names.
    nodes = saved(nodes.select("name", F.monotonically_increasing_id().alias("node"), "_out", F.col("_out").isNotNull().alias("_has_out")), "nodes")
    shares = (edges.join(nodes.select(F.col("name").alias("src"), F.col("node").alias("_from"), "_out"), "src")
              .join(nodes.select(F.col("name").alias("dst"), F.col("node").alias("_to")), "dst")
              .select("_from", "_to", (F.col("weight") / F.col("_out")).alias("_share")))
    # Kept as the steps join them, so that only scores are shuffled.
    shares = shares.repartition(int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_from").cache()
    n = nodes.count()
    scores = nodes.select("node", "_has_out", F.lit(1.0 / n).alias("score")).checkpoint()
    for _ in range(max_iterations):
        dangling = scores.filter(~F.col("_has_out")).select(F.coalesce(F.sum("score"), F.lit(0.0))).first()[0]
        incoming = (shares.join(scores.select(F.col("node").alias("_from"), "score"), "_from")
                    .groupBy(F.col("_to").alias("node")).agg(F.sum(F.col("score") * F.col("_share")).alias("_in")))
        base = (1.0 - damping) / n
        updated = (scores.join(incoming, "node", "left")
                   .select("node", "_has_out",
                           (F.lit(base) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + F.lit(dangling / n)))
                           .alias("new_score"), "score"))
        updated = updated.checkpoint()
        change = updated.select(F.sum(F.abs(F.col("new_score") - F.col("score")))).first()[0]
        scores = updated.select("node", "_has_out", F.col("new_score").alias("score"))
        if change < tolerance:
            break
    else:
        raise RuntimeError(f"PageRank still changes by {change} after {max_iterations} iterations")
    return scores.join(nodes.select("node", "name"), "node").select(F.col("name").alias("product_id"), "score")
