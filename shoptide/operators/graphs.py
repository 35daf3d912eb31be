"""Iterative graph algorithms implemented with joins and aggregations.

Every iteration is materialized to shared storage, which truncates lineage and limits the cost of a
lost executor to one iteration. Intermediate results are deleted once they are no longer needed.
Neighbours are never collected into adjacency lists, and joins on high-degree nodes are salted.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, xxhash64

from shoptide.frames import union_by_name
from shoptide.operators.skew import Salting, salted_join
from shoptide.workspace import discard, materialize_with_cleanup, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected `src`-`dst` graph with its `component` representative.

    Uses randomized contraction, following Bögeholz, Brand and Todor (2020). Each node selects
    the lowest-hash node among itself and its neighbours as its parent, is relabelled with that
    node's parent, and edges within a label are dropped. The graph shrinks by a constant factor per
    iteration, so even a long path needs only a logarithmic number of iterations.
    """
    return materialize_with_cleanup(edges.sparkSession, lambda: _contract_graph(edges))


def _contract_graph(edges: DataFrame) -> DataFrame:
    label_mappings = []
    edges = materialize(edges.select("src", "dst").distinct())
    while not label_mappings or not edges.isEmpty():
        parents = materialize(_min_priority_neighbour(edges))
        label_mappings.append(materialize(_compose_labels(parents, parents)))
        contracted = materialize(_relabel_edges(edges, label_mappings[-1]))
        discard(parents)
        discard(edges)
        edges = contracted
    return reduce(
        lambda acc, labels: _compose_labels(labels, acc), reversed(label_mappings)
    )


def _compose_labels(labels: DataFrame, next_labels: DataFrame) -> DataFrame:
    """Map each node's label through `next_labels`, leaving unmatched labels unchanged."""
    lookup = next_labels.selectExpr("node AS component", "component AS final")
    return salted_join(labels, lookup, ["component"], "left").selectExpr(
        "node", "coalesce(final, component) AS component"
    )


def _min_priority_neighbour(edges: DataFrame) -> DataFrame:
    def hash_priority(column: str) -> Column:
        return struct(xxhash64(column).alias("draw"), col(column).alias("name"))

    return (
        edges.selectExpr("stack(2, src, dst, dst, src) AS (node, neighbour)")
        .groupBy("node")
        .agg(
            least(F.min(hash_priority("neighbour")), hash_priority("node"))[
                "name"
            ].alias("component")
        )
    )


def _relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    src_labelled = salted_join(
        edges, labels.selectExpr("node AS src", "component AS one"), ["src"]
    )
    return (
        Salting.of(edges, ["dst"])
        .applied_to(src_labelled)
        .join(labels.selectExpr("node AS dst", "component AS other"))
        .where("one != other")
        .selectExpr("least(one, other) AS src", "greatest(one, other) AS dst")
        .distinct()
    )


def nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search, treating nodes that share a `hub` as adjacent.

    Returns each reachable `node` with its distance in `hops` and the smallest `source` at that
    distance. The search traverses the bipartite node-hub graph, so it never enumerates the pairs
    of a hub's members.
    """
    return materialize_with_cleanup(
        memberships.sparkSession, lambda: _breadth_first_search(memberships, sources)
    )


def _breadth_first_search(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    memberships = materialize(memberships.select("node", "hub").distinct())
    min_source = F.min("source").alias("source")
    frontiers = [materialize(sources.selectExpr("node", "node AS source").distinct())]
    with (
        Salting.of(memberships, ["node"]).pinned() as node_salting,
        Salting.of(memberships, ["hub"]).pinned() as hub_salting,
    ):
        while not frontiers[-1].isEmpty():
            hubs = node_salting.join(frontiers[-1]).groupBy("hub").agg(min_source)
            neighbours = hub_salting.join(hubs).groupBy("node").agg(min_source)
            # The graph is undirected, so any visited neighbour is in the last two frontiers.
            visited = union_by_name(frontiers[-2:])
            frontiers.append(materialize(neighbours.join(visited, "node", "left_anti")))
    return union_by_name(
        df.withColumn("hops", lit(hops)) for hops, df in enumerate(frontiers)
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Compute the PageRank `score` of each `node` to within the relative `tolerance`.

    With probability `damping`, the random walk follows an edge from `src` to `dst`, weighted by
    `share`. Otherwise, and always from a dangling node, it teleports to a uniformly random node.

    Self-loops would slow convergence the most, so the iteration solves for arrivals at each node
    without them. Arrivals are then weighted by the expected holding time (`stay`).
    """
    self_loops = edges.where("src = dst").selectExpr("src AS node", "share AS loop")
    holding_times = materialize(
        nodes.join(self_loops, "node", "left").selectExpr(
            "node", f"1 / (1 - {damping}D * coalesce(loop, 0)) AS stay"
        )
    )
    transitions = edges.where("src != dst").join(
        holding_times.withColumnRenamed("node", "src"), "src"
    )
    transitions = materialize(
        transitions.selectExpr("src", "dst", f"{damping}D * share * stay AS chance")
    )
    arrivals = _run_power_iteration(
        holding_times.select("node"), transitions, damping, tolerance / 3
    )
    scores = arrivals.join(holding_times, "node").selectExpr(
        "node", "arrivals * stay AS score"
    )
    return scores.withColumn(
        "score", col("score") / scores.agg(F.sum("score")).first()[0]
    )


def _run_power_iteration(
    nodes: DataFrame, transitions: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Run power iteration until every node's value is within the relative `tolerance`.

    Stops once no node's inflow changes by more than `tolerance` times the per-node teleport mass,
    or after the number of iterations at which damping alone guarantees convergence.
    """
    num_nodes = max(nodes.count(), 1)
    max_iterations = math.ceil(
        math.log(tolerance * (1 - damping) / (2 * num_nodes), damping)
    )
    state = nodes.withColumn("inflow", lit(0.0))
    teleport_mass = 1 / num_nodes
    with Salting.of(transitions, ["src"]).pinned() as src_salting:
        for iteration in range(max_iterations):
            src_mass = state.selectExpr(
                "node AS src", f"inflow + {teleport_mass!r}D AS mass"
            )
            contributions = src_salting.join(src_mass).selectExpr(
                "dst", "mass * chance", "0D"
            )
            previous_state, state = state, materialize(
                state.selectExpr("node", "0D AS inflow", "inflow AS last_inflow")
                .union(contributions)
                .groupBy("node")
                .agg(
                    F.sum("inflow").alias("inflow"),
                    F.sum("last_inflow").alias("last_inflow"),
                )
            )
            if iteration:
                discard(previous_state)
            total_inflow, max_delta = state.selectExpr(
                "coalesce(sum(inflow), 0)",
                "coalesce(max(abs(inflow - last_inflow)), 0)",
            ).first()
            if max_delta <= tolerance * teleport_mass:
                break
            teleport_mass = (1 - total_inflow) / num_nodes
    return state.select("node", (col("inflow") + teleport_mass).alias("arrivals"))
