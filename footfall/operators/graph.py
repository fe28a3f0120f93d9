"""Iterative graph algorithms on edge-list DataFrames."""

import math
from itertools import count

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from footfall.functions.measures import safe_divide
from footfall.operators.joins import join_summary, with_group_total
from footfall.session import snapshot

# Number of matrix-vector multiplications per query before the lineage is truncated.
STEPS_PER_QUERY = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``source``, ``target``) with its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration maps every node
    to the node with the smallest hash among itself and its neighbours, and the edges between the
    merged nodes form the next graph. The graph shrinks by a constant factor regardless of topology,
    so a chain of n nodes takes about log n iterations, and O(edges) rows are processed in total.
    The first iteration compares raw ids, so a star centred on its smallest node needs only one.
    """
    source, target = col("source"), col("target")
    reversed_edge = struct(target.alias("source"), source.alias("target"))
    both_directions = inline(array(struct(source, target), reversed_edge))
    graph = snapshot(edges.filter(source != target).select(both_directions).distinct())
    mappings = []
    for step in count():
        if graph.isEmpty():
            break
        ranks = [
            struct(
                xxhash64(endpoint, lit(step)) if step else lit(0), endpoint.alias("id")
            )
            for endpoint in (source, target)
        ]
        mapping = snapshot(
            graph.groupBy(source.alias("node")).agg(
                F.min(least(*ranks))["id"].alias("component")
            )
        )
        mappings.append(mapping)
        graph = snapshot(
            graph.join(mapping.toDF("source", "merged_source"), "source")
            .join(mapping.toDF("target", "merged_target"), "target")
            .select(
                col("merged_source").alias("source"),
                col("merged_target").alias("target"),
            )
            .filter(source != target)
            .distinct()
        )

    labels = graph.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def _group_by_target(edges: DataFrame, values: DataFrame) -> GroupedData:
    """Join each edge to its source node's value and group by target node.

    Without the hint, Spark would broadcast the values, collecting them on the driver in every step.
    """
    sources = values.withColumnRenamed("node", "source").hint("shuffle_hash")
    return join_summary(edges, sources, ["source"]).groupBy(col("target").alias("node"))


def _weighted_sum(constant: float) -> Column:
    return (F.sum(col("weight") * col("value")) + constant).alias("value")


def propagate(
    edges: DataFrame, values: DataFrame, steps: int, constant: float = 0.0
) -> DataFrame:
    """Propagate each ``node``'s ``value`` along the edges for ``steps`` iterations.

    Each iteration sets a target's value to ``constant`` plus the sum of its sources' values,
    weighted by the edge ``weight``. Nodes that receive no value are omitted.
    """
    for step in range(steps):
        if step and step % STEPS_PER_QUERY == 0:
            values = snapshot(values)
        values = _group_by_target(edges, values).agg(_weighted_sum(constant))
    return values


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each ``node``'s PageRank ``score`` to within the relative ``tolerance``.

    Edges have a ``source``, ``target`` and ``weight``, and must not be self-loops. Rank mass lost
    to damping or dangling nodes is redistributed uniformly across all nodes.
    """
    # Zero-weight self-loops keep nodes with no incoming edges in the result.
    loops = nodes.select(
        col("node").alias("source"), col("node").alias("target"), lit(0)
    )
    edges_with_loops = edges.select("source", "target", "weight").union(loops)
    edges = snapshot(
        with_group_total(edges_with_loops, ["source"], "weight", "total")
        .withColumn("weight", damping * safe_divide("weight", "total"))
        .select("source", "target", "weight", (col("total") > 0).alias("leads_on"))
    )
    is_loop = col("source") == col("target")
    num_nodes, propagated_mass = edges.agg(count_if(is_loop), F.sum("weight")).first()
    if num_nodes == 0:
        return nodes.select("node", lit(0.0).alias("score"))

    # If the largest relative change in a step is d, every score is within d * error_factor of its
    # limit: error_factor bounds the sum over all later steps. Normalizing can double the error.
    error_factor = math.log(num_nodes / (1 - damping)) / -math.log(damping) + 1 / (
        1 - damping
    )
    scores = nodes.select("node", lit(1.0).alias("value"))
    total_mass = float(num_nodes)
    while True:
        # Any teleport term gives the same ranking. Conserving the total mass converges fastest.
        teleport = (total_mass - propagated_mass) / num_nodes
        previous_scores = propagate(edges, scores, STEPS_PER_QUERY - 1, teleport)
        new_scores = snapshot(
            _group_by_target(edges, previous_scores).agg(
                _weighted_sum(teleport),
                F.sum(when(is_loop, col("value"))).alias("before"),
                bool_or(is_loop & col("leads_on")).alias("leads_on"),
            )
        )
        total_mass, propagated_mass, max_change = new_scores.agg(
            F.sum("value"),
            F.sum(when(col("leads_on"), damping * col("value")).otherwise(0)),
            F.max(F.abs(col("value") / col("before") - 1)),
        ).first()
        if 2 * max_change * error_factor <= tolerance:
            return new_scores.select("node", (col("value") / total_mass).alias("score"))
        scores = new_scores.select("node", "value")
