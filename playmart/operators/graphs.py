"""Graph algorithms implemented as iterative joins and aggregations.

Neighbours are never collected into adjacency lists, so nodes of any degree are supported.
Checkpointing truncates the lineage and limits recomputation after executor loss to a few
iterations.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from playmart.functions.columns import total
from playmart.operators.joins import (
    can_broadcast,
    size_aware_join,
    skew_join,
    with_group_aggregates,
)
from playmart.operators.serial import with_ordered_codes
from playmart.scratch import checkpoint_rows, checkpoint_with_metrics

_ITERATIONS_PER_CHECKPOINT = 4
# Virtual node for the score distributed uniformly over all nodes. Real codes are never negative.
_TELEPORT_NODE = -1
# Upper bound on the row size of any numeric per-node table.
_NODE_BYTES = 48
_ROUNDING_TOLERANCE = 1e-9


class _CodedGraph(NamedTuple):
    """An integer-encoded graph: node mapping (`codes`), node count (`size`) and `edges`."""

    codes: DataFrame
    size: int
    edges: DataFrame

    @property
    def node_bytes(self) -> int:
        """Upper bound on the size of a numeric table with at most one row per node."""
        return (self.size + 1) * _NODE_BYTES

    def join_nodes(self, df: DataFrame, node_df: DataFrame, key: str) -> DataFrame:
        """Join a numeric per-node table, broadcasting it if `node_bytes` is small enough."""
        return size_aware_join(df, node_df, [key], self.node_bytes)

    @contextmanager
    def iterating(self, edges: DataFrame, summed_by: str) -> Iterator["_CodedGraph"]:
        """Yield a copy of the graph with `edges` prepared for repeated aggregation by `summed_by`.

        When node tables are broadcast, partitioning the edges by that endpoint avoids reshuffling
        them. Each node's edges then fit in one task, since it has at most one edge per node.
        """
        edges = checkpoint_rows(edges)
        if can_broadcast(edges.sparkSession, self.node_bytes):
            edges = edges.repartition(
                max(edges.rdd.getNumPartitions(), 1), summed_by
            ).persist()
        try:
            yield self._replace(edges=edges)
        finally:
            edges.unpersist()


def _encode_graph(nodes: DataFrame, edges: DataFrame) -> _CodedGraph:
    codes = with_ordered_codes(nodes, ["node"])
    encoded_edges = remap_edges(
        edges.select("source", "target", "weight"), codes.select("node", "code")
    )
    return _CodedGraph(codes, codes.count(), encoded_edges)


def remap_edges(edges: DataFrame, codes: DataFrame) -> DataFrame:
    """Remap each edge's `source` and `target` using the (node, code) lookup table `codes`."""
    remapped = edges
    for endpoint in ("source", "target"):
        joined = skew_join(remapped, codes.toDF(endpoint, "_code"), [endpoint])
        remapped = joined.drop(endpoint).withColumnRenamed("_code", endpoint)
    return remapped.select(*edges.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map the nodes of undirected (`source`, `target`) edges to their component's smallest node.

    Returns (`node`, `component`) for every node except each component's smallest. Uses the
    alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    which collapses a chain of n nodes in about log n iterations. Runs until convergence.
    """
    high = col("high")
    low = col("low")
    least = col("least")
    current_edges = checkpoint_rows(
        edges.filter("source <> target").select(
            greatest("source", "target").alias("high"),
            F.least("source", "target").alias("low"),
        )
    )
    while True:
        # Large-star step: redirect each edge to the smallest neighbour of its lower endpoint.
        min_neighbours = (
            current_edges.groupBy("high").agg(F.min(low)).toDF("low", "least")
        )
        large_star = skew_join(current_edges, min_neighbours, ["low"], "left").select(
            high, coalesce(least, low).alias("low"), least.isNotNull().alias("moved")
        )
        # Small-star step: connect each node and its lower neighbours to its smallest neighbour.
        small_star = (
            with_group_aggregates(large_star, ["high"], F.min(low).alias("least"))
            .groupBy(
                when(low == least, high).otherwise(low).alias("high"),
                least.alias("low"),
            )
            .agg(bool_or(col("moved") | (low != least)).alias("moved"))
        )
        current_edges, metrics = checkpoint_with_metrics(
            small_star, moves=count_if("moved")
        )
        if not metrics["moves"]:
            return current_edges.select(high.alias("node"), low.alias("component"))


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Return the weighted PageRank `score` of each `node` after a fixed number of iterations.

    `edges` has `source`, `target` and `weight`. Initial scores are uniform. Dangling nodes (those
    without outgoing edges) distribute their score evenly over all nodes, so scores sum to 1.
    """
    graph = _encode_graph(nodes, edges)
    with graph.iterating(
        _transition_probabilities(graph, damping), summed_by="target"
    ) as transition_graph:
        scores, teleport_score = _iterate_scores(transition_graph, iterations)
    scored = graph.codes.join(
        scores.withColumnRenamed("source", "code"), "code", "left"
    )
    score = zeroifnull("score") + teleport_score / max(graph.size, 1)
    return scored.select("node", score.alias("score"))


def _iterate_scores(graph: _CodedGraph, iterations: int) -> tuple[DataFrame, float]:
    """Run power iteration, starting with the entire score on the teleport node.

    Returns the final `score` of each `source`, and the teleport node's score.
    """
    teleport_node = graph.edges.sparkSession.range(
        _TELEPORT_NODE, _TELEPORT_NODE + 1, numPartitions=1
    )
    scores = teleport_node.select("id", lit(1.0)).toDF("source", "score")
    incoming_score = F.sum(col("score") * col("share"))
    for iteration in range(1, iterations + 1):
        next_scores = (
            graph.join_nodes(graph.edges, scores, "source")
            .groupBy("target")
            .agg(incoming_score)
        )
        scores = next_scores.toDF("source", "score")
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
            scores = checkpoint_rows(scores)
    scores, metrics = checkpoint_with_metrics(
        scores, pooled=total("score", where=col("source") == _TELEPORT_NODE)
    )
    return scores, metrics["pooled"]


def _transition_probabilities(graph: _CodedGraph, damping: float) -> DataFrame:
    """Compute the transition probability (`share`) from each `source` to each `target`.

    Probability not assigned to an edge goes to the teleport node. That node represents a uniform
    distribution over all nodes, so its transitions are the average of theirs. Each iteration
    then needs only one join and one sum, with no total to collect in between.
    """
    weighted = with_group_aggregates(
        graph.edges, ["source"], F.sum("weight").alias("outgoing")
    )
    probability = damping * col("weight") / col("outgoing")
    edge_probs = checkpoint_rows(
        weighted.select("source", "target", probability.alias("share"))
    )
    outgoing_probs = edge_probs.select("source", "share").union(
        graph.codes.select("code", lit(0.0))
    )
    to_teleport = outgoing_probs.groupBy(
        "source", lit(_TELEPORT_NODE).alias("target")
    ).agg(1 - F.sum("share"))
    from_nodes = edge_probs.union(to_teleport)
    from_teleport = from_nodes.groupBy("target").agg(
        (F.sum("share") / graph.size).alias("share")
    )
    return from_nodes.unionByName(
        from_teleport.withColumn("source", lit(_TELEPORT_NODE))
    )


def detect_communities(edges: DataFrame, max_iterations: int = 200) -> DataFrame:
    """Detect communities in a weighted graph that lists every edge in both directions.

    Returns (`node`, `degree`, `label`). Uses label propagation with a modularity penalty (Barber
    and Clark, 2009): each node takes the label whose edge weight most exceeds the weight expected
    from its volume, which prevents hubs from merging all nodes into one community. Stops when
    modularity no longer improves, and raises RuntimeError if that exceeds `max_iterations`.
    """
    edges, metrics = checkpoint_with_metrics(edges, weight=F.sum("weight"))
    degrees = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    graph = _encode_graph(degrees, edges)
    # Zero-weight self-loops make each node's current label a candidate.
    edges_with_loops = graph.edges.union(graph.codes.select("code", "code", lit(0)))
    with graph.iterating(edges_with_loops, summed_by="source") as prepared_graph:
        labels = _propagate_labels(
            prepared_graph, metrics["weight"] or 1, max_iterations
        )
    labelled = graph.codes.join(
        labels.select(col("source").alias("code"), "label"), "code"
    )
    return labelled.select("node", "degree", "label")


def _propagate_labels(
    graph: _CodedGraph, total_weight: float, max_iterations: int
) -> DataFrame:
    """Propagate labels from singleton communities and return each `source`'s best `label`."""
    degree = col("degree")
    is_own_label = col("label") == col("own_label")
    other_volume = col("volume") - when(is_own_label, degree).otherwise(0)
    modularity_gain = col("tie") - degree / total_weight * other_volume
    labels = graph.codes.select("code", "degree", "code").toDF(
        "source", "degree", "label"
    )
    modularity = (
        total(col("own_tie") - degree / total_weight * col("own_volume")) / total_weight
    )
    best_labels, best_modularity = labels, -math.inf
    for iteration in range(max_iterations):
        # Skip the penalty at first so nodes join hubs; it would pair up low-degree singletons.
        updated = _best_labels(
            graph, labels, modularity_gain if iteration else col("tie")
        )
        # The metric is the modularity of this iteration's input labels.
        next_labels, metrics = checkpoint_with_metrics(updated, modularity=modularity)
        if metrics["modularity"] <= best_modularity + _ROUNDING_TOLERANCE:
            return best_labels
        best_labels = labels
        best_modularity = metrics["modularity"] if iteration else best_modularity
        labels = next_labels
    raise RuntimeError(f"modularity was still rising after {max_iterations} iterations")


def _best_labels(graph: _CodedGraph, labels: DataFrame, gain: Column) -> DataFrame:
    """Assign each `source` the neighbouring `label` with the highest `gain`."""
    volumes = labels.groupBy("label").agg(F.sum("degree").alias("volume"))
    node_stats = graph.join_nodes(labels, volumes, "label").select(
        "source", "label", "volume", "degree"
    )
    label_weights = (
        graph.join_nodes(
            graph.edges, node_stats.withColumnRenamed("source", "target"), "target"
        )
        .groupBy("source", "label", "volume")
        .agg(F.sum("weight").alias("tie"))
    )
    return (
        graph.join_nodes(
            label_weights,
            node_stats.toDF("source", "own_label", "own_volume", "degree"),
            "source",
        )
        # Singletons only join larger communities; otherwise two could swap labels indefinitely.
        .filter("own_volume > degree OR (volume, label) >= (own_volume, own_label)")
        .groupBy("source", "degree", "own_label", "own_volume")
        .agg(
            max_by("label", struct(gain, "volume", "label")).alias("label"),
            total("tie", where=col("label") == col("own_label")).alias("own_tie"),
        )
    )
