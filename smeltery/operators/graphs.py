"""Iterative graph algorithms. Each step is materialized to shared storage, so executor loss recomputes only one step."""

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from smeltery.operators.joins import join_dimension
from smeltery.operators.sizing import get_broadcast_threshold
from smeltery.operators.skew import SALT, HotKeys
from smeltery.sources.scratch import materialize, materialize_with_metrics

_STEPS_BY_NODE = 3
_MAX_BROADCAST_LABELS = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of undirected `edges` (a, b) by connected component.

    Returns (node, label) for every node that has an edge to another node. The label is one of the
    component's nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each step merges every node into its lowest-hash neighbour and relabels the edges.
    The graph shrinks by a constant factor per step regardless of its shape, so even long chains converge
    quickly, and completed components drop out. The first steps compare node IDs instead of hashes, which
    contracts a star centred on its smallest node in one step, whereas hashing would only halve it.
    """
    steps = []
    edges, edge_count = _deduplicate_edges(edges)
    while edge_count or not steps:
        representatives, metrics = materialize_with_metrics(
            _select_representatives(edges, len(steps)), "leaders"
        )
        steps.append((representatives, metrics["rows"]))
        relabelled = edges
        for endpoint in ("a", "b"):
            relabelled = _join_labels(
                relabelled,
                representatives.toDF(endpoint, f"{endpoint}_leader"),
                metrics["rows"],
                like=edges,
            )
        edges, edge_count = _deduplicate_edges(
            relabelled.select("a_leader", "b_leader").toDF("a", "b")
        )

    labels, label_count = steps.pop()
    for representatives, node_count in reversed(steps):
        joined = _join_labels(
            representatives,
            labels.toDF("label", "later_label"),
            label_count,
            like=representatives,
        )
        labels = materialize(
            joined.select("node", F.coalesce("later_label", "label").alias("label")),
            "labels",
        )
        label_count = node_count
    return labels


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute PageRank over weighted `edges` (source, target, weight). Returns (node, score).

    Scores start uniform and sum to 1. In each iteration, a node distributes its score across its outgoing
    edges in proportion to their weights; dangling nodes distribute theirs to all nodes. The edges are salted,
    partitioned and persisted once, so only the scores are shuffled between iterations.
    """
    edges = materialize(edges, "edges")
    endpoints = edges.select(F.col("source").alias("node"), "weight").unionByName(
        edges.select(F.col("target").alias("node")), allowMissingColumns=True
    )
    nodes = endpoints.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    nodes, metrics = materialize_with_metrics(
        nodes, "nodes", with_edges=F.count("outgoing")
    )
    node_count = metrics["rows"]
    scores = nodes.withColumn("score", F.lit(1 / max(node_count, 1)))
    if node_count == 0:
        return scores.drop("outgoing")

    hot_keys = HotKeys.of(edges, ["source"])
    salted_edges = (
        hot_keys.spread(edges)
        .repartition("source", SALT)
        .sortWithinPartitions("source", SALT)
    )
    salted_edges.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dangling_mass = 1 - metrics["with_edges"] / node_count
        for _ in range(iterations):
            source_scores = scores.filter("outgoing IS NOT NULL").select(
                F.col("node").alias("source"),
                (F.col("score") / F.col("outgoing")).alias("per_weight"),
            )
            contributions = salted_edges.join(
                hot_keys.replicate(source_scores), ["source", SALT]
            ).select(
                F.col("target").alias("node"),
                (F.col("weight") * F.col("per_weight")).alias("flow"),
            )
            base_score = (1 - damping + damping * dangling_mass) / node_count
            scores, dangling_mass = _store_scores(
                contributions.unionByName(
                    nodes.withColumn("flow", F.lit(0.0)), allowMissingColumns=True
                )
                .groupBy("node")
                .agg(
                    F.max("outgoing").alias("outgoing"),
                    (base_score + damping * F.sum("flow")).alias("score"),
                )
            )
    finally:
        salted_edges.unpersist()
    return scores.drop("outgoing")


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = edges.filter("a <> b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    materialized, metrics = materialize_with_metrics(
        canonical_edges.distinct(), "links"
    )
    return materialized, metrics["rows"]


def _join_labels(
    df: DataFrame, labels: DataFrame, label_count: int, like: DataFrame
) -> DataFrame:
    """Left join `labels` on its first column. For integer nodes, `label_count` gives the exact broadcast size."""
    node_field = labels.schema[0]
    is_small = (
        isinstance(node_field.dataType, IntegralType)
        and label_count <= _MAX_BROADCAST_LABELS
    )
    if is_small and get_broadcast_threshold(df.sparkSession) > 0:
        return df.join(F.broadcast(labels), node_field.name, "left")
    return join_dimension(df, labels, [node_field.name], "left", like)


def _select_representatives(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the node with the smallest sort key among itself and its neighbours."""

    def sort_key(column: str) -> Column:
        return (
            F.col(column) if step < _STEPS_BY_NODE else F.xxhash64(F.lit(step), column)
        )

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(sort_key("a") <= sort_key("b"), F.col("a"))
        .otherwise(F.col("b"))
        .alias("offer"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", sort_key("offer")).alias("label")
    )


def _store_scores(scores: DataFrame) -> tuple[DataFrame, float]:
    """Materialize the scores and, in the same pass, sum those of dangling nodes (nodes without outgoing edges)."""
    dangling_mass = F.sum(
        F.when(F.col("outgoing").isNull(), F.col("score")).otherwise(0.0)
    )
    materialized, metrics = materialize_with_metrics(
        scores, "scores", stranded=dangling_mass
    )
    return materialized, metrics["stranded"]
