"""Iterative graph algorithms implemented as joins and aggregations.

Adjacency lists are never collected, so a high-degree node costs no more per edge than any other.
Each iteration is checkpointed to shared storage, so losing an executor recomputes at most part of
one iteration. Each checkpoint is deleted as soon as the next is written.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, expr, lit, struct

from tunehouse.operators.joins import skew_join
from tunehouse.operators.numbering import number_stored_rows
from tunehouse.session import compute_task_count
from tunehouse.storage.scratch import Workspace

_EDGES_PER_TASK = 2_000_000


def pagerank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    part_size: int = 100_000,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``. Scores start uniform and sum to 1.

    ``edges`` has ``source``, ``target`` and a positive ``weight``; a row with a null target only
    declares its source as a node. Dangling nodes distribute their score evenly over all nodes.

    Nodes get numeric IDs and edges are partitioned once, with a high-degree node's edges split into
    parts of about ``part_size``. After that, only IDs and scores are shuffled.
    """
    with Workspace(edges.sparkSession) as workspace:
        return workspace.keep(
            _pagerank(workspace, workspace.store(edges), iterations, damping, part_size)
        )


def _pagerank(
    workspace: Workspace,
    edges: DataFrame,
    iterations: int,
    damping: float,
    part_size: int,
) -> DataFrame:
    nodes, metrics = workspace.store_measured(
        edges.selectExpr(
            "stack(2, source, IF(target IS NULL, NULL, weight), target, NULL) AS (source, weight)"
        )
        .filter("source IS NOT NULL")
        .groupBy("source")
        .agg(F.sum("weight").alias("outgoing"), count("weight").alias("edges"))
        .withColumn("parts", expr(f"edges div {part_size} + 1")),
        nodes=count("*"),
        links=expr("coalesce(sum(edges + 1), 0)"),
    )
    nodes = number_stored_rows(nodes, "number")
    node_count = max(metrics["nodes"], 1)
    num_partitions = compute_task_count(
        edges.sparkSession, metrics["links"], _EDGES_PER_TASK
    )
    links = (
        _build_transition_edges(edges, nodes)
        .repartition(num_partitions, "source", "part")
        .sortWithinPartitions("source", "part")
        .persist()
    )

    scores = nodes.select(
        col("number").alias("source"), "parts", lit(1 / node_count).alias("score")
    )
    contributions = None
    try:
        for _ in range(iterations):
            previous_contributions = contributions
            replicated_scores = scores.selectExpr(
                "source", "explode(sequence(0L, parts - 1)) AS part", "score"
            )
            contributions, metrics = workspace.store_measured(
                links.join(replicated_scores, ["source", "part"])
                .groupBy(col("target").alias("source"))
                .agg(
                    expr("sum(score * share) AS received"),
                    F.max("target_parts").alias("parts"),
                ),
                along_edges=expr("coalesce(sum(received), 0D)"),
            )
            workspace.release(previous_contributions)
            base_score = (1 - damping * metrics["along_edges"]) / node_count
            scores = contributions.withColumn(
                "score", base_score + damping * col("received")
            )
    finally:
        links.unpersist()
    return nodes.join(
        scores.selectExpr("source AS number", "score"), "number"
    ).selectExpr("source AS node", "score")


def propagate_labels(edges: DataFrame, iterations: int) -> DataFrame:
    """Assign each ``node`` a ``label`` by synchronous label propagation over undirected ``source``-``target`` edges.

    Each node starts with its own ID as its label, then adopts the most frequent label among itself and
    its neighbours, breaking ties by the smallest label. Stops early once no label changes.
    """
    symmetric_edges_sql = "stack(4, source, target, target, source, source, source, target, target) AS (node, voter)"
    with Workspace(edges.sparkSession) as workspace:
        links = workspace.store(edges.selectExpr(symmetric_edges_sql).distinct())
        labels = links.filter("node = voter").selectExpr("node", "node AS label")
        for _ in range(iterations):
            votes = (
                skew_join(links, labels.selectExpr("node AS voter", "label"), "voter")
                .groupBy("node", "label")
                .agg(count("*").alias("votes"), expr("bool_or(node = voter) AS is_own"))
            )
            top_labels = votes.groupBy("node").agg(
                F.min(struct(-col("votes"), "label", "is_own")).alias("winner")
            )
            new_labels, metrics = workspace.store_measured(
                top_labels.select("node", "winner.label", "winner.is_own"),
                changed=expr("count_if(NOT is_own)"),
            )
            workspace.release(labels)
            labels = new_labels
            if not metrics["changed"]:
                break
        return workspace.keep(labels.select("node", "label"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, identified by the component's smallest node.

    Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). The number of steps is logarithmic in path
    length, and the edge count never exceeds that of the input.
    """
    links = edges.selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    with Workspace(edges.sparkSession) as workspace:
        links, unchanged_steps = workspace.store(links.filter("high <> low")), 0
        for step in cycle((_small_star, _large_star)):
            new_links = step(
                links, links.groupBy("high").agg(F.min("low").alias("lowest"))
            )
            new_links = new_links.groupBy("high", "low").agg(
                bool_or("moved").alias("moved")
            )
            new_links, metrics = workspace.store_measured(
                new_links, moved=count_if("moved")
            )
            workspace.release(links)
            links, unchanged_steps = new_links, (
                0 if metrics["moved"] else unchanged_steps + 1
            )
            if unchanged_steps == 2:
                return workspace.keep(
                    links.selectExpr(
                        "stack(2, high, low) AS node", "low AS component"
                    ).distinct()
                )


def _build_transition_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return edges between numeric node IDs, each with a salt (``part``) and transition probability (``share``).

    Every node also gets a zero-weight self-loop, which keeps the node and its part count
    in the result even if it has no incoming edges.
    """
    edges_with_target_id = skew_join(
        edges, nodes.selectExpr("source AS target", "number AS target_number"), "target"
    )
    transitions = skew_join(edges_with_target_id, nodes, "source").selectExpr(
        "number AS source",
        "pmod(xxhash64(target_number), parts) AS part",
        "target_number AS target",
        "weight / outgoing AS share",
    )
    self_loops = nodes.selectExpr(
        "number AS source",
        "0L AS part",
        "number AS target",
        "0D AS share",
        "parts AS target_parts",
    )
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _small_star(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Link each node's smaller neighbours to the smallest of them."""
    return skew_join(links, lowest, "high").selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low", "low <> lowest AS moved"
    )


def _large_star(links: DataFrame, lowest: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour, if that is smaller than the node itself."""
    return skew_join(
        links, lowest.withColumnRenamed("high", "low"), "low", "left"
    ).selectExpr("high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved")
