"""Connected components and ranks of graphs, in rounds over all edges.

The loops run on the driver over rounds only. Every round is made of joins and
aggregates over all edges, and its result is checkpointed to the shared
checkpoint folder, so lineage stays one round deep and a lost executor
recomputes one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.session import checkpoint_root

SAFETY_ROUNDS = 100_000


def _linked_to_least(edges: DataFrame, upwards: bool) -> DataFrame:
    """Link each node's neighbours to the least of them and the node.

    Edges lead from the greater node to the smaller. ``upwards`` moves the
    greater neighbours, else the smaller ones and the node itself move.
    """
    near = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) if upwards else edges
    least = near.groupBy("src").agg(F.min("dst").alias("_least")).select(F.col("src").alias("_node"), F.least("src", "_least").alias("_least"))
    moved = near.where(F.col("dst") > F.col("src")) if upwards else near
    links = moved.join(least, F.col("src") == F.col("_node")).select(F.col("dst").alias("src"), F.col("_least").alias("dst"))
    return (links if upwards else links.unionByName(least.toDF("src", "dst"))).where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Label every node with the smallest label in its component.

    Neighbours are linked to their least node, the greater ones and the smaller
    ones in turn, until every node is linked to the least of its component. Long
    chains fold up, so rounds grow with the logarithm of the nodes.

    Args:
        edges: ``src, dst`` node ids; direction is ignored.
        labels: ``node, label`` for every node; NULL labels take their
            component's smallest non-NULL label.

    Returns:
        ``node, label``.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    for _ in range(SAFETY_ROUNDS):
        after = _linked_to_least(_linked_to_least(links, upwards=True), upwards=False).checkpoint()
        same = after.count() == links.count() and after.join(links, ["src", "dst"], "left_anti").isEmpty()
        links = after
        if same:
            break
    else:
        raise RuntimeError("components did not converge")
    members = labels.join(links, F.col("node") == F.col("src"), "left").select("node", "label", F.coalesce("dst", "node").alias("_least"))
    least = members.groupBy("_least").agg(F.min("label").alias("label"))
    return members.select("node", "_least").join(least, "_least").select("node", "label")


def weighted_ranks(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, precision: float = 1e-10) -> DataFrame:
    """Rank the nodes of a directed graph by the ranks of the nodes that point to them.

    Each round, a node passes the damped part of its score along its edges, by
    their weight; whatever isn't passed on is spread evenly, so the scores
    always add up to 1. Rounds end when the scores received change by less than
    ``precision`` in total. Only two sums a round reach the driver.

    Args:
        nodes: ``node``, each once, all ends of edges among them.
        edges: ``src, dst, weight``, each pair once, with positive weights.

    Returns:
        ``node, score``.
    """
    checkpoint_root(nodes.sparkSession)
    sums = edges.groupBy("src").agg(F.sum("weight").alias("_all"))
    passed = edges.join(sums, "src").select("src", "dst", (damping * F.col("weight") / F.col("_all")).alias("share")).checkpoint()
    none = F.lit(0.0)
    current = nodes.select("node", none.alias("received"), none.alias("before")).checkpoint()
    count, total = current.count(), 0.0
    for _ in range(SAFETY_ROUNDS):
        even = F.lit((1 - total) / max(count, 1))
        sent = passed.join(current, F.col("src") == F.col("node")).select(
            F.col("dst").alias("node"), (F.col("share") * (F.col("received") + even)).alias("received"), none.alias("before"))
        kept = current.select("node", none.alias("received"), F.col("received").alias("before"))
        current = sent.unionByName(kept).groupBy("node").agg(F.sum("received").alias("received"), F.sum("before").alias("before")).checkpoint()
        total, moved = current.agg(F.coalesce(F.sum("received"), none), F.coalesce(F.sum(F.abs(F.col("received") - F.col("before"))), none)).first()
        if moved < precision:
            return current.select("node", (F.col("received") + F.lit((1 - total) / max(count, 1))).alias("score"))
    raise RuntimeError("ranks did not converge")
