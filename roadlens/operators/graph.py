"""Connected components of the street network.

Streets are nodes; a segment whose two ends lie on different streets is an
edge. Components are found by iterative minimum-label propagation with
pointer jumping: every node takes the smallest label among itself and its
neighbours, then the label of its label. Each round is a pair of joins and a
grouped minimum; the labels are checkpointed every round so the lineage stays
short, and the loop ends when no label changes (one count per round).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.ranking import materialize


def _named(c: str):
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def street_graph(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (``street``) and undirected edges (``src``, ``dst``, both directions)."""
    nodes = (
        segments.where(_named("street_1")).select(F.col("street_1").alias("street"))
        .union(segments.where(_named("street_2")).select(F.col("street_2").alias("street")))
        .distinct()
    )
    pairs = segments.where(_named("street_1") & _named("street_2") & (F.col("street_1") != F.col("street_2")))
    edges = (
        pairs.select(F.col("street_1").alias("src"), F.col("street_2").alias("dst"))
        .union(pairs.select(F.col("street_2").alias("src"), F.col("street_1").alias("dst")))
        .distinct()
    )
    return nodes, edges


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``street`` and ``component``: the smallest name (by code point) in its component."""
    edges = materialize(edges)
    labels = materialize(nodes.select("street", F.col("street").alias("component")))
    while True:
        from_neighbours = (
            edges.join(labels.withColumnRenamed("street", "src"), "src")
            .select(F.col("dst").alias("street"), "component")
        )
        proposed = materialize(
            labels.union(from_neighbours)
            .groupBy("street")
            .agg(F.min("component").alias("component"))
        )
        # Pointer jumping: adopt the label of the current label.
        lookup = proposed.select(F.col("street").alias("_via"), F.col("component").alias("_via_component"))
        jumped = proposed.join(lookup, F.col("component") == F.col("_via"), "left").select(
            "street",
            F.least(F.col("component"), F.coalesce(F.col("_via_component"), F.col("component"))).alias("component"),
        )
        updated = materialize(jumped)
        previous = labels.select(F.col("street").alias("_prev_street"), F.col("component").alias("_prev_component"))
        changed = (
            updated.join(previous, F.col("street") == F.col("_prev_street"))
            .where(F.col("component") != F.col("_prev_component"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            return labels
