"""Connected components with alternating large-star / small-star rounds.

The algorithm of Kiveris et al. ("Connected Components in MapReduce and
Beyond", SoCC 2014) rewrites the edge set until every component is a star
around its smallest node. Each step is a partial ``min`` aggregation per
node plus one join, so a hub with millions of neighbours is reduced on the
map side. The minima are written before they are joined: with a plain shuffle
on both sides of the join, AQE splits a hub's partition over several tasks. Rounds needed grow with
log² of the component size. The edge set is written to the shared folder
every round to keep lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.session import materialize

MAX_ROUNDS = 64


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _undirected(edges)
    low = materialize(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")),
                      "components-least")
    return (both.where(F.col("v") > F.col("u")).join(low, "u")
            .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("a", "b").alias("u"),
                            F.least("a", "b").alias("v"))
    low = materialize(oriented.groupBy("u").agg(F.min("v").alias("m")), "components-least")
    leaves = oriented.join(low, "u").select(F.col("v").alias("a"),
                                            F.col("m").alias("b"))
    centres = low.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return (leaves.unionByName(centres).where(F.col("a") != F.col("b"))
            .distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """True when no edge points at a node that points elsewhere."""
    heads = edges.select(F.col("a").alias("b"))
    return edges.join(heads, "b", "left_semi").isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, component`` with component the smallest node it reaches.

    ``nodes`` has a column ``node``; ``edges`` has ``a`` and ``b`` (both
    nodes). Nodes without edges are their own component.
    """
    # The input edges and every round's output are written, which cuts the lineage.
    current = materialize((edges.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct()), "components-edges")
    for _ in range(MAX_ROUNDS):
        current = materialize(_small_star(_large_star(current)), "components-edges")
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"components did not converge in {MAX_ROUNDS} rounds")
    labelled = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = current.select(F.col("b").alias("node"), F.col("b").alias("component"))
    labels = labelled.unionByName(centres).distinct()
    alone = (nodes.select("node").distinct()
             .join(labels.select("node"), "node", "left_anti")
             .select("node", F.col("node").alias("component")))
    return labels.unionByName(alone)


def with_component_size(components: DataFrame) -> DataFrame:
    """Add ``size``: nodes in the component (counted with a partial aggregate)."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(materialize(sizes, "component-sizes"), "component").select(
        "node", "component", "size")
