"""Connected components of a link graph, as iterated DataFrame aggregations.

Edges are rewired until every node hangs on the smallest node of its component.  A round has two steps: each
node links its larger neighbours to its smallest neighbour, then each node links its smaller neighbours to the
smallest of them.  Both keep the components, and paths shrink by about half in a round, so a long chain takes a
few more rounds than a star, not as many as it has links.  The smallest neighbour is a map-side aggregate, so a
hub with many links is reduced in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstat.sources.session import materialize, release


def _link_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    lowest = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
    return both.where("dst > src").join(lowest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them; edges point from larger to smaller."""
    lowest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(lowest, "src").where("dst > low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.unionByName(lowest.withColumnRenamed("low", "dst")).distinct()


def component_links(edges: DataFrame) -> DataFrame:
    """``edges(src, dst)`` -> ``(src, dst)``: each linked node but the smallest of its component, with that smallest node.

    Edges are undirected; loops and repeated edges do no harm.
    """
    links = materialize(edges.where("src <> dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    state = None
    while True:
        summary = links.agg(F.count("src"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if summary == state:
            return links
        state = summary
        rewired = materialize(_link_smaller(_link_larger(links)))
        release(links)
        links = rewired


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)`` and ``edges(src, dst)`` -> ``(node, component, component_size)``.

    ``component`` is the smallest node of the component.  Edges are undirected; nodes without edges are
    components of one.
    """
    links = component_links(edges).select(F.col("src").alias("node"), F.col("dst").alias("component"))
    labels = nodes.select("node").distinct().join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("node", "component", "component_size")
