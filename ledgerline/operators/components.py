"""Connected components of a membership graph, by minimum-label propagation.

The graph is given as memberships ``(node, group)``: two nodes are linked
when they share a group.  Pairs inside a group are never materialized (a
group holding a third of all nodes would square into an impossible join);
instead each round sends labels node -> group -> node:

1. every group takes the smallest label among its members (a ``groupBy``
   whose partial aggregation absorbs a hot group map-side);
2. every node takes the smallest label among its groups.

Labels only decrease and converge to the smallest node of each component
after at most (diameter / 2 + 1) rounds.  Each round's labels are
checkpointed to the shared checkpoint folder, so lineage stays one round
long and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import shared_root


def connected_components(nodes: DataFrame, memberships: DataFrame, node: str = "node",
                         group: str = "group") -> DataFrame:
    """``(node, component, component_size)``; the component is its smallest node.

    ``nodes`` holds every node (isolated ones become their own component);
    ``memberships`` holds ``(node, group)`` pairs.  Rounds continue until no
    label changes; each round costs two aggregations and two joins on the
    node and group keys, and one count.
    """
    spark = nodes.sparkSession
    shared_root(spark)
    members = memberships.select(node, group).where(F.col(node).isNotNull() & F.col(group).isNotNull())
    members = members.dropDuplicates().checkpoint()
    labels = nodes.select(node).dropDuplicates().withColumn("label", F.col(node)).checkpoint()
    while True:
        group_min = members.join(labels, node).groupBy(group).agg(F.min("label").alias("group_label"))
        node_min = members.join(group_min, group).groupBy(node).agg(F.min("group_label").alias("offered"))
        step = labels.join(node_min, node, "left").select(
            node,
            F.least(F.col("label"), F.coalesce(F.col("offered"), F.col("label"))).alias("label"),
            F.coalesce(F.col("offered") < F.col("label"), F.lit(False)).alias("moved"),
        ).checkpoint()
        moved = step.where("moved").count()
        labels = step.select(node, "label")
        if moved == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(node, F.col("label").alias("component"), "component_size")


def link_components(links: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(node, component)`` of every node in ``links (a, b)``; a component is named by its smallest node.

    Alternates two steps until every component is a star around its smallest
    node.  The large-star step ties a node's larger neighbours to its
    smallest one, the small-star step ties its smaller neighbours and itself
    to it; both keep connectivity, and the number of rounds grows with the
    logarithm of the longest chain.  ``store`` writes a table and returns it
    as read back.  The smallest neighbours are stored before they are joined,
    so adaptive execution can split a node that has a large share of all links.
    """
    low = F.col("low")
    edges = store(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
                  .distinct())
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(low.alias("node"), F.col("node").alias("low")))
        smallest = store(both.groupBy("node").agg(F.min("low").alias("least")))
        large = store(both.where("low > node").join(smallest, "node")
                      .select(low.alias("node"), F.least("node", "least").alias("low")).distinct())
        smallest = store(large.groupBy("node").agg(F.min("low").alias("least")))
        small = large.join(smallest, "node").where("low <> least").select(low.alias("node"), F.col("least").alias("low"))
        edges = store(small.unionByName(smallest.withColumnRenamed("least", "low")).distinct())
    centres = edges.select(low.alias("node"), low.alias("component")).distinct()
    return edges.select("node", low.alias("component")).unionByName(centres)


def _all_stars(edges: DataFrame) -> bool:
    """Whether each node hangs on one smaller node that hangs on none itself."""
    ends = edges.select("node", F.lit(1).alias("up")).unionByName(edges.select(F.col("low").alias("node"), F.lit(0).alias("up")))
    uses = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.count(F.lit(1)).alias("ends"))
    return uses.where("ups > 1 or (ups = 1 and ends > 1)").isEmpty()
