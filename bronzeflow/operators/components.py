"""Connected components of large graphs, in a number of rounds logarithmic in their longest chain.

Every round rewires the graph with two star steps. The large step links each
larger neighbour of a node to the smallest id near that node; the small step
does so with the smaller neighbours. Both keep components whole and never add
edges, chains shrink by a constant factor a round, and the graph ends as one
star around the smallest id of each component. Rounds are checkpointed, which
keeps the plan short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _nearest(sides: DataFrame) -> DataFrame:
    """``sides`` (node, near) with the smallest id of each node and its neighbours."""
    least = sides.groupBy("node").agg(F.min("near").alias("least"))
    return sides.join(least, "node").withColumn("least", F.least("node", "least"))


def component_labels(edges: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``edges`` (columns ``a`` and ``b``).

    The component is its smallest id. Edges with a NULL end are ignored; an id
    linked only to itself does not appear.
    """
    checkpoint_root(edges.sparkSession)
    current = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return current.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).union(current.select("b", "b").distinct())
        seen = state
        both = current.select(F.col("a").alias("node"), F.col("b").alias("near")).union(current.select("b", "a"))
        large = _nearest(both).where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        small = _nearest(large.distinct())
        current = (
            small.select(F.col("node").alias("a"), F.col("least").alias("b"))
            .union(small.where("near <> least").select("near", "least"))
            .distinct().checkpoint()
        )


def connected_components(ids: DataFrame, links: DataFrame) -> DataFrame:
    """Label every id with the smallest id of its component.

    ``ids`` has one column ``id``; ``links`` has ``id, value`` rows, and ids
    that share a value are connected. Returns ``id, cluster_id, cluster_size``.
    """
    known = links.select("id", "value").where("value IS NOT NULL")
    least = known.groupBy("value").agg(F.min("id").alias("b"))
    found = component_labels(known.join(least, "value").select(F.col("id").alias("a"), "b"))
    labels = ids.select("id").distinct().join(found, "id", "left").select("id", F.coalesce("component", "id").alias("cluster_id")).checkpoint()
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("id", "cluster_id", "cluster_size")
