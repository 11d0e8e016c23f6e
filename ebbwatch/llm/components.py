"""Connected components of a distributed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbwatch.llm.documents import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in a (``node``, ``other``) edge list with its connected ``component``.

    A component is identified by its smallest node. Self-loops are ignored.

    Large-star and small-star steps (Kiveris et al., 2014) alternate until each component is a star.
    The number of iterations is roughly logarithmic in the component size. Each step is a partial
    aggregation and a join that Spark can split, so no task has to hold all of a node's neighbours.
    """
    node = F.col("node")
    other = F.col("other")
    min_neighbour = F.col("least")
    edges = edges.filter(node != other).select(node, other)
    while True:
        symmetric_edges = edges.union(edges.select(other, node))
        min_max_aggs = F.min(other).alias("least"), F.max(other).alias("greatest")
        neighbour_bounds = materialise(
            symmetric_edges.groupBy(node).agg(*min_max_aggs), "neighbours"
        )
        if neighbour_bounds.filter(
            (min_neighbour < node) & (min_neighbour != F.col("greatest"))
        ).isEmpty():
            return neighbour_bounds.select(
                node, F.least(node, min_neighbour).alias("component")
            )

        # Large-star: link each node's larger neighbours to the minimum of it and its neighbours.
        large_star = symmetric_edges.filter(other > node).join(neighbour_bounds, "node")
        large_star = large_star.select(
            other.alias("node"), F.least(node, min_neighbour).alias("other")
        )
        directed_edges = materialise(large_star.distinct(), "edges")
        # Small-star: link each node and its smaller neighbours to its smallest neighbour.
        min_by_node = materialise(
            directed_edges.groupBy(node).agg(F.min(other).alias("least")), "lowest"
        )
        new_source = F.when(other == min_neighbour, node).otherwise(other)
        edges = directed_edges.join(min_by_node, "node").select(
            new_source.alias("node"), min_neighbour.alias("other")
        )
