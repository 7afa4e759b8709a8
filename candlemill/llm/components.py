"""Connected components by alternating star contractions (Kiveris et al., "Connected Components in MapReduce")."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, when

from candlemill.scratch import materialize


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Find the minimum id among each node and its neighbours, and flag nodes not yet a star's leaf or centre."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("least"),
        ((F.min("low") < col("node")) & (count("*") > 1)).alias("unsettled"),
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each `node` to its `component`, the minimum reachable node id. The minimum nodes themselves are omitted.

    `edge_list` has two id columns; edges are undirected and may be duplicated. The number of iterations is
    logarithmic in component size. Neighbours are only aggregated or joined, never collected into a list, so there
    is no limit on node degree.
    """
    oriented = edge_list.select(
        greatest(*edge_list.columns).alias("high"),
        least(*edge_list.columns).alias("low"),
    )
    edges = oriented.filter("high != low")
    while True:
        min_neighbours = materialize(_find_min_neighbours(edges))
        if min_neighbours.filter("unsettled").isEmpty():
            return edges.toDF("node", "component")
        large_star = edges.join(min_neighbours, col("low") == col("node")).select(
            "high", col("least").alias("low")
        )
        large_star = materialize(large_star)
        min_targets = materialize(
            large_star.groupBy("high").agg(F.min("low").alias("least"))
        )
        source_node = when(col("low") == col("least"), col("high")).otherwise(
            col("low")
        )
        edges = materialize(
            large_star.join(min_targets, "high")
            .select(source_node, "least")
            .toDF("high", "low")
            .distinct()
        )
