"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagbook.operators.skew import skew_aware_join
from lagbook.sources.workspace import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in the id pairs to its ``root``, the smallest id in its component.

    Roots get no row of their own. The number of iterations is logarithmic in component size. Each
    uses only min aggregations, which combine map-side, and joins that can split a hot key.
    """
    id_cols = pairs.columns
    edges = pairs.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    )
    edges = edges.filter(F.col("node") != F.col("root"))
    while True:
        edges = materialize(edges.distinct(), "links")
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _with_min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    """Add ``lowest``, the minimum id among each edge's ``join_key`` endpoint and its neighbours."""
    min_ids = edges.groupBy("node").agg(F.min("root")).toDF(join_key, "lowest")
    return skew_aware_join(edges, min_ids, join_key, "left").withColumn(
        "lowest", F.least("lowest", join_key)
    )


def _large_star(edges: DataFrame) -> DataFrame:
    return _with_min_neighbour(edges, "root").select(
        "node", F.col("lowest").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return _with_min_neighbour(edges, "node").select(
        node.alias("node"), F.col("lowest").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a smaller id has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").isEmpty()
