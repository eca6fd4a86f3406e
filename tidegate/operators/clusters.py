"""Cluster records that are transitively linked by shared masked identifiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, posexplode, when

from tidegate.operators.frames import unpivot_non_null
from tidegate.operators.joins import salted_join
from tidegate.session import write_scratch


def cluster_by_identifiers(
    df: DataFrame, node_col: str, identifier_cols: Sequence[str]
) -> DataFrame:
    """Return the cluster ID (the cluster's minimum node) and cluster size for each distinct node.

    Nodes are linked if they share a non-null value in the same identifier column. Linking each to
    the minimum node with that value yields the same components as linking every pair.
    """
    node_values_df = write_scratch(
        unpivot_non_null(df, [node_col], identifier_cols, "identifier").distinct()
    )
    shared_values_df = (
        node_values_df.groupBy("identifier", "value")
        .agg(F.min(node_col).alias("low"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    edges_df = salted_join(
        node_values_df, shared_values_df, ["identifier", "value"]
    ).select(col(node_col).alias("high"), "low")
    components_df = connected_components(edges_df.filter(col("high") > col("low")))

    sizes_df = components_df.groupBy("low").agg((count("*") + 1).alias("size"))
    members_df = salted_join(components_df, sizes_df, ["low"]).unionByName(
        sizes_df.withColumn("high", col("low"))
    )
    return (
        df.select(node_col)
        .distinct()
        .join(members_df.withColumnRenamed("high", node_col), node_col, "left")
        .select(
            node_col,
            coalesce("low", node_col).alias("cluster_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Reduce edges with ``high > low`` to one per non-root node, to its component's minimum node.

    Alternates large-star and small-star steps (Kiveris et al., 2014), which shorten long paths
    geometrically and never increase the edge count. Each iteration is written out to truncate the
    lineage and give the next one accurate size statistics. Both sides of each join are plain table
    scans, so Spark can split the skewed partition of a high-degree node.
    """
    edges_df = write_scratch(edges_df)
    while not _has_converged(edges_df):
        edges_df = write_scratch(_small_star(write_scratch(_large_star(edges_df))))
    return edges_df


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return write_scratch(edges_df.groupBy("high").agg(F.min("low").alias("least")))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("high", "low")
    return edges_df.join(min_neighbours_df, "low", "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        edges_df.join(_min_neighbours(edges_df), "high")
        .select(source_node.alias("high"), col("least").alias("low"))
        .distinct()
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return degrees_df.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
