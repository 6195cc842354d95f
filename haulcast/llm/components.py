"""Connected components for graphs of any size, using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from haulcast.session import staged


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges_df`` has two columns of any orderable type. In each iteration, every node selects its
    smallest neighbour as its parent. The edge to the parent is redirected to the grandparent, and
    every other edge to the parents of its endpoints (Liu and Tarjan, 2019). Path lengths halve and
    the edge count never grows. Edges of high-degree nodes are partially aggregated before the
    shuffle and split by skew join handling after it.
    """
    src, dst = edges_df.columns
    edges_df = edges_df.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    while True:
        edges_df = staged(edges_df.filter("high != low").distinct())
        parents_df, converged = _find_parents(edges_df)
        if converged:
            return edges_df.toDF("node", "root")
        joined_df = edges_df.join(parents_df.toDF("high", "of_high"), "high")
        joined_df = joined_df.join(parents_df.toDF("low", "of_low"), "low")
        endpoint = when(col("low") == col("of_high"), col("high")).otherwise(
            col("of_high")
        )
        edges_df = joined_df.select(
            greatest(endpoint, "of_low").alias("high"),
            least(endpoint, "of_low").alias("low"),
        )


def with_component_root(
    rows: DataFrame, roots_df: DataFrame, node_column: str
) -> DataFrame:
    """Add the component ``root`` for ``node_column``. An isolated node is its own root."""
    joined_df = rows.join(roots_df.toDF(node_column, "root"), node_column, "left")
    return joined_df.withColumn("root", coalesce("root", node_column))


def _find_parents(edges_df: DataFrame) -> tuple[DataFrame, bool]:
    """Return each node's parent and whether every edge already ends at a root.

    The parent is the minimum of the node and its neighbours.
    """
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node"), "low"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.min("low").alias("parent"),
        ((F.max("is_high") == 1) & (count("*") > 1)).alias("is_inner"),
    )
    # Avoid Observation: in Spark 4.1, using one breaks fitted MLlib models in the same session.
    nodes_df = staged(nodes_df)
    return nodes_df.drop("is_inner"), nodes_df.filter("is_inner").isEmpty()
