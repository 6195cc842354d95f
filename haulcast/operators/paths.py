"""All-pairs shortest paths in a weighted directed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, struct

from haulcast.session import checkpoint


def find_shortest_paths(edges: DataFrame) -> DataFrame:
    """Find the minimum ``cost`` between all connected nodes from ``(source, target, cost)`` edges.

    Edges must be unique and have a positive cost. ``hops`` is the smallest edge count among the
    minimum-cost paths, and ``first_stop`` is the next hop from the source on such a path.

    Each iteration doubles the path length covered: a shortest path of more than ``max_hops`` hops
    starts with a shortest path of exactly ``max_hops`` hops, so only those are extended.
    """
    shortest_paths = checkpoint(
        edges.filter("source <> target").selectExpr(
            "source",
            "target",
            "bigint(cost) AS cost",
            "1 AS hops",
            "target AS first_stop",
        )
    )
    max_hops = 1
    while not (frontier := shortest_paths.filter(col("hops") == max_hops)).isEmpty():
        candidates = shortest_paths.unionByName(_extend_paths(frontier, shortest_paths))
        min_cost_paths = candidates.groupBy("source", "target").agg(
            F.min(struct("cost", "hops", "first_stop")).alias("path")
        )
        shortest_paths = checkpoint(min_cost_paths.select("source", "target", "path.*"))
        max_hops *= 2
    return shortest_paths


def _extend_paths(
    prefixes: DataFrame, suffixes: DataFrame, num_salts: int = 8
) -> DataFrame:
    """Join each path prefix to the suffixes starting at its target, salting to mitigate skew."""
    salted_prefixes = prefixes.select(
        "source",
        col("target").alias("junction"),
        pmod(F.hash("source"), lit(num_salts)).alias("salt"),
        col("cost").alias("head_cost"),
        col("hops").alias("head_hops"),
        "first_stop",
    )
    salted_suffixes = suffixes.selectExpr(
        "source AS junction",
        f"explode(sequence(0, {num_salts - 1})) AS salt",
        "target",
        "cost",
        "hops",
    )
    return (
        salted_prefixes.join(salted_suffixes, ["junction", "salt"])
        .filter("source <> target")
        .withColumns(
            {"cost": expr("head_cost + cost"), "hops": expr("head_hops + hops")}
        )
        .select(*prefixes.columns)
    )
