"""Connected components of many small graphs at once, on DataFrames.

Implements the alternating large-star / small-star rounds of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014).  Each
round is a few aggregations and joins over the edge list; after O(log^2 n)
rounds every component is a star around its smallest node.  Graphs are
told apart by ``keys`` (e.g. one graph per assignment), so all of them are
solved by the same jobs.  Edge lists are checkpointed between rounds to the
shared checkpoint folder, which cuts the lineage and lets a round restart
from stored edges if an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peergrid.session import ensure_checkpoint_dir


def _both_ways(edges: DataFrame, keys: list[str]) -> DataFrame:
    return edges.unionByName(edges.select(*keys, F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    d = _both_ways(edges, keys)
    low = d.groupBy(*keys, "u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (d.filter(F.col("v") > F.col("u")).join(low, keys + ["u"])
            .select(*keys, F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    d = _both_ways(edges, keys).filter(F.col("v") < F.col("u"))
    low = d.groupBy(*keys, "u").agg(F.min("v").alias("m"))
    leaves = (d.join(low, keys + ["u"]).filter(F.col("v") != F.col("m"))
              .select(*keys, F.col("v").alias("u"), F.col("m").alias("v")))
    centres = low.select(*keys, "u", F.col("m").alias("v"))
    return leaves.unionByName(centres).distinct()


def _is_star_forest(edges: DataFrame, keys: list[str]) -> bool:
    """Every edge (u > v) points to a root v that has no smaller neighbour,
    and every u has exactly one such root."""
    per_node = edges.groupBy(*keys, "u").agg(F.count_distinct("v").alias("_k"))
    if not per_node.filter(F.col("_k") > 1).isEmpty():
        return False
    roots = edges.select(*keys, F.col("v").alias("u")).distinct()
    return roots.join(edges.select(*keys, "u"), keys + ["u"], "left_semi").isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, keys: list[str], max_rounds: int = 200) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes``: keys + ``node``.  ``edges``: keys + ``src``, ``dst``
    (undirected; self loops ignored).  Returns keys + ``node``,
    ``component``.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    e = (edges.filter(F.col("src") != F.col("dst"))
         .select(*keys, F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct())
    e = e.checkpoint()
    for _ in range(max_rounds):
        e = _small_star(_large_star(e, keys), keys)
        e = e.select(*keys, F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
        if _is_star_forest(e, keys):
            break
    else:
        raise RuntimeError("connected components did not converge")
    label = e.groupBy(*keys, F.col("u").alias("node")).agg(F.min("v").alias("component"))
    return (nodes.select(*keys, "node").distinct().join(label, keys + ["node"], "left")
            .select(*keys, "node", F.coalesce("component", "node").alias("component")))
