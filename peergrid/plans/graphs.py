"""Review graphs: who reviews whom, as connected clusters per assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peergrid.operators.cleaning import current_reviews
from peergrid.operators.graph import connected_components


def review_graph_components(t) -> DataFrame:
    """Clusters of users linked by reviewing, per assignment.

    Nodes are assessees and assessors of current reviews; each review
    links its assessor and assessee.  A cluster is named by its smallest
    user id; closed review circles and isolated groups show up as small
    clusters.
    """
    keys = ["course_id", "assignment_id"]
    r = current_reviews(t.peer_reviews)
    nodes = (r.select(*keys, F.col("user_id").alias("node"))
             .unionByName(r.filter(F.col("assessor_id").isNotNull()).select(*keys, F.col("assessor_id").alias("node")))
             .filter(F.col("node").isNotNull()))
    edges = r.filter(F.col("assessor_id").isNotNull() & F.col("user_id").isNotNull()).select(
        *keys, F.col("assessor_id").alias("src"), F.col("user_id").alias("dst"))
    comp = connected_components(nodes, edges, keys)
    sizes = comp.groupBy(*keys, "component").agg(F.count(F.lit(1)).alias("component_size"))
    return (comp.join(sizes, keys + ["component"])
            .select(*keys, F.col("node").alias("user_id"), F.col("component").alias("component_id"),
                    "component_size"))
