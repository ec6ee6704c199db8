"""Top-k per group in two rounds, so no hot group lands on one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int, spread_by: str,
                    buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which must be a
    total order within a group).

    Round one keeps the top k of each (group, hash bucket of ``spread_by``),
    so a large group is ranked by many tasks; round two ranks at most
    k * buckets candidates per group.
    """
    bucket = F.pmod(F.xxhash64(F.col(spread_by)), F.lit(buckets))
    w1 = Window.partitionBy(*keys, bucket).orderBy(*order)
    candidates = df.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= k).drop("_r1")
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return (candidates.withColumn(rank_col, F.row_number().over(w2).cast("int"))
            .filter(F.col(rank_col) <= k))
