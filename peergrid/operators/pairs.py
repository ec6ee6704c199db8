"""Pairwise statistics within groups without enumerating the pairs.

Comparing every two reviewers of a submission by a self-join emits n^2
rows per group; a hot group would explode.  The sum of absolute gaps over
all unordered pairs follows from the sorted values instead: the value at
rank k (1..n) appears with sign +1 in k-1 pairs and -1 in n-k pairs, so

    sum_{i<j} |x_i - x_j| = sum_k x_(k) * (2k - n - 1).

Values are first counted per distinct value, so the ordered pass runs over
a histogram, and a run of c equal values starting after rank r adds
x * c * (2r + c - n).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_histogram(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group and distinct value: ``_x`` the value, ``_c`` its count."""
    return df.groupBy(*keys, F.col(value).alias("_x")).agg(F.count(F.lit(1)).alias("_c"))


def pairwise_abs_gaps(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per group: ``n`` values, ``n_pairs`` = n(n-1)/2 and ``abs_sum``, the
    sum of |x_i - x_j| over unordered pairs."""
    return gaps_from_histogram(value_histogram(df, keys, value), keys)


def gaps_from_histogram(hist: DataFrame, keys: list[str]) -> DataFrame:
    """``pairwise_abs_gaps`` from a histogram (``_x``, ``_c`` per group),
    so a coarser grouping can reuse a finer one's histogram."""
    w_all = Window.partitionBy(*keys)
    w_before = w_all.orderBy("_x").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (hist.withColumn("_n", F.sum("_c").over(w_all))
              .withColumn("_r", F.coalesce(F.sum("_c").over(w_before), F.lit(0))))
    return (ranked.groupBy(*keys).agg(
        F.first("_n").alias("n"),
        F.sum(F.col("_x") * F.col("_c") * (2 * F.col("_r") + F.col("_c") - F.col("_n"))).alias("abs_sum"))
        .withColumn("n_pairs", (F.col("n") * (F.col("n") - 1) / 2).cast("long")))
