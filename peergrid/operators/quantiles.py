"""Exact order statistics per group without one task per group.

A window ordered within a group sends the whole group to one task; a hot
group (one course can hold a third of all rows) would then be sorted by a
single core.  Instead:

1. a mergeable sketch (``percentile_approx``, partially aggregated on
   the map side) brackets the wanted rank per group;
2. one pass folds every value into a compact histogram: all values below
   the bracket become one bucket, all above another, and values inside
   it are counted per distinct value;
3. a running count over that small histogram finds the exact value.

If the sketch's bracket ever misses (its rank error is bounded, so this
does not happen for large groups), those groups alone are answered by a
plain window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peergrid.session import ensure_checkpoint_dir

NEG_INF = float("-inf")
POS_INF = float("inf")


def exact_quantile(df: DataFrame, keys: list[str], value: str, q: float, out: str,
                   accuracy: int = 10_000, settle: bool = True) -> DataFrame:
    """Per group, the k-th smallest non-null ``value`` with k = max(1, ceil(q * n)).

    With q = 0.5 this is the lower median (the lower middle value for an
    even count).  Groups with no value give no row.  With ``settle`` the
    per-group answers are computed once (stored as a checkpoint) and the fallback
    branch joins the plan only if some bracket missed; otherwise the
    fallback stays in the lazy plan.
    """
    margin = 3.0 / accuracy
    vals = df.select(*keys, F.col(value).cast("double").alias("_x")).filter(F.col("_x").isNotNull())
    stats = (vals.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("_n"),
                  F.percentile_approx("_x", [max(q - margin, 0.0), min(q + margin, 1.0)], accuracy)
                  .alias("_b"))
             .select(*keys, F.greatest(F.lit(1), F.ceil(F.lit(q) * F.col("_n"))).cast("long").alias("_k"),
                     F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi")))
    folded = (vals.join(stats, keys)
              .select(*keys, "_k",
                      F.when(F.col("_x") < F.col("_lo"), F.lit(NEG_INF))
                       .when(F.col("_x") > F.col("_hi"), F.lit(POS_INF))
                       .otherwise(F.col("_x")).alias("_y"))
              .groupBy(*keys, "_k", "_y").agg(F.count(F.lit(1)).alias("_c")))
    w = Window.partitionBy(*keys).orderBy("_y").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (folded.withColumn("_cum", F.sum("_c").over(w)).filter(F.col("_cum") >= F.col("_k"))
             .groupBy(*keys).agg(F.min("_y").alias(out)))
    if not settle:
        return _with_fallback(found, vals, stats, keys, out)
    # One row per group: store it, and add the fallback plan only when a
    # bracket actually missed (checked on the stored rows).
    ensure_checkpoint_dir(df.sparkSession)
    found = found.checkpoint()
    if found.filter(F.col(out).isin(NEG_INF, POS_INF)).isEmpty():
        return found
    return _with_fallback(found, vals, stats, keys, out)


def _with_fallback(found: DataFrame, vals: DataFrame, stats: DataFrame, keys: list[str], out: str) -> DataFrame:
    good = found.filter(~F.col(out).isin(NEG_INF, POS_INF))
    missed = found.filter(F.col(out).isin(NEG_INF, POS_INF)).select(*keys)
    rank_w = Window.partitionBy(*keys).orderBy("_x")
    fallback = (vals.join(missed, keys, "left_semi").join(stats.select(*keys, "_k"), keys)
                .withColumn("_r", F.row_number().over(rank_w))
                .filter(F.col("_r") == F.col("_k")).select(*keys, F.col("_x").alias(out)))
    return good.unionByName(fallback)
